"""Splitting batches of texts at blanks, each different word once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def once_per_worker(spark: SparkSession, build: Callable[[str], Any], source: str) -> Callable[[], Any]:
    """A function for tasks that returns ``build(source)``, built once in every Python worker.

    ``source`` is sent to the executors once, so it must be small, such as a vocabulary file.
    """
    shared = spark.sparkContext.broadcast({"source": source})

    def get() -> Any:
        value = shared.value
        if "built" not in value:
            value["built"] = build(value["source"])
        return value["built"]

    return get


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose texts have about ``most`` bytes together; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        borders = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(borders, borders[1:]) if b > a)


def split_at_blanks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different strings between blanks, their numbers in text order, and where each text begins.

    A null text is like an empty one.  Every text has at least one string, which may be empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    parts = pc.split_pattern(texts, " ")
    words = parts.flatten().dictionary_encode()
    begins = np.asarray(parts.offsets)
    return words.dictionary.to_pylist(), np.asarray(words.indices), begins - begins[0]


def split_mark(word: str) -> tuple[str, str]:
    """A word of letters and the full stop or comma after it; anything else stays whole."""
    if word[-1:] in (".", ",") and word[:-1].isalpha():
        return word[:-1], word[-1]
    return word, ""
