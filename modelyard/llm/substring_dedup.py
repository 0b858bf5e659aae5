"""Removal of sentences that other documents have too, as parts of a longer passage.

Every run of consecutive sentences with 25 words or more is looked up in the whole
corpus, and its sentences are removed where the run is not the first of its kind.

A passage may be pasted into the middle of a sentence.  So sentences are cut
further, before any word that has the lowest hash of the five words around it:
these cuts depend on the nearest words only and travel with the passage.  Equal
words count as lowest together, so a word repeated on and on is cut as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.storage import stored
from modelyard.llm.words import text_slices
from modelyard.sources.tables import read_table

RUN_WORDS = 25
SLICE_BYTES = 1_000_000
# An odd factor and its inverse among 64-bit numbers, so that a run's hash doesn't depend on its place.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
STOPS = tuple(".!?")
WORD = re.compile(r"\s*\S+\s*")
RUNS = "doc_id bigint, name bigint, first int, n int, run bigint"


def powers(base: int, count: int) -> np.ndarray:
    """The powers of ``base`` from 0 on, among 64-bit numbers."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def part_starts(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the parts of sentences begin, given the words' hashes and whether a sentence begins at each word."""
    cuts = begins.copy()
    if len(hashes) >= 5:
        before2, before, here, after, after2 = (hashes[k:len(hashes) - 4 + k] for k in range(5))
        lowest = (here <= before) & (here <= before2) & (here <= after) & (here <= after2)
        one_sentence = ~(begins[1:-3] | begins[2:-2] | begins[3:-1] | begins[4:])
        cuts[2:-2] |= lowest & one_sentence
    return np.flatnonzero(cuts)


def sentence_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, number of words and hash of the shortest runs that begin or end with each part.

    Longer runs consist of these.  White space does not matter.
    """
    words = [(t or "").split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    flat = list(chain.from_iterable(words))
    if not flat:
        return (np.empty(0, np.int64),) * 4
    hashes = hash_array(np.array(flat, object), categorize=False)
    ends = np.cumsum(sizes)
    begins = np.array([True, *(w.endswith(STOPS) for w in flat[:-1])])
    begins[(ends - sizes)[sizes > 0]] = True
    borders = np.append(part_starts(hashes, begins), len(flat))

    till = np.searchsorted(borders, borders[:-1] + RUN_WORDS)
    since = np.searchsorted(borders, borders[1:] - RUN_WORDS, side="right") - 1
    forward, backward = till < len(borders), since >= 0
    runs = np.concatenate([np.stack([borders[:-1][forward], borders[till[forward]]], axis=1),
                           np.stack([borders[since[backward]], borders[1:][backward]], axis=1)])
    first, end = runs[np.unique(runs[:, 0] * (len(flat) + 1) + runs[:, 1], return_index=True)[1]].T
    text = np.searchsorted(ends, first, side="right")
    whole = end <= ends[text]
    text, first, end = text[whole], first[whole], end[whole]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(FACTOR, len(flat)), dtype=np.uint64)])
    run = (sums[end] - sums[first]) * powers(INVERSE, len(flat))[first] + (end - first).astype(np.uint64)
    return text, first - (ends - sizes)[text], end - first, run.view(np.int64)


def without_words(text: str, spans: list[dict[str, int]]) -> tuple[str, int]:
    """The text without the words of these spans, and how many sentences lost words."""
    words = WORD.findall(text)
    change = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        change[span["first"]] += 1
        change[span["first"] + span["n"]] -= 1
    gone = np.cumsum(change)[:-1] > 0
    sentence = np.cumsum([False, *(w.rstrip().endswith(STOPS) for w in words[:-1])])
    return "".join(w for w, g in zip(words, gone.tolist()) if not g), len(np.unique(sentence[gone]))


def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of every text, with the text's id and hash."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        text, first, n, run = sentence_runs(part["text"].to_pylist())
        own = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"].take(own), part["name"].take(own), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)),
             pa.array(run)], ["doc_id", "name", "first", "n", "run"])


def drop_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Remove from every text the sentences in runs of 25 words or more that an earlier document or place has.

    The first occurrence, by id (null first) and place, stays.  Where a repeated
    passage begins or ends within a sentence, that sentence loses only parts that
    lie in the passage as a whole, so a few words can stay at either end.  Adds
    ``n_removed``, the number of sentences that lost words; other columns and all
    rows stay, and a null text stays null.  Identical rows count as one document.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("bigint").alias("doc_id"),
                       F.xxhash64(text_col).alias("name"), F.col(text_col).alias("text"))
    runs = rows.select("doc_id", "name", "text").mapInArrow(all_runs, RUNS)
    several = runs.groupBy("run").count().where("count > 1").select("run")
    places = stored(runs.join(several, "run", "left_semi"), "repeated-runs")

    place = F.struct("doc_id", "name", "first")
    originals = places.groupBy("run").agg(F.min(place).alias("original"))
    later = places.join(originals, "run").where(~place.eqNullSafe(F.col("original")))
    # A set, since rows that are repeated as a whole name the same places.
    spans = later.groupBy("doc_id", "name").agg(F.collect_set(F.struct("first", "n")).alias("spans"))
    spans = stored(spans.withColumnRenamed("doc_id", "id").withColumnRenamed("name", "of"), "repeated-passages")

    @F.arrow_udf("struct<text:string,n_removed:int>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done = [without_words(t, own) if own else (t, 0) for t, own in zip(texts.to_pylist(), spans.to_pylist())]
        return pa.array([{"text": t, "n_removed": n} for t, n in done], pa.struct([("text", pa.string()), ("n_removed", pa.int32())]))

    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("name") == F.col("of")), "left")
    done = joined.withColumn("done", cut("text", "spans"))
    kept = [(F.col("done.text") if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns if c.lower() != "n_removed"]
    return done.select(*kept, F.col("done.n_removed").cast("bigint").alias("n_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many of its sentences lost words."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
