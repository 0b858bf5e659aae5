"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers with few different values, so the distances of a
batch come from a dictionary per dimension: the squared differences of every
distinct value to all entries are tabulated once, and a part's distances are
the sum of the rows that its values point to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.storage import stored
from modelyard.llm.vectors import is_usable, whole_components
from modelyard.sources.tables import read_table

BATCH = 2048


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of whole numbers (ties: the lowest number) and its squared distance."""
    reach = max(np.abs(part).max(initial=0), np.abs(entries).max(initial=0))
    exact = np.int32 if 4 * reach ** 2 * part.shape[1] < 2 ** 31 else np.int64
    part, entries = part.astype(np.int64), entries.astype(np.int64)
    distances = np.zeros((len(part), len(entries)), exact)
    for values, targets in zip(part.T, entries.T):
        distinct, codes = np.unique(values, return_inverse=True)
        table = ((distinct[:, None] - targets) ** 2).astype(exact)
        distances += table[codes]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(part)), nearest].astype(np.int64)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, BATCH) for at in range(0, batch.num_rows, BATCH))


def fit_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Codebooks (part, entry, component) of whole numbers, fitted on all usable vectors.

    They start as the parts of the vectors with the smallest ids, equal ids by
    vector.  Every round moves each entry to the rounded-down mean of the parts
    nearest to it; unused entries stay.  With fewer vectors than ``entries``
    the codebooks are shorter.  Only the codebooks and their sums, which have a
    fixed size, reach the driver.
    """
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-width // parts) * parts
    first = rows.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    books = np.stack(np.split(whole_components(first["embedding"], scale, width), parts, axis=1), axis=0).astype(np.int64)
    if not books.size:
        return books

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in _batches(batches):
            for part, own in enumerate(np.split(whole_components(batch["embedding"], scale, width), parts, axis=1)):
                nearest, _ = nearest_entries(own, books[part])
                counts[part] += np.bincount(nearest, minlength=len(counts[part]))
                order = np.argsort(nearest, kind="stable")
                used, starts = np.unique(nearest[order], return_index=True)
                sums[part, used] += np.add.reduceat(own[order].astype(np.int64), starts, axis=0)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    for _ in range(rounds):
        found = rows.select("embedding").mapInArrow(add_up, "part int, entry int, n bigint, sums array<bigint>")
        found = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(
            *[F.sum(F.col("sums")[i]) for i in range(books.shape[2])]).alias("sums")).toArrow()
        part, entry = np.asarray(found["part"]), np.asarray(found["entry"])
        books = books.copy()
        books[part, entry] = np.array(found["sums"].to_pylist()) // np.asarray(found["n"])[:, None]
    return books


def encode_vectors(rows: DataFrame, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error``, the summed squared distances."""
    width = books.shape[0] * books.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            own = np.split(whole_components(batch["embedding"], scale, width), len(books), axis=1)
            found = [nearest_entries(*pair) for pair in zip(own, books)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                              pa.array(sum(error for _, error in found))], ["vec_id", "label", "code", "error"])

    return rows.select("vec_id", "label", "embedding").mapInArrow(
        encode, f"vec_id bigint, label {dict(rows.dtypes)['label']}, code string, error bigint")


def compress_vectors(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors (``vec_id``, ``label``, ``embedding``) and the codebooks to read them with.

    Components become ``floor(scale * x)``.  Rows whose vector is null, or has a
    null or non-finite component, are left out; repeated rows and null labels
    are coded like any other.  Missing components at a vector's end count as
    zero.  At most 256 entries fit into two hex digits.  Other columns are not read.
    """
    usable = rows.where(is_usable(F.col("embedding"))).select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding")
    books = fit_codebooks(usable, parts, entries, rounds, scale)
    return encode_vectors(usable, books, scale), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its whole label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
