"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Every task sorts the fingerprints of the texts it reads and sends each range of
values, Golomb coded, to the range's owner.  Owners answer with a bitmap of the
values that more than one task sent.  Only texts with such a fingerprint are
then compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.columns import BLANKS
from modelyard.llm.storage import stored
from modelyard.sources.tables import read_table

FINGERPRINT_BITS = 48
BLOCK_VALUES = 4_000_000

BLOCK_FIELDS = "block bigint, owner int, n int, shift int, codes binary, repeated binary"
BLOCKS = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("n", pa.int32()), ("shift", pa.int32()),
                    ("codes", pa.binary()), ("repeated", pa.binary())])
REPLIES = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("shared", pa.binary())])


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Code sorted, different unsigned values by their gaps, with a power-of-two divisor.

    Returns the divisor's exponent and the code: one bit string with the
    quotients in unary, then the remainders.
    """
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    shift = max(0, int(gaps.mean()).bit_length() - 1)
    quotients = (gaps >> np.uint64(shift)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - shift:]
    return shift, np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def golomb_decode(codes: bytes, n: int, shift: int) -> np.ndarray:
    """The ``n`` values coded by :func:`golomb_encode`."""
    bits = np.unpackbits(np.frombuffer(codes, np.uint8))
    ends = np.flatnonzero(bits)[:n]
    quotients = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    start = int(ends[-1]) + 1
    rest = np.zeros((n, 64), np.uint8)
    rest[:, 64 - shift:] = bits[start:start + n * shift].reshape(n, shift)
    remainders = np.packbits(rest, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((quotients << np.uint64(shift)) + remainders, dtype=np.uint64)


def _bitmap(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bitmap: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n).astype(bool)


def shared_fingerprints(fingerprints: DataFrame, owners: int) -> DataFrame:
    """The values of a one-column table of ``FINGERPRINT_BITS``-bit integers that occur more than once.

    ``owners`` is the number of value ranges; one range must fit in a task.  A
    very frequent value costs an owner one entry per task, not per row.
    """
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def encode(values: np.ndarray, block: int) -> pa.RecordBatch:
        values, counts = np.unique(values, return_counts=True)
        owner = values // np.uint64(width)
        rows = []
        for part in np.split(np.arange(len(values)), np.flatnonzero(np.diff(owner)) + 1):
            own = int(owner[part[0]])
            shift, codes = golomb_encode(values[part] - np.uint64(own * width))
            rows.append((block, own, len(part), shift, codes, _bitmap(counts[part] > 1)))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)], schema=BLOCKS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, parts = TaskContext.get().partitionId() << 24, 0, []
        for batch in batches:
            parts.append(np.asarray(batch.column(0)).astype(np.uint64))
            held += len(parts[-1])
            if held >= BLOCK_VALUES:
                yield encode(np.concatenate(parts), block)
                block, held, parts = block + 1, 0, []
        if held:
            yield encode(np.concatenate(parts), block)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sent = [golomb_decode(r["codes"], r["n"], r["shift"]) for r in rows]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        several = values[counts > 1]
        replies = [_bitmap(np.isin(own, several) | _flags(r["repeated"], r["n"])) for own, r in zip(sent, rows)]
        return pa.Table.from_arrays([table["block"], table["owner"], pa.array(replies, pa.binary())], schema=REPLIES)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                values = golomb_decode(r["codes"], r["n"], r["shift"])[_flags(r["shared"], r["n"])]
                found = (values + np.uint64(r["owner"] * width)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found)], names=["fingerprint"])

    blocks = stored(fingerprints.mapInArrow(send, BLOCK_FIELDS), "fingerprint-blocks")
    replies = blocks.groupBy("owner").applyInArrow(answer, "block bigint, owner int, shared binary")
    return blocks.join(replies, ["block", "owner"]).mapInArrow(pick, "fingerprint bigint").distinct()


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def mark_exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add to every row which row of its group of equal texts stays.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty.  The row with the most characters stays, then the one with
    the smallest id (null last); of identical rows, one.  Adds ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space), which replace columns of these names.  All rows are returned.

    Texts without an equal are never shuffled as long as the fingerprints of
    the repeated ones are small enough for the planner to broadcast.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.struct("*").alias("doc")).withColumn("letters", without_blanks(F.col("doc")[text_col]))
    keyed = keyed.withColumn("fingerprint", F.shiftrightunsigned(F.xxhash64("letters"), 64 - FINGERPRINT_BITS))
    owners = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = stored(shared_fingerprints(keyed.select("fingerprint"), owners), "shared-fingerprints")

    doc_id = F.col("doc")[id_col]
    suspects = stored(keyed.join(shared, "fingerprint", "left_semi").select("doc", F.monotonically_increasing_id().alias("row")),
                      "repeated-texts").withColumn("letters", without_blanks(F.col("doc")[text_col]))
    order = F.struct((-F.char_length(F.coalesce(F.col("doc")[text_col], F.lit("")))).alias("size"),
                     doc_id.isNull().alias("unnamed"), doc_id.alias("id"), F.col("row"))
    groups = suspects.groupBy("letters").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    groups = groups.select(F.sha2("letters", 256).alias("text_sha256"), "first", "group_size")
    marked = suspects.withColumn("text_sha256", F.sha2("letters", 256)).join(groups, "text_sha256")

    def result(rows: DataFrame, keep_id: Column, size: Column, kept: Column, digest: Column) -> DataFrame:
        new = {"keep_id": keep_id, "group_size": size.cast("bigint"), "kept": kept, "text_sha256": digest}
        old = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in new]
        return rows.select(*old, *[column.alias(name) for name, column in new.items()])

    alone = keyed.join(shared, "fingerprint", "left_anti")
    return result(alone, doc_id, F.lit(1), F.lit(True), F.sha2("letters", 256)).unionByName(
        result(marked, F.col("first.id"), F.col("group_size"), F.col("first.row") == F.col("row"), F.col("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows that :func:`mark_exact_duplicates` keeps, with the columns of ``docs``."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"))
    return mark_exact_duplicates(packed).where("kept").select("row.*")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document of the group that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
