"""Jobs answer from the tables as they are now, and report what they cannot read."""

from __future__ import annotations

import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from modelyard.plans import census, entities
from modelyard.sources.landing import archive_rejects, expand_archives
from modelyard.sources.requests import parsed_payload, payload_elements


def test_added_writes_are_seen(spark):
    folder = tempfile.mkdtemp(prefix="writes-", dir="/tmp")

    def write(ids):
        rows = spark.range(*ids).select(
            F.col("id").alias("write_id"), F.lit(1).cast("bigint").alias("batch_id"), F.lit("Lamp").alias("PartitionKey"),
            F.col("id").cast("string").alias("RowKey"), F.create_map(F.lit("price"), F.lit("5")).alias("props"),
            F.current_timestamp().alias("written_at"))
        rows.write.mode("append").parquet(f"{folder}/entity_writes.parquet")

    write((0, 3))
    assert entities.entity_insert_batches(spark, folder).count() == 3
    write((3, 9))
    assert entities.entity_insert_batches(spark, folder).count() == 9


def test_hyphenated_census_columns(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="census-", dir="/tmp")
    raw = spark.read.parquet(f"{sf0001}/census_rows.parquet")
    raw.toDF(*[c.replace("_", "-") if c != "record_id" else c for c in raw.columns]).write.parquet(
        f"{folder}/census_rows.parquet")
    assert (sorted(map(tuple, census.census_clean_table(spark, folder).collect()), key=str)
            == sorted(map(tuple, census.census_clean_table(spark, sf0001).collect()), key=str))
    broken = tempfile.mkdtemp(prefix="census-", dir="/tmp")
    raw.drop("age").write.parquet(f"{broken}/census_rows.parquet")
    with pytest.raises(Exception, match="age"):
        census.census_clean_table(spark, broken).count()


def test_text_after_json_is_refused(spark):
    payloads = ["[1]", "[1] x", "[1],[2]", '{"a":1}}', "[]", " [1, 2] ", "", None]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    sizes = [r[0] for r in df.select(F.array_size(payload_elements(parsed_payload(F.col("payload"))))).collect()]
    assert sizes == [1, None, None, None, 0, 2, None, None]


def test_archive_rejects(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("pack/good.txt", "good")
        archive.writestr("pack/bad.txt", "damaged")
    damaged = buffer.getvalue().replace(b"damaged", b"DAMAGED")  # corrupted on purpose: the checksum no longer fits
    files = spark.createDataFrame([(1, "a.zip", damaged), (2, "b.zip", b"no archive"), (3, "c.txt", b"")],
                                  "blob_id bigint, path string, content binary")
    assert sorted(map(tuple, archive_rejects(files).collect())) == [
        (1, "a.zip", "pack/bad.txt", "corrupt"), (2, "b.zip", None, "unreadable")]
    assert [r.member for r in expand_archives(files).collect()] == ["pack/good.txt"]
