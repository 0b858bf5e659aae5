"""Per-value helpers: PNG decoding, Lanczos resampling, IDX parsing, splits."""

from __future__ import annotations

import gzip
import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.functions.idx import parse_idx
from modelyard.operators import prep


def test_idx_checks_magic_and_length():
    images = gzip.compress(struct.pack(">IIII", 2051, 2, 2, 2) + bytes(range(8)))
    info = parse_idx(images)
    assert info["problem"] is None and info["count"] == 2 and info["rows"] == 2
    assert parse_idx(gzip.compress(struct.pack(">IIII", 2051, 3, 2, 2) + bytes(8)))["problem"] == "bad_length"
    assert parse_idx(gzip.compress(struct.pack(">II", 1234, 1) + b"\x01"))["problem"] == "bad_magic"
    assert parse_idx(b"not gzip")["problem"] == "bad_gzip"


def test_keyed_split_is_stable_and_complete(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "record_id")
    a = df.select("record_id", prep.keyed_split(F.col("record_id")).alias("s"))
    b = df.repartition(7).select("record_id", prep.keyed_split(F.col("record_id")).alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("s") == "train").count() / 2000
    assert 0.65 < share < 0.75


def test_normalized_names_collide():
    assert prep.normalized_names(["a-b", "c"]) == ["a_b", "c"]
    with pytest.raises(ValueError):
        prep.normalized_names(["a-b", "a_b"])


def test_label_text():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(" >50K.",), (" <=50K ",), (None,), ("x..",)], "income string")
    assert [r[0] for r in df.select(prep.label_text(F.col("income"))).collect()] == [">50K", "<=50K", None, "x."]
