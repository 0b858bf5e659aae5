"""Preparation of raw tables: names, trimming, labels, validation, splits, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Seed and train share of the census train/test split.
SPLIT_SEED = 122423
TRAIN_SHARE = 0.7

# The two label texts of the census income label, after cleaning.
LABEL_LOW = "<=50K"
LABEL_HIGH = ">50K"


def normalized_names(names: Sequence[str]) -> list[str]:
    """Names with every '-' replaced by '_'; raises if two names then collide."""
    out = [n.replace("-", "_") for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both become {dst!r}")
        seen[dst] = src
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns so that '-' becomes '_' (fails on a collision)."""
    return df.toDF(*normalized_names(df.columns))


def column_name_map(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position, source name and normalised name."""
    names = df.columns
    rows = list(zip(range(len(names)), names, normalized_names(names)))
    schema = "position int, source_name string, name string"
    return spark.createDataFrame(rows, schema)


def trim_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces of string columns (case and Unicode kept)."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.trim(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def label_text(col: Column) -> Column:
    """Label text: trimmed of spaces, with one final '.' removed."""
    return F.regexp_replace(F.trim(col), r"\.$", "")


def binary_label(text: Column) -> Column:
    """1.0 for the high-income label text, 0.0 for the low one, else NULL."""
    return (F.when(text == LABEL_HIGH, F.lit(1.0))
            .when(text == LABEL_LOW, F.lit(0.0))
            .otherwise(F.lit(None).cast("double")))


def quarantine_reason(label_col: str, features: Sequence[str]) -> Column:
    """First reason a raw record cannot train a model, or NULL if it can."""
    text = label_text(F.col(label_col))
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
    return (F.when(F.col(label_col).isNull(), F.lit("null_label"))
            .when(~text.isin(LABEL_LOW, LABEL_HIGH), F.lit("bad_label"))
            .when(any_null, F.lit("null_feature")))


def _key_digits(key: Column, seed: int, first: int) -> Column:
    """Eight hex digits of md5('<seed>:<key>') from place ``first``, as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, first, 8), 16, 10).cast("bigint")


def keyed_uniform(key: Column, seed: int = SPLIT_SEED) -> Column:
    """A uniform number in [0, 1): the first 8 hex digits of md5('<seed>:<key>') divided by 2**32.

    It depends only on the key, so the split repeats across engines,
    partitionings and reruns.
    """
    return _key_digits(key, seed, 1) / F.lit(4294967296.0)


def keyed_fold(key: Column, folds: int, seed: int = SPLIT_SEED) -> Column:
    """A fold number from 0, from the next 8 digits: independent of the split, and as repeatable."""
    return (_key_digits(key, seed, 9) % folds).cast("int")


def keyed_split(key: Column, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' or 'test' from the keyed uniform number."""
    return F.when(keyed_uniform(key, seed) < train_share, F.lit("train")).otherwise(F.lit("test"))


def seeded_split(seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' or 'test' drawn independently per row from ``rand(seed)``.

    Repeats for the same input and partitioning, like ``randomSplit``, but in a
    single pass over the data.
    """
    return F.when(F.rand(seed) < train_share, F.lit("train")).otherwise(F.lit("test"))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, row count, column count, null count.

    All counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null_{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("name"),
                 F.lit(f.dataType.simpleString()).alias("spark_type"),
                 F.col(f"_null_{i}").alias("n_null"))
        for i, f in enumerate(fields)])
    return counts.select(F.col("_rows").alias("n_rows"), F.inline(per_column)).select(
        F.col("position").cast("int"), "name", "spark_type", F.col("n_rows").cast("bigint"),
        F.lit(len(fields)).cast("int").alias("n_columns"), F.col("n_null").cast("bigint"))
