"""Keyed entity tables: insert with key-uniqueness checks, point lookups, property filters.

An entity is keyed by (PartitionKey, RowKey), compared exactly; its
properties are a string map.  Batches apply in ascending ``batch_id``.  A
write is refused when a key part is NULL, when its key occurs more than once
in its batch, or when an earlier batch already stored the key.  Stored
entities never change.

Instead of replaying batches one after another on the driver, the outcome of
every write is derived in one plan: a key is stored by the first batch in
which it occurs exactly once, and every other write of the key is refused.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.operators.metrics import running_totals

KEY = ["PartitionKey", "RowKey"]
# Directory partition column of the store: PartitionKey behind a prefix, since an
# empty directory value would be read back as null.  The key itself stays an
# exact data column.
PARTITION_COL = "partition_key"
PARTITION_PREFIX = "key-"

STORE_SCHEMA = T.StructType([
    T.StructField("PartitionKey", T.StringType()),
    T.StructField("RowKey", T.StringType()),
    T.StructField("write_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("props", T.MapType(T.StringType(), T.StringType())),
    T.StructField("written_at", T.TimestampType()),
    T.StructField(PARTITION_COL, T.StringType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("PartitionKey", T.StringType()),
    T.StructField("RowKey", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def write_outcomes(writes: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """Every distinct write with ``reason``: NULL if accepted, else why it is refused.

    ``stored_keys`` holds keys already in the store before these writes.  The
    per-key decision is computed on (key, batch) counts, so a key written by
    every source is spread over its batches rather than gathered in one task.
    """
    distinct = writes.dropDuplicates(["write_id"])
    keyed = distinct.where(F.col("PartitionKey").isNotNull() & F.col("RowKey").isNotNull())
    per_batch = keyed.groupBy(*KEY, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    first_single = (per_batch.where(F.col("_n") == 1).groupBy(*KEY)
                    .agg(F.min("batch_id").alias("_stored_batch")))
    decisions = per_batch.join(first_single, KEY, "left")
    if stored_keys is not None:
        already = stored_keys.select(*KEY).distinct().withColumn("_in_store", F.lit(True))
        decisions = decisions.join(already, KEY, "left")
    else:
        decisions = decisions.withColumn("_in_store", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("_n") > 1, F.lit("repeated_in_batch"))
              .when(F.col("_in_store") | (F.col("batch_id") > F.col("_stored_batch")),
                    F.lit("already_stored")))
    decided = keyed.join(decisions.select(*KEY, "batch_id", reason.alias("reason")),
                         [*KEY, "batch_id"], "inner")
    nulls = distinct.where(F.col("PartitionKey").isNull() | F.col("RowKey").isNull()).withColumn(
        "reason", F.lit("null_key"))
    return decided.unionByName(nulls)


def write_history(writes: DataFrame) -> DataFrame:
    """Every distinct write with its place ``seq`` among those to its key, its outcome and the reason, if refused.

    Writes to a key are numbered by batch, then ``write_id``, with running
    counts over slices of keys, so a key that every source writes is shared by
    many tasks.  A write without a full key has no place.
    """
    outcomes = write_outcomes(writes).withColumn("place", F.struct("batch_id", "write_id"))
    keyed = F.col("PartitionKey").isNotNull() & F.col("RowKey").isNotNull()
    numbered = running_totals(outcomes.where(keyed), KEY, "place", [], descending=False)
    every = numbered.withColumnRenamed("cum_rows", "seq").unionByName(outcomes.where(~keyed), allowMissingColumns=True)
    return every.select(*KEY, "seq", "write_id", "batch_id", "written_at", "props",
                        F.when(F.col("reason").isNull(), "stored").otherwise("refused").alias("outcome"), "reason")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored entities (empty if nothing was stored yet)."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path)
    except AnalysisException:  # an empty store has no files yet
        return spark.createDataFrame([], STORE_SCHEMA)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(REJECT_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], REJECT_SCHEMA)


def insert_entities(spark: SparkSession, writes: DataFrame, store_path: str, rejects_path: str,
                    staging_path: str) -> None:
    """Apply writes to the store: accepted ones appended, refused ones to the rejects table.

    Writes whose ``write_id`` was already handled (stored or refused) are
    ignored, so running a batch again changes nothing.  Outcomes are written
    to ``staging_path`` before the store is appended to, so the decision never
    sees its own new rows.
    """
    store = read_store(spark, store_path)
    handled = store.select("write_id").unionByName(read_rejects(spark, rejects_path).select("write_id"))
    fresh = writes.join(handled, "write_id", "left_anti")
    write_outcomes(fresh, store).write.mode("overwrite").parquet(staging_path)
    outcomes = spark.read.parquet(staging_path)
    (outcomes.where(F.col("reason").isNull())
     .select("PartitionKey", "RowKey", "write_id", "batch_id", "props", "written_at",
             F.concat(F.lit(PARTITION_PREFIX), "PartitionKey").alias(PARTITION_COL))
     .write.mode("append").partitionBy(PARTITION_COL).parquet(store_path))
    (outcomes.where(F.col("reason").isNotNull())
     .select("write_id", "batch_id", "PartitionKey", "RowKey", "reason")
     .write.mode("append").parquet(rejects_path))


def get_entity(store: DataFrame, partition_key: str, row_key: str) -> DataFrame:
    """The entity with this exact key, or no row.  Filters the partition column first."""
    hit = store.where((F.col(PARTITION_COL) == PARTITION_PREFIX + partition_key) & (F.col("PartitionKey") == partition_key)
                      & (F.col("RowKey") == row_key))
    return hit.select("PartitionKey", "RowKey", "props")


def get_entities(store: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored entities of a table of keys (one row per key found)."""
    return store.join(keys.select(*KEY).distinct(), KEY, "left_semi").select("PartitionKey", "RowKey", "props")


def filter_by_property(store: DataFrame, name: str, value: str, show: list[str]) -> DataFrame:
    """Entities whose property ``name`` equals ``value`` exactly (string comparison)."""
    hit = store.where(F.col("props").getItem(name) == F.lit(value))
    return hit.select("PartitionKey", "RowKey", *[F.col("props").getItem(p).alias(p) for p in show])


# Reference SQL (DuckDB) of the entity store, used by the tests.  It replays the
# rule per (key, batch): a key is stored by the first batch holding it exactly once.
_OUTCOMES_SQL = """
WITH w AS (SELECT DISTINCT ON (write_id) * FROM entity_writes),
k AS (SELECT * FROM w WHERE "PartitionKey" IS NOT NULL AND "RowKey" IS NOT NULL),
kb AS (SELECT "PartitionKey", "RowKey", batch_id, count(*) AS n FROM k GROUP BY ALL),
fs AS (SELECT "PartitionKey", "RowKey", min(batch_id) AS stored_batch FROM kb WHERE n = 1 GROUP BY ALL),
outcomes AS (
  SELECT k.*, CASE WHEN kb.n > 1 THEN 'repeated_in_batch'
                   WHEN k.batch_id > fs.stored_batch THEN 'already_stored' END AS reason
  FROM k JOIN kb USING ("PartitionKey", "RowKey", batch_id)
  LEFT JOIN fs USING ("PartitionKey", "RowKey")
  UNION ALL
  SELECT *, 'null_key' AS reason FROM w WHERE "PartitionKey" IS NULL OR "RowKey" IS NULL)
"""

ENTITY_INSERT_BATCHES_SQL = _OUTCOMES_SQL + """
SELECT "PartitionKey", "RowKey", write_id, batch_id, props FROM outcomes WHERE reason IS NULL
"""

ENTITY_INSERT_REJECTS_SQL = _OUTCOMES_SQL + """
SELECT write_id, batch_id, "PartitionKey", "RowKey", reason FROM outcomes WHERE reason IS NOT NULL
"""

ENTITY_FILTER_PRICE_SQL = _OUTCOMES_SQL + """
SELECT "PartitionKey", "RowKey", props['text'] AS text, props['color'] AS color
FROM outcomes WHERE reason IS NULL AND props['price'] = '5'
"""

ENTITY_GET_SQL = _OUTCOMES_SQL + """
SELECT "PartitionKey", "RowKey", props FROM outcomes
WHERE reason IS NULL AND "PartitionKey" = 'Car' AND "RowKey" = 'Voltara'
"""

ENTITY_HISTORY_SQL = _OUTCOMES_SQL + """
SELECT "PartitionKey", "RowKey",
       CASE WHEN "PartitionKey" IS NOT NULL AND "RowKey" IS NOT NULL
            THEN row_number() OVER (PARTITION BY "PartitionKey", "RowKey" ORDER BY batch_id, write_id) END AS seq,
       write_id, batch_id, written_at, props, CASE WHEN reason IS NULL THEN 'stored' ELSE 'refused' END AS outcome, reason
FROM outcomes
"""
