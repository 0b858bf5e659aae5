"""Watching a model in service: input drift, delivery delays, and errors by group of people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.metrics import running_totals
from modelyard.operators.scoring import utc_date
from modelyard.plans.training import release_split
from modelyard.sources import requests as RQ
from modelyard.sources.census import CATEGORICAL, NUMERIC
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = ("scored_input_drift", "request_delay_percentiles", "holdout_metrics_by_group")

PERCENTILES = (50, 90, 95, 99)


def numeric_drift(inputs: DataFrame, training: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and feature, the largest distance between its and the training records' cumulative shares.

    ``inputs`` has ``group_cols``, feature and value; ``training`` has feature
    and value.  Between two neighbouring input values only the training share
    moves, and it only rises, so the distance is greatest at an input value or
    just below one.  Both shares come from running totals over distinct values;
    no task holds a whole feature.
    """
    group = [*group_cols, "feature"]
    own = inputs.groupBy(*group, "value").agg(F.count("*").alias("n"))
    own = running_totals(own, group, "value", ["n"], descending=False)
    known = training.select("feature", "value", F.lit(1).alias("t")).unionByName(
        inputs.select("feature", "value").distinct().withColumn("t", F.lit(0)))
    known = running_totals(known.groupBy("feature", "value").agg(F.sum("t").alias("t")), ["feature"], "value", ["t"], descending=False)
    known = known.select("feature", "value", "t", "cum_t")
    sizes = own.groupBy(*group).agg(F.sum("n").alias("n_inputs"))
    total = known.groupBy("feature").agg(F.sum("t").alias("n_training"))
    at = own.join(known, ["feature", "value"]).join(sizes, group).join(total, "feature")

    def distance(less_n: Column, less_t: Column) -> Column:
        share = F.coalesce(F.try_divide(F.col("cum_t") - less_t, F.col("n_training")), F.lit(0.0))
        return F.abs((F.col("cum_n") - less_n) / F.col("n_inputs") - share)

    return at.groupBy(*group).agg(F.max("n_inputs").alias("n_inputs"), F.max(F.greatest(
        distance(F.lit(0), F.lit(0)), distance(F.col("n"), F.col("t")))).alias("drift"))


def categorical_drift(inputs: DataFrame, training: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and feature, half the summed distance between its and the training records' category shares.

    Categories that the inputs lack add their whole training share, which is
    what the categories they have leave over.
    """
    group = [*group_cols, "feature"]
    own = inputs.groupBy(*group, "value").agg(F.count("*").alias("n"))
    sizes = own.groupBy(*group).agg(F.sum("n").alias("n_inputs"))
    known = training.groupBy("feature", "value").agg(F.count("*").alias("t"))
    total = known.groupBy("feature").agg(F.sum("t").alias("n_training"))
    shares = own.join(known, ["feature", "value"], "left").join(sizes, group).join(total, "feature", "left").select(
        *group, "n_inputs", (F.col("n") / F.col("n_inputs")).alias("share"),
        F.coalesce(F.col("t") / F.col("n_training"), F.lit(0.0)).alias("known_share"), F.col("n_training").isNotNull().alias("trained"))
    absent = F.when(F.max("trained"), 1 - F.sum("known_share")).otherwise(0.0)
    return shares.groupBy(*group).agg(F.max("n_inputs").alias("n_inputs"), (
        (F.sum(F.abs(F.col("share") - F.col("known_share"))) + F.greatest(absent, F.lit(0.0))) / 2).alias("drift"))


def scored_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the inputs of each model and month lie from the training records, feature by feature."""
    month = F.trunc(utc_date(F.col("received_at")), "month").alias("month")
    scanned = RQ.request_json_scan(read_table(spark, data_dir, "score_requests"), ["model_name", "received_at"])
    train, _ = release_split(spark, data_dir)
    group = ["model_name", "month"]
    parts = []
    for columns, kind, drift in ((NUMERIC, "bigint", numeric_drift), (CATEGORICAL, "string", categorical_drift)):
        typed = [F.col(c).cast(kind).alias(c) for c in columns]
        inputs = scanned.select("model_name", month, *typed).unpivot(group, columns, "feature", "value")
        training = train.select(*typed).unpivot([], columns, "feature", "value")
        parts.append(drift(inputs.where(F.col("value").isNotNull()), training, group))
    return parts[0].unionByName(parts[1]).select(*group, "feature", "n_inputs", "drift")


def exact_percentiles(rows: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group: ``n`` and the smallest value that at least N percent of its rows do not exceed, as ``pN``.

    Ranks come from running totals over distinct values, so no task holds a whole group.
    """
    counted = rows.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"))
    ranked = running_totals(counted, group_cols, value_col, ["n"], descending=False)
    sizes = counted.groupBy(*group_cols).agg(F.sum("n").alias("_size"))
    reached = lambda percent: F.when(100 * F.col("cum_n") >= percent * F.col("_size"), F.col(value_col))
    return ranked.join(sizes, group_cols).groupBy(*group_cols).agg(
        F.sum("n").alias("n"), *[F.min(reached(p)).alias(f"p{p}") for p in PERCENTILES])


def request_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of the seconds from sending to first receipt, per caller and UTC day."""
    raw = read_table(spark, data_dir, "score_requests").select("request_id", "caller", "sent_at", "received_at")
    delays = RQ.first_deliveries(raw).select(
        "caller", utc_date(F.col("received_at")).alias("day"),
        (F.unix_micros("received_at") - F.unix_micros("sent_at")).alias("micros"))
    found = exact_percentiles(delays, ["caller", "day"], "micros")
    return found.select("caller", "day", F.col("n").alias("n_requests"), *[(F.col(f"p{p}") / 1e6).alias(f"p{p}") for p in PERCENTILES])


def holdout_metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection and error rates of each model run within the groups of sex and of race."""
    scores = read_table(spark, data_dir, "holdout_scores").select("score_id", "run_id", "record_id", "label", "prediction").distinct()
    name = lambda c: F.coalesce(F.lower(F.trim(F.col(c))), F.lit("?")).alias(c)
    people = read_table(spark, data_dir, "census_rows").select("record_id", "sex", "race")
    rows = scores.join(people, "record_id", "left").select("run_id", "label", "prediction", name("sex"), name("race"))
    rows = rows.unpivot(["run_id", "label", "prediction"], ["sex", "race"], "attribute", "grp")
    chosen = F.col("prediction") == 1
    share = lambda among: F.try_divide(F.count_if(among & chosen).cast("double"), F.count_if(among))
    return rows.groupBy("run_id", "attribute", "grp").agg(
        F.count("*").alias("n_scored"), F.count_if(F.col("label") == 1).alias("n_positive"),
        share(F.lit(True)).alias("selection_rate"), share(F.col("label") == 1).alias("true_positive_rate"),
        share(F.col("label") == 0).alias("false_positive_rate"))


# Reference SQL (DuckDB) of the jobs above, used by the tests.
REQUEST_DELAY_PERCENTILES_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id, received_at),
d AS (SELECT caller, (received_at AT TIME ZONE 'UTC')::DATE AS day, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY caller, day ORDER BY delay) AS k, count(*) OVER (PARTITION BY caller, day) AS n FROM d)
SELECT caller, day, count(*) AS n_requests, min(delay) FILTER (100 * k >= 50 * n) AS p50, min(delay) FILTER (100 * k >= 90 * n) AS p90,
       min(delay) FILTER (100 * k >= 95 * n) AS p95, min(delay) FILTER (100 * k >= 99 * n) AS p99
FROM r GROUP BY caller, day
"""

HOLDOUT_METRICS_BY_GROUP_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM holdout_scores),
g AS (SELECT s.*, a.attribute, coalesce(lower(trim(CASE a.attribute WHEN 'sex' THEN c.sex ELSE c.race END)), '?') AS grp
      FROM s LEFT JOIN census_rows c USING (record_id) CROSS JOIN (VALUES ('sex'), ('race')) a(attribute))
SELECT run_id, attribute, grp, count(*) AS n_scored, count(*) FILTER (label = 1) AS n_positive, avg((prediction = 1)::INT) AS selection_rate,
       avg((prediction = 1)::INT) FILTER (label = 1) AS true_positive_rate, avg((prediction = 1)::INT) FILTER (label = 0) AS false_positive_rate
FROM g GROUP BY ALL
"""
