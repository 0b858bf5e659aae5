"""Evaluation of binary model runs from their stored holdout predictions.

``holdout_scores`` holds one row per (run, held-out record) with the label,
the probability of class 1 and the predicted class.  Client retries may store
a row twice; a repeated ``score_id`` is the same row and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.operators import metrics as M
from modelyard.operators.calibration import calibration_stairs
from modelyard.session import new_work_dir
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "confusion_counts",
    "precision_recall",
    "auc_roc_exact",
    "auc_pr_exact",
    "auc_roc_binned",
    "compare_binary_runs",
    "metrics_json_roundtrip",
    "calibrate_model_runs",
)

# Field names and types of the metrics document a release run writes.
METRICS_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("Area_Under_ROC", T.DoubleType()),
    T.StructField("Area_Under_PR", T.DoubleType()),
    T.StructField("True_Positives", T.LongType()),
    T.StructField("False_Positives", T.LongType()),
    T.StructField("True_Negatives", T.LongType()),
    T.StructField("False_Negatives", T.LongType()),
])


def holdout_rows(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stored holdout predictions with repeated rows removed, optionally of one run.

    Rows sharing a ``score_id`` are identical copies, so a plain ``distinct``
    of the needed columns removes them with a hash aggregation.
    """
    cols = ["score_id", "run_id", "label", "probability", "prediction"]
    table = read_table(spark, data_dir, "holdout_scores").select(*cols)
    if run_id is not None:
        table = table.where(F.col("run_id") == run_id)
    return table.distinct()


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn of each run's holdout predictions."""
    return M.confusion_counts(holdout_rows(spark, data_dir), ["run_id"])


def calibrate_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each run's stated probabilities come true, as a rising staircase over the probability."""
    return calibration_stairs(holdout_rows(spark, data_dir), "run_id")


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each run; NULL where the ratio is undefined."""
    return M.precision_recall(confusion_counts(spark, data_dir), ["run_id"])


def auc_roc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per run, ranking by probability with ties grouped."""
    areas = M.curve_areas(holdout_rows(spark, data_dir), ["run_id"], "probability")
    return areas.select("run_id", "n_pos", "n_neg", "auc_roc")


def auc_pr_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall area per run, ranking by probability."""
    areas = M.curve_areas(holdout_rows(spark, data_dir), ["run_id"], "probability")
    return areas.select("run_id", "auc_pr")


def auc_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per run on at most about 1000 score bins (the evaluator default)."""
    areas = M.curve_areas(holdout_rows(spark, data_dir), ["run_id"], "probability", num_bins=1000)
    return areas.select("run_id", "auc_roc")


def compare_binary_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs side by side with AUCs and confusion counts, ranked by ROC area."""
    rows = holdout_rows(spark, data_dir)
    counts = M.confusion_counts(rows, ["run_id"]).withColumn(
        "n", F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
    areas = M.curve_areas(rows, ["run_id"], "probability").select("run_id", "auc_roc", "auc_pr")
    joined = counts.join(areas, "run_id", "left")
    # One row per run: the ranking window covers the small per-run table only.
    rank = F.row_number().over(Window.orderBy(F.col("auc_roc").desc_nulls_last(), F.col("run_id")))
    return joined.select("run_id", F.col("n").cast("bigint").alias("n"), "auc_roc", "auc_pr",
                         "tp", "fp", "tn", "fn", rank.cast("int").alias("rank"))


def metrics_document(scored: DataFrame, score_col: str = "probability") -> DataFrame:
    """The one-row metrics document of a scored test set."""
    counts = M.confusion_counts(scored.withColumn("_all", F.lit(1)), ["_all"])
    areas = M.curve_areas(scored.withColumn("_all", F.lit(1)), ["_all"], score_col)
    doc = counts.join(areas, "_all")
    return doc.select(
        F.col("auc_roc").alias("Area_Under_ROC"), F.col("auc_pr").alias("Area_Under_PR"),
        F.col("tp").alias("True_Positives"), F.col("fp").alias("False_Positives"),
        F.col("tn").alias("True_Negatives"), F.col("fn").alias("False_Negatives"))


def write_metrics_document(doc: DataFrame, path: str) -> None:
    """Write a metrics document as JSON, replacing an earlier one."""
    doc.coalesce(1).write.mode("overwrite").json(path)


def read_metrics_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics document back with its declared schema."""
    return spark.read.schema(METRICS_DOCUMENT_SCHEMA).json(path)


def metrics_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of run 'release', written as a JSON document and read back."""
    rows = holdout_rows(spark, data_dir, run_id="release")
    path = f"{new_work_dir(spark, 'metrics-document')}/release_metrics.json"
    write_metrics_document(metrics_document(rows), path)
    return read_metrics_document(spark, path)


# Reference SQL (DuckDB) stating what the evaluation jobs return, used by the
# tests as an independent computation over the same tables.
_DISTINCT_POINTS_SQL = """
WITH rows AS (SELECT DISTINCT score_id, run_id, label, probability, prediction FROM holdout_scores),
pts AS (
  SELECT run_id, probability AS s,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM rows GROUP BY run_id, probability),
cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY s DESC) AS cp,
            sum(neg) OVER (PARTITION BY run_id ORDER BY s DESC) AS cn
  FROM pts),
tot AS (SELECT run_id, sum(pos) AS np, sum(neg) AS nn FROM pts GROUP BY run_id)
"""

CONFUSION_COUNTS_SQL = """
SELECT run_id,
       count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
       count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn
FROM (SELECT DISTINCT score_id, run_id, label, prediction FROM holdout_scores)
GROUP BY run_id
"""

PRECISION_RECALL_SQL = f"""
SELECT run_id,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM ({CONFUSION_COUNTS_SQL})
"""

AUC_ROC_EXACT_SQL = _DISTINCT_POINTS_SQL + """
SELECT run_id, np::BIGINT AS n_pos, nn::BIGINT AS n_neg,
       CASE WHEN np > 0 AND nn > 0 THEN sum(neg * (cp - pos / 2.0)) / (np * nn) END AS auc_roc
FROM cum JOIN tot USING (run_id)
GROUP BY run_id, np, nn
"""

AUC_PR_EXACT_SQL = _DISTINCT_POINTS_SQL + """,
terms AS (
  SELECT run_id, np, pos, cp / (cp + cn) AS prec,
         CASE WHEN cp - pos + cn - neg = 0 THEN cp / (cp + cn)
              ELSE (cp - pos) / (cp - pos + cn - neg) END AS prev_prec
  FROM cum JOIN tot USING (run_id))
SELECT run_id, CASE WHEN np > 0 THEN sum(pos * (prec + prev_prec) / 2.0) / np END AS auc_pr
FROM terms GROUP BY run_id, np
"""

COMPARE_BINARY_RUNS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}), r AS ({AUC_ROC_EXACT_SQL}), p AS ({AUC_PR_EXACT_SQL})
SELECT run_id, (tp + fp + tn + fn)::BIGINT AS n, auc_roc, auc_pr, tp, fp, tn, fn,
       (row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, run_id))::INTEGER AS rank
FROM c JOIN r USING (run_id) JOIN p USING (run_id)
"""

AUC_ROC_BINNED_SQL = """
WITH rows AS (SELECT DISTINCT score_id, run_id, label, probability FROM holdout_scores),
pts AS (
  SELECT run_id, probability AS s,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM rows GROUP BY run_id, probability),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY s DESC) - 1 AS r,
         count(*) OVER (PARTITION BY run_id) AS n_distinct
  FROM pts),
binned AS (
  SELECT run_id, CASE WHEN n_distinct // 1000 < 2 THEN r ELSE r // (n_distinct // 1000) END AS b,
         sum(pos) AS pos, sum(neg) AS neg
  FROM ranked GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY b) AS cp FROM binned),
tot AS (SELECT run_id, sum(pos) AS np, sum(neg) AS nn FROM binned GROUP BY run_id)
SELECT run_id, CASE WHEN np > 0 AND nn > 0 THEN sum(neg * (cp - pos / 2.0)) / (np * nn) END AS auc_roc
FROM cum JOIN tot USING (run_id) GROUP BY run_id, np, nn
"""

METRICS_JSON_ROUNDTRIP_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}), r AS ({AUC_ROC_EXACT_SQL}), p AS ({AUC_PR_EXACT_SQL})
SELECT r.auc_roc AS Area_Under_ROC, p.auc_pr AS Area_Under_PR, c.tp AS True_Positives,
       c.fp AS False_Positives, c.tn AS True_Negatives, c.fn AS False_Negatives
FROM c JOIN r USING (run_id) JOIN p USING (run_id) WHERE run_id = 'release'
"""
