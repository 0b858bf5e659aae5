"""Evaluation of image model runs from their stored class probabilities.

``image_scores`` holds, per run and image, the ten class probabilities in
class order and the true class (sometimes missing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions import image_columns as IC
from modelyard.operators import metrics as M
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "multiclass_accuracy",
    "cross_entropy_loss",
    "compare_image_models",
    "flag_misclassified",
    "image_model_confusion",
    "class_code_lookup",
    "one_hot_dense_labels",
)

# Keras clips probabilities to [eps, 1 - eps] with this eps before the log.
KERAS_EPSILON = 1e-7


def image_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_scores")


def _names(spark: SparkSession, data_dir: str, idx_col: str, name_col: str) -> DataFrame:
    # The class vocabulary is a fixed ten-row table, so joins with it broadcast.
    names = read_table(spark, data_dir, "class_names")
    return F.broadcast(names.select(F.col("class_idx").alias(idx_col), F.col("class_name").alias(name_col)))


def with_prediction(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", M.argmax_index(F.col("probs")))


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled images whose top class is the true one, per run."""
    return M.multiclass_accuracy(with_prediction(image_scores(spark, data_dir)), ["run_id"], "label", "predicted")


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped negative log probability of the true class, per run."""
    labelled = image_scores(spark, data_dir).where(F.col("label").isNotNull())
    p = M.true_class_probability(F.col("probs"), F.col("label"))
    return labelled.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(M.clipped_log_loss(p, KERAS_EPSILON)).alias("loss"))


def compare_image_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs side by side by accuracy and loss; rank 1 is the model to choose."""
    acc = multiclass_accuracy(spark, data_dir).select("run_id", "accuracy")
    loss = cross_entropy_loss(spark, data_dir).select("run_id", "loss")
    joined = acc.join(loss, "run_id", "full")
    # One row per run: the ranking window covers the small per-run table only.
    order = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("loss").asc_nulls_last(), F.col("run_id"))
    return joined.select("run_id", "accuracy", "loss", F.row_number().over(order).cast("int").alias("rank"))


def flag_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class name of each labelled scored image, and whether it is wrong."""
    scored = with_prediction(image_scores(spark, data_dir).where(F.col("label").isNotNull()))
    named = (scored.join(_names(spark, data_dir, "label", "label_name"), "label", "left")
             .join(_names(spark, data_dir, "predicted", "predicted_name"), "predicted", "left"))
    return named.select("score_id", "run_id", "blob_id", "label_name", "predicted", "predicted_name",
                        (F.col("predicted") != F.col("label")).alias("wrong"))


def image_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image model run: labelled rows per (true class, predicted class) pair."""
    scored = with_prediction(image_scores(spark, data_dir).where(F.col("label").isNotNull()))
    return scored.groupBy("run_id", "label", "predicted").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def class_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class name of every score row's label (NULL when missing or unknown)."""
    scores = image_scores(spark, data_dir).select("score_id", "label")
    return scores.join(_names(spark, data_dir, "label", "label_name"), "label", "left").select(
        "score_id", "label", "label_name")


def one_hot_dense_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled score row's class as a dense 0/1 array of ten doubles."""
    labelled = image_scores(spark, data_dir).where(F.col("label").isNotNull())
    return labelled.select("score_id", "label", IC.one_hot_dense(F.col("label")).alias("one_hot"))


# Reference SQL (DuckDB) of the image-score reports, used by the tests.
MULTICLASS_ACCURACY_SQL = """
WITH s AS (
  SELECT run_id, label, list_position(probs, list_max(probs)) - 1 AS predicted
  FROM image_scores WHERE label IS NOT NULL)
SELECT run_id, count(*)::BIGINT AS n, count(*) FILTER (WHERE predicted = label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS accuracy
FROM s GROUP BY run_id
"""

CROSS_ENTROPY_LOSS_SQL = """
SELECT run_id, count(*)::BIGINT AS n,
       avg(-ln(least(greatest(probs[label + 1] / list_sum(probs), 1e-7), 1 - 1e-7))) AS loss
FROM image_scores WHERE label IS NOT NULL GROUP BY run_id
"""

CLASS_CODE_LOOKUP_SQL = """
SELECT s.score_id, s.label, c.class_name AS label_name
FROM image_scores s LEFT JOIN class_names c ON c.class_idx = s.label
"""

ONE_HOT_DENSE_LABELS_SQL = """
SELECT score_id, label, list_transform(range(10), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM image_scores WHERE label IS NOT NULL
"""

FLAG_MISCLASSIFIED_SQL = """
WITH s AS (
  SELECT score_id, run_id, blob_id, label, (list_position(probs, list_max(probs)) - 1)::INTEGER AS predicted
  FROM image_scores WHERE label IS NOT NULL)
SELECT s.score_id, s.run_id, s.blob_id, l.class_name AS label_name, s.predicted,
       p.class_name AS predicted_name, s.predicted <> s.label AS wrong
FROM s LEFT JOIN class_names l ON l.class_idx = s.label LEFT JOIN class_names p ON p.class_idx = s.predicted
"""

IMAGE_MODEL_CONFUSION_SQL = """
SELECT run_id, label, (list_position(probs, list_max(probs)) - 1)::INTEGER AS predicted, count(*)::BIGINT AS n
FROM image_scores WHERE label IS NOT NULL GROUP BY ALL
"""
