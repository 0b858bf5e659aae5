"""Binary and multiclass evaluation metrics as DataFrame aggregations.

All metrics are computed per group (for example per model run) in one pass
over the scored rows, so many runs are evaluated together without a job per
run.  Areas under curves need running totals in score order; these are built
from a range-partitioned, checkpointed table of distinct scores so that one
very large run is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.session import cut_lineage


def confusion_counts(scored: DataFrame, group_cols: Sequence[str], label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """True/false positives and negatives per group; 1.0 is the positive class."""
    label = F.col(label_col)
    pred = F.col(prediction_col)
    return scored.groupBy(*group_cols).agg(
        F.count_if((label == 1.0) & (pred == 1.0)).cast("bigint").alias("tp"),
        F.count_if((label == 0.0) & (pred == 1.0)).cast("bigint").alias("fp"),
        F.count_if((label == 0.0) & (pred == 0.0)).cast("bigint").alias("tn"),
        F.count_if((label == 1.0) & (pred == 0.0)).cast("bigint").alias("fn"),
    )


def precision_recall(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision and recall from confusion counts; NULL where undefined."""
    tp = F.col("tp").cast("double")
    return counts.select(
        *group_cols,
        F.try_divide(tp, F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(tp, F.col("tp") + F.col("fn")).alias("recall"),
    )


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   sum_cols: Sequence[str], descending: bool = True,
                   num_parts: int | None = None) -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` and a running row count ``cum_rows``.

    Rows must be unique on ``group_cols + [order_col]``.  The table is range
    partitioned on ``(group, order)`` and checkpointed, so every partition holds
    a contiguous, bounded slice of one or more groups.  Sums are taken inside
    each slice with a window, and the totals of earlier slices of the same group
    are added from a small per-slice table.  No task ever holds a whole group.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    keys = [*[F.col(c) for c in group_cols], order]
    # Without a fixed count, adaptive execution may merge neighbouring slices;
    # merged slices stay contiguous and in order, so the offsets stay right.
    ranged = df.repartitionByRange(num_parts, *keys) if num_parts else df.repartitionByRange(*keys)
    ranged = cut_lineage(ranged.withColumn("_slice", F.spark_partition_id()))

    slice_key = [*group_cols, "_slice"]
    within = Window.partitionBy(*slice_key).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        *[F.sum(c).over(within).alias(f"_loc_{c}") for c in sum_cols],
        F.count(F.lit(1)).over(within).alias("_loc_rows"),
    )
    totals = ranged.groupBy(*slice_key).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols], F.count(F.lit(1)).alias("_tot_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *slice_key,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        F.coalesce(F.sum("_tot_rows").over(before), F.lit(0)).alias("_off_rows"),
    )
    joined = local.join(offsets, on=slice_key, how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
        (F.col("_loc_rows") + F.col("_off_rows")).alias("cum_rows"),
    )


def score_points(scored: DataFrame, group_cols: Sequence[str], score_col: str,
                 label_col: str = "label") -> DataFrame:
    """One row per group and distinct score with its positive and negative counts."""
    label = F.col(label_col)
    return scored.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.count_if(label == 1.0).cast("bigint").alias("pos"),
        F.count_if(label == 0.0).cast("bigint").alias("neg"),
    )


def _areas_from_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC and PR areas from curve points carrying pos, neg, cum_pos, cum_neg.

    Each point contributes its trapezoid; the previous point's coordinates are
    recovered from its own cumulative counts minus its own counts, so no lag
    across slices is needed.  The PR curve starts at recall 0 with the first
    point's precision.
    """
    cum_pos = F.col("cum_pos").cast("double")
    cum_neg = F.col("cum_neg").cast("double")
    pos = F.col("pos").cast("double")
    neg = F.col("neg").cast("double")
    prec = cum_pos / (cum_pos + cum_neg)
    prev_all = cum_pos - pos + cum_neg - neg
    prev_prec = F.when(prev_all == 0, prec).otherwise((cum_pos - pos) / prev_all)
    terms = points.select(
        *group_cols, "pos", "neg",
        (neg * (cum_pos - pos / 2.0)).alias("roc_term"),
        (pos * (prec + prev_prec) / 2.0).alias("pr_term"),
    )
    n_pos = F.sum("pos").cast("bigint")
    n_neg = F.sum("neg").cast("bigint")
    return terms.groupBy(*group_cols).agg(
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        F.when((n_pos > 0) & (n_neg > 0), F.sum("roc_term") / (n_pos.cast("double") * n_neg))
        .alias("auc_roc"),
        F.when(n_pos > 0, F.sum("pr_term") / n_pos.cast("double")).alias("auc_pr"),
    )


def curve_areas(scored: DataFrame, group_cols: Sequence[str], score_col: str = "probability",
                label_col: str = "label", num_bins: int = 0, num_parts: int | None = None) -> DataFrame:
    """Exact (``num_bins=0``) or binned areas under the ROC and PR curves per group.

    Distinct scores are ranked from highest to lowest; tied scores form one
    curve point.  With ``num_bins > 0`` and at least twice as many distinct
    scores as bins, runs of ``n_distinct // num_bins`` consecutive scores are
    merged into one point, as Spark's evaluator does by default.

    ``num_parts`` sets how many range slices carry the running totals (by
    default the session's shuffle partitions).  Returns
    ``group_cols + [n_pos, n_neg, auc_roc, auc_pr]``.
    """
    group_cols = list(group_cols)
    pts = score_points(scored, group_cols, score_col, label_col)
    cum = running_totals(pts, group_cols, "score", ["pos", "neg"], descending=True, num_parts=num_parts)
    if num_bins > 0:
        n_distinct = cum.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n_distinct"))
        grouping = F.floor(F.col("_n_distinct") / num_bins)
        rank0 = F.col("cum_rows") - 1
        binned = cum.join(n_distinct, on=group_cols).withColumn(
            "_bin", F.when(grouping < 2, rank0).otherwise(F.floor(rank0 / grouping)))
        cum = binned.groupBy(*group_cols, "_bin").agg(
            F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
            F.max("cum_pos").alias("cum_pos"), F.max("cum_neg").alias("cum_neg"))
    return _areas_from_points(cum, group_cols)


def argmax_index(arr: Column) -> Column:
    """0-based position of the largest element; ties go to the lowest position."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def multiclass_accuracy(scored: DataFrame, group_cols: Sequence[str], label_col: str,
                        predicted_col: str) -> DataFrame:
    """n, n_correct and accuracy per group over rows with a label."""
    labelled = scored.where(F.col(label_col).isNotNull())
    correct = F.count_if(F.col(predicted_col) == F.col(label_col)).cast("bigint")
    return labelled.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        correct.alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def true_class_probability(probs: Column, label: Column) -> Column:
    """Probability of the true class after normalising the vector to sum 1; null if there is no such class."""
    total = F.aggregate(probs, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(F.get(probs, label), total)


def clipped_log_loss(p: Column, eps: float = 1e-7) -> Column:
    """-ln p with p clipped to [eps, 1 - eps], the clipping Keras applies."""
    return -F.log(F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))
