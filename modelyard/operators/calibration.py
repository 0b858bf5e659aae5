"""Calibration of scores: the rising staircase that fits the outcomes best."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAIR_COLUMNS = ["prob_from", "prob_to", "n_scored", "n_positive"]
STAIRS_PER_BATCH = 10_000


def pooled_stairs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring stairs of a group until the share of positives rises from each to the next.

    The first column names the group; rows come ordered by group and
    ``prob_from``.  Only the stairs of one group are held.  Shares are compared
    as whole numbers, so equal ones always merge.
    """
    group, stairs, done, names = None, [], [], None
    for batch in batches:
        names = list(batch.columns)
        for key, low, high, n, positive in zip(*[batch[name].tolist() for name in names]):
            if key != group:
                done += [(group, *stair) for stair in stairs]
                group, stairs = key, []
            while stairs and stairs[-1][3] * n >= positive * stairs[-1][2]:
                low, _, earlier_n, earlier_positive = stairs.pop()
                n, positive = n + earlier_n, positive + earlier_positive
            stairs.append((low, high, n, positive))
            if len(done) >= STAIRS_PER_BATCH:
                yield pd.DataFrame(done, columns=names)
                done = []
    done += [(group, *stair) for stair in stairs]
    if done:
        yield pd.DataFrame(done, columns=names)


def calibration_stairs(scored: DataFrame, group_col: str, score_col: str = "probability", label_col: str = "label") -> DataFrame:
    """Per group, the never falling function of the score with the least squared distance from the labels.

    One row per ``step``: the scores it spans, its rows, its positives and
    their share, ``calibrated``.  Rows without a score or a label are left out.

    Scores are cut into ranges, each reduced to its own stairs in one task;
    then each group's remaining stairs are merged in the same way.  Merging
    order does not change the result.  Stairs differ in their share of
    positives, which bounds them: a billion rows give under a million.
    """
    usable = F.col(score_col).isNotNull() & ~F.isnan(score_col) & F.col(label_col).isNotNull()
    score = F.col(score_col).cast("double")
    points = scored.where(usable).groupBy(group_col, score.alias("prob_from")).agg(
        F.count("*").alias("n_scored"), F.count_if(F.col(label_col) == 1).alias("n_positive"))
    points = points.select(group_col, "prob_from", F.col("prob_from").alias("prob_to"), "n_scored", "n_positive")
    order = [group_col, "prob_from"]
    ranges = points.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pooled_stairs, points.schema)
    stairs = ranges.repartition(group_col).sortWithinPartitions(*order).mapInPandas(pooled_stairs, points.schema)
    step = F.row_number().over(Window.partitionBy(group_col).orderBy("prob_from"))
    return stairs.select(group_col, step.alias("step"), *STAIR_COLUMNS, (F.col("n_positive") / F.col("n_scored")).alias("calibrated"))
