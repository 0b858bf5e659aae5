"""Feature engineering with Spark ML stages: indexing, one-hot encoding, assembly.

The stages are standard ``pyspark.ml`` transformers so that a fitted pipeline
is an ordinary ``PipelineModel``: it can be saved, reloaded and applied to
tables or streams.  Categories are indexed by descending frequency with ties
in ascending order of the value, and one-hot blocks drop the last category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_col(c: str) -> str:
    return f"{c}__idx"


def vector_col(c: str) -> str:
    return f"{c}__vec"


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n): counts of each trimmed non-null value of each column.

    The columns are unpivoted into one (column, value) stream and counted in a
    single aggregation; map-side partial counts keep a dominant value cheap.
    """
    long = df.select(*[F.trim(F.col(c)).alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def category_index(counts: DataFrame) -> DataFrame:
    """Add ``idx``: rank from 0 by count descending, ties by value ascending."""
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def feature_stages(categorical: Sequence[str], numeric: Sequence[str],
                   order: Sequence[str] | None = None, label_text_col: str | None = "income",
                   handle_invalid: str = "error") -> list:
    """Indexer, encoder, label indexer and assembler stages.

    ``order`` gives the assembly order of the source columns; by default all
    categorical blocks come first, then the numeric columns.  Rows with an
    unseen or NULL category fail (``error``) or are dropped (``skip``).
    """
    categorical = list(categorical)
    stages: list = []
    if categorical:
        stages.append(StringIndexer(
            inputCols=categorical, outputCols=[index_col(c) for c in categorical],
            stringOrderType="frequencyDesc", handleInvalid=handle_invalid))
        stages.append(OneHotEncoder(
            inputCols=[index_col(c) for c in categorical],
            outputCols=[vector_col(c) for c in categorical], dropLast=True))
    if label_text_col is not None:
        stages.append(StringIndexer(inputCol=label_text_col, outputCol="label",
                                    stringOrderType="frequencyDesc"))
    order = list(order) if order is not None else categorical + list(numeric)
    stages.append(VectorAssembler(
        inputCols=[vector_col(c) if c in categorical else c for c in order], outputCol="features"))
    return stages


def fit_features(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                 order: Sequence[str] | None = None, label_text_col: str | None = "income",
                 handle_invalid: str = "error") -> PipelineModel:
    """Fit the feature stages on ``df``."""
    return Pipeline(stages=feature_stages(categorical, numeric, order, label_text_col,
                                          handle_invalid)).fit(df)


def category_labels(model: PipelineModel) -> dict[str, list[str]]:
    """Fitted category vocabulary of each categorical column, in index order."""
    out: dict[str, list[str]] = {}
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.isSet("inputCols"):
            for c, labels in zip(stage.getInputCols(), stage.labelsArray):
                out[c] = list(labels)
    return out


def label_labels(model: PipelineModel) -> list[str]:
    """Label texts of the label indexer, in index order (index 1 is the positive class)."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.isSet("inputCol") \
                and stage.getOutputCol() == "label":
            return list(stage.labelsArray[0])
    raise ValueError("pipeline has no label indexer")


def feature_terms(model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str],
                  order: Sequence[str] | None = None) -> list[str]:
    """Name of every feature-vector position: '<column>_<category>' or the column."""
    labels = category_labels(model)
    order = list(order) if order is not None else list(categorical) + list(numeric)
    terms: list[str] = []
    for c in order:
        if c in labels:
            terms.extend(f"{c}_{v}" for v in labels[c][:-1])
        else:
            terms.append(c)
    return terms


def vector_entries(df: DataFrame, keep: Sequence[str], vector: str = "features",
                   nonzero_only: bool = True) -> DataFrame:
    """Explode a vector column to one row per position: ``keep + [position, value]``."""
    exploded = df.select(*keep, F.posexplode(vector_to_array(F.col(vector))).alias("position", "value"))
    if nonzero_only:
        exploded = exploded.where(F.col("value") != 0.0)
    return exploded.select(*keep, F.col("position").cast("int"), F.col("value").cast("double"))
