"""Model training jobs on the census records: probes, sweeps and the release model.

The release job is the production path: clean, quarantine, split by key, fit
encoders and classifier on the training rows only, evaluate on the test rows,
save the whole fitted pipeline and its metrics document.  The exploration
jobs (single-feature probe, regularisation and depth sweeps) share the same
preparation and evaluate every fit by its own predictions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import features as FT
from modelyard.operators import metrics as M
from modelyard.operators import models as MD
from modelyard.operators import prep
from modelyard.plans.census import clean_records, explicit_feature_frame, prepared_records, census_records
from modelyard.plans.evaluation import METRICS_DOCUMENT_SCHEMA, write_metrics_document
from modelyard.session import new_work_dir
from modelyard.sources.census import CATEGORICAL, FEATURES, KEY, LABEL, NUMERIC

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "logreg_single_feature",
    "boundary_probe",
    "logreg_all_features",
    "decision_tree_depth3",
    "sweep_regularization",
    "sweep_tree_depth",
    "train_release_model",
    "predict_rows",
    "income_sweep_experiment",
)

# Regularisation strengths and tree depths explored by the sweeps.
REG_PARAMS = [0, 0.01, 0.5, 2.0]
MAX_DEPTHS = [1, 3, 5, 10]

RELEASE_MODEL_NAME = "income-release"


def with_split(df: DataFrame) -> DataFrame:
    """Add the keyed 70/30 'train'/'test' split of each record."""
    return df.withColumn("split", prep.keyed_split(F.col(KEY)))


def scored_columns(pred: DataFrame, *extra: str) -> DataFrame:
    """Label, probability of class 1 and predicted class of a model's output."""
    return pred.select(*extra, "label", MD.positive_probability().alias("probability"), "prediction")


def evaluate(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Counts and both exact AUCs (by probability of class 1) per evaluated model.

    The scored rows are kept while both passes read them.  There is one group
    per model the caller evaluates, so the small result is computed eagerly
    and the cached rows released.
    """
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = M.confusion_counts(scored, group_cols)
        areas = M.curve_areas(scored, group_cols, "probability").select(*group_cols, "auc_roc", "auc_pr")
        result = counts.join(areas, group_cols).withColumn(
            "n_test", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("bigint"))
        return scored.sparkSession.createDataFrame(result.collect(), result.schema)
    finally:
        scored.unpersist()


# --- single-feature probe -------------------------------------------------------------

def single_feature_model(spark: SparkSession, data_dir: str):
    """Logistic regression of the label on weekly hours, fitted on the train split."""
    records = with_split(prepared_records(census_records(spark, data_dir)).drop("label"))
    train = records.where((F.col("split") == "train") & F.col("hours_per_week").isNotNull()
                          & F.col(LABEL).isin(prep.LABEL_LOW, prep.LABEL_HIGH))
    pipe = Pipeline(stages=[
        FT.feature_stages([], ["hours_per_week"], label_text_col=LABEL)[0],
        VectorAssembler(inputCols=["hours_per_week"], outputCol="features"),
        MD.logistic_regression(tol=1e-10, max_iter=200)])
    return pipe.fit(train.select(KEY, "hours_per_week", LABEL)), records


def logreg_single_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and weekly-hours coefficient of the single-feature regression."""
    model, _ = single_feature_model(spark, data_dir)
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept)), ("hours_per_week", float(lr.coefficients[0]))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def boundary_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-feature predictions of test records with 65 < hours < 69."""
    model, records = single_feature_model(spark, data_dir)
    band = records.where((F.col("split") == "test") & (F.col("hours_per_week") > 65)
                         & (F.col("hours_per_week") < 69))
    # The label indexer is left out: records without a label are scored too.
    features = VectorAssembler(inputCols=["hours_per_week"], outputCol="features")
    scored = model.stages[-1].transform(features.transform(band))
    return scored.select(KEY, "hours_per_week", LABEL,
                         MD.positive_probability().alias("probability"), "prediction")


# --- all-feature models on the explicit feature table -----------------------------------

def explicit_split(spark: SparkSession, data_dir: str):
    """Encoded clean records (categoricals first) with their keyed split."""
    feature_model, encoded = explicit_feature_frame(spark, data_dir)
    encoded = with_split(encoded).select(KEY, "label", "features", "split")
    return feature_model, encoded


def logreg_all_features(spark: SparkSession, data_dir: str, reg_param: float = 0.0) -> DataFrame:
    """Coefficients by feature name of a regression on all encoded features."""
    feature_model, encoded = explicit_split(spark, data_dir)
    lr = MD.logistic_regression(reg_param=reg_param).fit(encoded.where(F.col("split") == "train"))
    terms = FT.feature_terms(feature_model, CATEGORICAL, NUMERIC)
    rows = [(t, i, float(c)) for i, (t, c) in enumerate(zip(terms, lr.coefficients.toArray()))]
    rows.append(("intercept", None, float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def decision_tree_depth3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 tree fitted on train; probability and prediction of each test record."""
    _, encoded = explicit_split(spark, data_dir)
    tree = MD.decision_tree(3).fit(encoded.where(F.col("split") == "train"))
    scored = tree.transform(encoded.where(F.col("split") == "test"))
    return scored.select(KEY, MD.positive_probability().alias("probability"), "prediction")


def _sweep(spark: SparkSession, data_dir: str, estimator, param, values, tag: str) -> DataFrame:
    _, encoded = explicit_split(spark, data_dir)
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = encoded.where(F.col("split") == "train")
        test = encoded.where(F.col("split") == "test")
        fitted = dict(enumerate(fit_concurrently([estimator.copy({param: v}) for v in values], train)))
        scored = None
        for i, v in enumerate(values):
            part = scored_columns(fitted[i].transform(test)).withColumn(tag, F.lit(v))
            scored = part if scored is None else scored.unionByName(part)
        return evaluate(scored, [tag]).select(tag, "n_test", "auc_roc", "auc_pr", "tp", "fp", "tn", "fn")
    finally:
        encoded.unpersist()


def sweep_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and AUCs of the regression at each regParam, on one split."""
    lr = MD.logistic_regression()
    out = _sweep(spark, data_dir, lr, lr.regParam, [float(v) for v in REG_PARAMS], "reg_param")
    return out.withColumn("reg_param", F.col("reg_param").cast("double"))


def sweep_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and AUCs of trees of each maximum depth, on one split."""
    tree = MD.decision_tree(1)
    out = _sweep(spark, data_dir, tree, tree.maxDepth, MAX_DEPTHS, "max_depth")
    return out.withColumn("max_depth", F.col("max_depth").cast("int"))


def fit_concurrently(estimators: list, train: DataFrame, max_workers: int = 4) -> list:
    """Fit several estimators on the same cached data, their Spark jobs running side by side."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(lambda est: est.fit(train), estimators))


# --- release model ---------------------------------------------------------------------

def release_pipeline(classifier=None) -> Pipeline:
    """Encoders (unseen categories dropped), label indexer, assembler and classifier."""
    stages = FT.feature_stages(CATEGORICAL, NUMERIC, label_text_col=LABEL, handle_invalid="skip")
    return Pipeline(stages=stages + [classifier or MD.logistic_regression()])


@dataclass
class ReleaseRun:
    model: PipelineModel
    model_path: str
    metrics_path: str
    train: DataFrame
    test: DataFrame
    metrics: dict


def release_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean records the release model learns from and those it is tested on."""
    records = with_split(clean_records(spark, data_dir).drop("label"))
    return tuple(records.where(F.col("split") == own).drop("split") for own in ("train", "test"))


def release_vocabulary(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """The categories a release model trained on the current records knows, without training it."""
    train, _ = release_split(spark, data_dir)
    return FT.category_labels(FT.fit_features(train, CATEGORICAL, NUMERIC, label_text_col=None, handle_invalid="skip"))


def fit_release_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> ReleaseRun:
    """Fit the release pipeline on the train split, save it and its metrics document."""
    train, test = release_split(spark, data_dir)
    return evaluated_release(release_pipeline(), train, test, out_dir or new_work_dir(spark, "release"), RELEASE_MODEL_NAME)


def evaluated_release(pipeline: Pipeline, train: DataFrame, test: DataFrame, out_dir: str, name: str) -> ReleaseRun:
    """Fit a whole pipeline, save it under ``out_dir`` and write its metrics document beside it.

    Test predictions are computed once and kept while the counts and both
    areas are taken from them; the one-row result is the metrics document.
    """
    model = pipeline.fit(train)
    model_path = f"{out_dir}/model/{name}"
    model.write().overwrite().save(model_path)
    scored = scored_columns(model.transform(test)).withColumn("_all", F.lit(1))
    # Without a scored record there are no rows to count.
    metrics = evaluate(scored, ["_all"]).first()
    metrics = metrics.asDict() if metrics else dict.fromkeys(("tp", "fp", "tn", "fn", "n_test"), 0) | {"auc_roc": None, "auc_pr": None}
    metrics_path = f"{out_dir}/{name}_metrics.json"
    doc = test.sparkSession.createDataFrame(
        [(metrics["auc_roc"], metrics["auc_pr"], metrics["tp"], metrics["fp"], metrics["tn"], metrics["fn"])],
        METRICS_DOCUMENT_SCHEMA)
    write_metrics_document(doc, metrics_path)
    return ReleaseRun(model, model_path, metrics_path, train, test, metrics)


def load_release_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The saved model at ``model_path``; without a path, one fitted on the current records."""
    return PipelineModel.load(model_path) if model_path else release_pipeline().fit(release_split(spark, data_dir)[0])


def train_release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release job: one row of test size, scored size, counts and AUCs."""
    return release_report(fit_release_model(spark, data_dir))


def release_report(run: ReleaseRun) -> DataFrame:
    """One row of test size, scored size, counts and AUCs."""
    m = run.metrics
    row = (run.test.count(), m["n_test"], m["auc_roc"], m["auc_pr"], m["tp"], m["fp"], m["tn"], m["fn"])
    return run.test.sparkSession.createDataFrame(
        [row], "n_test bigint, n_scored bigint, auc_roc double, auc_pr double, "
               "tp bigint, fp bigint, tn bigint, fn bigint")


def predict_rows(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Margin, probability and class of every record the release model can score."""
    model = load_release_model(spark, data_dir, model_path)
    prepared = prepared_records(census_records(spark, data_dir))
    complete = prepared.where(F.greatest(*[F.col(c).isNull() for c in FEATURES]) == F.lit(False))
    # Without the label column the label indexer is skipped, so unlabelled rows score.
    scored = model.transform(complete.select(KEY, *FEATURES))
    return scored.select(KEY, MD.margin().alias("margin"), MD.positive_probability().alias("probability"),
                         "prediction")


# --- sweep experiment with run logging ---------------------------------------------------

SWEEP_EXPERIMENT = "income-sweep"


def sweep_candidates() -> list[tuple[str, str, float, Estimator]]:
    """Run name, parameter, its value and the classifier of every setting that the sweeps compare."""
    return ([(f"reg-{v}", "regParam", float(v), MD.logistic_regression(reg_param=float(v))) for v in REG_PARAMS]
            + [(f"maxd-{d}", "maxDepth", float(d), MD.decision_tree(d)) for d in MAX_DEPTHS])


def _child_events(parent: str, run_name: str, param: str, value: float, metrics: dict,
                  columns: list[str]) -> list[tuple]:
    run_id = f"{parent}-{run_name}"
    rows = [(param, None, float(value), None)]
    names = {"auc_roc": "au_roc", "auc_pr": "au_prc", "tp": "truePositive", "fp": "falsePositive",
             "tn": "trueNegative", "fn": "falseNegative"}
    rows += [(names[k], None, float(metrics[k]) if metrics[k] is not None else None, None) for k in names]
    rows += [("columns", i, None, c) for i, c in enumerate(columns)]
    return [(SWEEP_EXPERIMENT, run_id, parent, name, idx, val, text) for name, idx, val, text in rows]


def income_sweep_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression and tree sweeps on one split, each fit logged as a child run.

    Encoders are fitted on the training rows only and the encoded features are
    cached across the eight fits.  Every child logs its own parameter, metrics
    and column list once under one parent run, and is saved as a whole
    pipeline (encoders plus classifier).
    """
    from modelyard.operators.runs import append_run_events, new_events

    out_dir = new_work_dir(spark, "income-sweep")
    parent = f"sweep-{out_dir.rsplit('-', 1)[-1]}"
    train_raw, test_raw = release_split(spark, data_dir)
    stages = FT.feature_stages(CATEGORICAL, NUMERIC, label_text_col=LABEL, handle_invalid="skip")
    feature_model = Pipeline(stages=stages).fit(train_raw)
    train = feature_model.transform(train_raw).select(KEY, "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    test = feature_model.transform(test_raw).select(KEY, "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        children = sweep_candidates()
        fitted_all = fit_concurrently([c[3] for c in children], train)
        scored = None
        for (name, _param, _value, _est), fitted in zip(children, fitted_all):
            PipelineModel(stages=feature_model.stages + [fitted]).write().overwrite().save(
                f"{out_dir}/models/{name}")
            part = scored_columns(fitted.transform(test)).withColumn("run_name", F.lit(name))
            scored = part if scored is None else scored.unionByName(part)
        metrics = {r["run_name"]: r.asDict() for r in evaluate(scored, ["run_name"]).collect()}
    finally:
        train.unpersist()
        test.unpersist()
    columns = [c for c in train_raw.columns if c != KEY]
    events = []
    for name, param, value, _ in children:
        events += _child_events(parent, name, param, value, metrics[name], columns)
    event_rows = new_events(spark.createDataFrame(
        events, "experiment string, run_id string, parent_run_id string, name string, idx int, "
                "value double, text string"))
    append_run_events(spark, event_rows, f"{out_dir}/runs")
    rows = [(name, param, value, metrics[name]["auc_roc"], metrics[name]["auc_pr"], metrics[name]["tp"],
             metrics[name]["fp"], metrics[name]["tn"], metrics[name]["fn"]) for name, param, value, _ in children]
    return spark.createDataFrame(
        rows, "run_name string, param string, param_value double, auc_roc double, auc_pr double, "
              "tp bigint, fp bigint, tn bigint, fn bigint")


def save_and_reload(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Save the release model to ``model_path`` (replacing what is there), reload it and score.

    Scores the test records with complete features, labelled or not, with the
    reloaded model: record_id, probability of class 1 and prediction.
    """
    load_release_model(spark, data_dir).write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    prepared = with_split(prepared_records(census_records(spark, data_dir)))
    complete = prepared.where((F.col("split") == "test")
                              & (F.greatest(*[F.col(c).isNull() for c in FEATURES]) == F.lit(False)))
    scored = reloaded.transform(complete.select(KEY, *FEATURES))
    return scored.select(KEY, MD.positive_probability().alias("probability"), "prediction")
