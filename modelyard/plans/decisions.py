"""Single decisions of a saved model: what drove each one, and what another model would have decided."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import models as MD
from modelyard.operators import scoring as SC
from modelyard.operators.features import category_labels
from modelyard.plans.scoring import distinct_requests, read_audit_trail, run_scoring
from modelyard.plans.training import load_release_model, release_pipeline, release_split
from modelyard.session import new_work_dir
from modelyard.sources import requests as RQ
from modelyard.sources.census import CATEGORICAL, FEATURES, NUMERIC
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = ("explain_scored_requests", "replay_candidate_model")

CANDIDATE_DEPTH = 5


def feature_contributions(model: PipelineModel, fitted_on: DataFrame) -> dict[str, Column]:
    """Per feature, the part of a linear model's margin that it adds, less that part's mean over ``fitted_on``.

    A number adds its coefficient times its value, a category its own
    coefficient.  The expressions hold the model's coefficients, so they are as
    small as the model.
    """
    means = model.transform(fitted_on).select(Summarizer.mean(F.col("features"))).first()[0]
    weights = iter(zip(model.stages[-1].coefficients.toArray().tolist(), means.toArray().tolist()))
    labels = category_labels(model)
    found = {}
    for name in CATEGORICAL:
        own = [next(weights) for _ in labels[name][:-1]] + [(0.0, 0.0)]  # the last category has no position
        usual = sum(weight * mean for weight, mean in own)
        parts = [F.lit(part) for label, (weight, _) in zip(labels[name], own) for part in (label, weight - usual)]
        found[name] = F.create_map(*parts)[F.col(name)]
    for name in NUMERIC:
        weight, mean = next(weights)
        found[name] = F.lit(weight) * (F.col(name) - F.lit(mean))
    return found


def explain_audit_trail(audit: DataFrame, model: PipelineModel, fitted_on: DataFrame) -> DataFrame:
    """One row per scored element of an audit trail and feature: its value as text and its contribution.

    ``model`` is the linear model that scored the trail, ``fitted_on`` the
    records it was trained on.  Elements are read from the inputs as audited;
    there is no shuffle.
    """
    # Each audited element stands for a request of one element, keyed by its place.
    single = audit.where(F.col("status") == "scored").select(
        F.struct("request_id", "pos").alias("request_id"), "model_name", "received_at",
        F.concat(F.lit("["), "input", F.lit("]")).alias("payload"))
    elements = SC.check_payloads(single, category_labels(model)).select("request_id.*", *FEATURES)
    parts = feature_contributions(model, fitted_on)
    return elements.select("request_id", "pos", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value"), parts[name].alias("contribution"))
        for name in FEATURES])))


def explain_scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input field pushed each scored record's prediction up or down.

    Saves the release model, scores all requests with it and explains the audit
    trail with the saved model (``explain-*``).  Use ``explain_audit_trail`` for
    a trail that exists already.
    """
    out = new_work_dir(spark, "explain")
    load_release_model(spark, data_dir).write().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    run = run_scoring(spark, distinct_requests(spark, data_dir), model, out, batch_id=0)
    return explain_audit_trail(read_audit_trail(spark, run), model, release_split(spark, data_dir)[0])


def with_decision(rows: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """Add ``<name>_probability`` and ``<name>_prediction``; NULL for a row with a category the model doesn't know.

    Such a row goes through the model with placeholder values, so none is lost.
    """
    labels = category_labels(model)
    known = F.lit(True)
    for column in CATEGORICAL:
        known = known & F.col(column).isin(labels[column])
    judged = rows.select(F.struct("*").alias("_row"), known.alias("_known"))
    usable = judged.select("*", *[
        F.when(F.col("_known"), F.col(f"_row.{c}")).otherwise(F.lit(labels[c][0] if c in labels else 0)).alias(c) for c in FEATURES])
    return model.transform(usable).select(
        "_row.*", F.when(F.col("_known"), MD.positive_probability()).alias(f"{name}_probability"),
        F.when(F.col("_known"), F.col("prediction")).alias(f"{name}_prediction"))


def replayed_requests(requests: DataFrame, current: PipelineModel, candidate: PipelineModel) -> DataFrame:
    """Both models' decisions on every element that the current model can score, with its request's caller.

    ``requests`` has one row per request.  An element that only the current
    model knows has no candidate decision.
    """
    # The caller travels with the request's key.
    keyed = requests.select(F.struct("request_id", "caller").alias("request_id"), "model_name", "received_at", "payload")
    checked = SC.check_payloads(keyed, category_labels(current)).where(F.col("pos").isNotNull() & F.col("reason").isNull())
    elements = checked.select("request_id.*", "pos", *FEATURES)
    both = with_decision(with_decision(elements, current, "current"), candidate, "candidate")
    return both.drop(*FEATURES)


def changes_by_caller(decisions: DataFrame) -> DataFrame:
    """Per caller: elements, decisions the candidate raises or lowers, and the mean shift of the probability."""
    before, after = F.col("current_prediction"), F.col("candidate_prediction")
    return decisions.groupBy("caller").agg(
        F.count("*").alias("n_scored"), F.count_if((before == 0) & (after == 1)).alias("n_raised"),
        F.count_if((before == 1) & (after == 0)).alias("n_lowered"),
        F.avg(F.col("candidate_probability") - F.col("current_probability")).alias("mean_shift"))


def replay_candidate_model(spark: SparkSession, data_dir: str, current_path: str | None = None,
                           candidate_path: str | None = None) -> DataFrame:
    """Per caller, how many recorded decisions a candidate model would change.

    Compares two saved models; without paths, the release model and a tree of
    depth five, both fitted on the current records and saved first.  Writes
    every changed decision, and every one the candidate cannot make, under
    ``replay-*/changed``.  Nothing is added to an audit trail.
    """
    out = new_work_dir(spark, "replay")
    train, _ = release_split(spark, data_dir)
    models = []
    for name, path, classifier in (("current", current_path, None),
                                   ("candidate", candidate_path, MD.decision_tree(CANDIDATE_DEPTH))):
        if path is None:
            path = f"{out}/{name}"
            release_pipeline(classifier).fit(train).write().save(path)
        models.append(PipelineModel.load(path))
    raw = read_table(spark, data_dir, "score_requests").select("request_id", "caller", "model_name", "received_at", "payload")
    decisions = replayed_requests(RQ.first_deliveries(raw), *models).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = ~F.col("current_prediction").eqNullSafe(F.col("candidate_prediction"))
        decisions.where(changed).select("request_id", "pos", "current_probability", "candidate_probability").write.parquet(f"{out}/changed")
        changes_by_caller(decisions).write.parquet(f"{out}/callers")
    finally:
        decisions.unpersist()
    return spark.read.parquet(f"{out}/callers")
