"""Calibration against every possible pooling, explanations against margins, and replays of models."""

from __future__ import annotations

import json
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import models as MD
from modelyard.operators.calibration import calibration_stairs
from modelyard.plans import decisions, digits, training
from modelyard.sources.census import FEATURES


def fitted_shares(rows):
    """The calibrated chance at each score: the highest start of the lowest mean of any run of scores around it."""
    points = {}
    for score, label in rows:
        n, positive = points.get(score, (0, 0))
        points[score] = n + 1, positive + int(label)
    scores = sorted(points)
    n = np.cumsum([0] + [points[s][0] for s in scores]).tolist()
    positive = np.cumsum([0] + [points[s][1] for s in scores]).tolist()
    mean = lambda low, high: Fraction(positive[high + 1] - positive[low], n[high + 1] - n[low])
    return {s: max(min(mean(low, high) for high in range(i, len(scores))) for low in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_is_the_best_rising_staircase(spark):
    random = np.random.default_rng(5)
    groups = {"hot": [(round(p, 2), float(random.random() < p)) for p in random.random(3000).tolist()],
              "plain": [(p, float(random.random() < p)) for p in random.random(60).tolist()],
              "falling": [(p / 40, float(p < 20)) for p in range(40)], "perfect": [(p / 40, float(p >= 20)) for p in range(40)],
              "one": [(0.0, 1.0)], "tied": [(0.5, 0.0), (0.5, 1.0), (-0.0, 0.0), (0.0, 0.0)]}
    rows = [(g, *row) for g, own in groups.items() for row in own]
    rows += [("one", None, 1.0), ("one", float("nan"), 1.0), ("one", 0.3, None), ("unusable", None, None)]
    table = spark.createDataFrame(rows, "run string, probability double, label double").repartition(7)
    found = {}
    for row in calibration_stairs(table, "run").orderBy("run", "step").collect():
        found.setdefault(row.run, []).append(row)
    assert found.keys() == groups.keys()
    for group, stairs in found.items():
        shares = fitted_shares(groups[group])
        expected = sorted(set(shares.values()))
        assert [Fraction(s.n_positive, s.n_scored) for s in stairs] == expected
        assert [s.step for s in stairs] == list(range(1, len(expected) + 1))
        for stair, share in zip(stairs, expected):
            own = [score for score, other in shares.items() if other == share]
            assert (stair.prob_from, stair.prob_to) == (min(own), max(own))
            assert stair.n_scored == sum(stair.prob_from <= score <= stair.prob_to for score, _ in groups[group])
    assert calibration_stairs(table.limit(0), "run").collect() == []


@pytest.fixture(scope="module")
def models(spark, sf0001):
    train, _ = training.release_split(spark, sf0001)
    current, tree = (training.release_pipeline(c).fit(train) for c in (None, MD.decision_tree(3)))
    return train, current, tree


def test_contributions_sum_to_the_margin(models):
    train, model, _ = models
    parts = decisions.feature_contributions(model, train)
    usual = model.transform(train).agg(F.avg(MD.margin())).first()[0]
    # All numbers are columns of one pass, so each row is compared with itself.
    rows = model.transform(train.limit(500)).select(MD.margin().alias("margin"), *[parts[f].alias(f) for f in FEATURES]).collect()
    assert rows
    for row in rows:
        assert sum(row[f] for f in FEATURES) == pytest.approx(row.margin - usual, abs=1e-7)
    means = train.select(*[F.avg(parts[f]).alias(f) for f in FEATURES]).first()
    assert all(abs(mean) < 1e-8 for mean in means)


def test_explanations_cover_scored_elements_only(spark, models):
    train, model, _ = models
    person = {k: v for k, v in train.first().asDict().items() if k in FEATURES}
    # Made-up audit rows.
    audit = spark.createDataFrame(
        [(1, 0, "m", json.dumps(person), "scored"), (1, 2, "m", json.dumps(person | {"age": 99}), "scored"),
         (1, 1, "m", "7", "rejected")], "request_id bigint, pos int, model_name string, input string, status string")
    found = decisions.explain_audit_trail(audit.withColumn("received_at", F.current_timestamp()), model, train).collect()
    values = {(r.request_id, r.pos, r.feature): r.value for r in found}
    assert len(found) == len(values) == 2 * len(FEATURES)
    assert values == {(1, pos, f): str(99 if (pos, f) == (2, "age") else person[f]) for pos in (0, 2) for f in FEATURES}


def test_replay_compares_two_models(spark, sf0001, models):
    _, current, tree = models
    requests = spark.read.parquet(os.path.join(sf0001, "score_requests.parquet")).dropDuplicates(["request_id"])
    counts = lambda *pair: {r.caller: r for r in decisions.changes_by_caller(decisions.replayed_requests(requests, *pair)).collect()}
    same, there, back = counts(current, current), counts(current, tree), counts(tree, current)
    assert same and all((r.n_raised, r.n_lowered, r.mean_shift) == (0, 0, 0) for r in same.values())
    assert sum(r.n_raised + r.n_lowered for r in there.values()) > 0
    assert {c: (r.n_scored, r.n_raised, r.n_lowered) for c, r in there.items()} == {
        c: (r.n_scored, r.n_lowered, r.n_raised) for c, r in back.items()}
    assert all(r.mean_shift == pytest.approx(-back[c].mean_shift) for c, r in there.items())


def test_a_category_the_model_lacks_has_no_decision(models):
    train, model, _ = models
    rows = train.limit(3).withColumn("sex", F.when(F.col("record_id") == train.limit(3).agg(F.min("record_id")).first()[0], "new")
                                     .otherwise(F.col("sex")))
    found = decisions.with_decision(rows, model, "own").collect()
    assert len(found) == 3
    assert sorted(r.own_prediction is None for r in found) == [False, False, True]
    assert all((r.sex == "new") == (r.own_probability is None) for r in found)


def test_digits_are_learned_and_all_accounted_for(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    found = {r.split: r for r in digits.train_digit_classifier(spark, data_dir).collect()}
    usable = digits.load_digit_shards(spark, data_dir).where("height = 28 AND width = 28 AND label <= 9").count()
    assert sum(r.n_images for r in found.values()) == usable
    assert found["train"].n_images < 100 or found["test"].accuracy >= 0.9
