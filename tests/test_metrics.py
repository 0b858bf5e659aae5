"""Evaluation metrics on small hand-built score tables, including degenerate ones."""

from __future__ import annotations

import itertools
import random

import pytest

from modelyard.operators import metrics as M


def brute_force_auc(rows):
    """Probability that a random positive outscores a random negative (ties count half)."""
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_force_pr(rows):
    """Trapezoid area under (recall, precision) over distinct thresholds, starting at recall 0."""
    n_pos = sum(y for _, y in rows)
    if n_pos == 0:
        return None
    points = []
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        points.append((tp / n_pos, tp / (tp + fp)))
    area, prev = 0.0, (0.0, points[0][1])
    for r, p in points:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    return area


def _frame(spark, groups):
    rows = [(g, float(s), float(y), float(s >= 0.5)) for g, data in groups.items() for s, y in data]
    return spark.createDataFrame(rows, "run_id string, probability double, label double, prediction double")


def test_areas_match_brute_force(spark):
    rng = random.Random(7)
    groups = {
        "ties": [(rng.choice([0.1, 0.5, 0.9]), rng.randint(0, 1)) for _ in range(200)],
        "continuous": [(rng.random(), rng.randint(0, 1)) for _ in range(300)],
        "all_tied": [(0.3, y) for y in [0, 1, 1, 0, 1]],
        "one_class": [(rng.random(), 1) for _ in range(20)],
        "perfect": [(0.9, 1), (0.8, 1), (0.2, 0), (0.1, 0)],
    }
    out = {r.run_id: r for r in M.curve_areas(_frame(spark, groups), ["run_id"], num_parts=4).collect()}
    for g, data in groups.items():
        expected_roc = brute_force_auc(data)
        expected_pr = brute_force_pr(data)
        assert (out[g].auc_roc is None) == (expected_roc is None)
        if expected_roc is not None:
            assert out[g].auc_roc == pytest.approx(expected_roc, abs=1e-12)
        assert out[g].auc_pr == pytest.approx(expected_pr, abs=1e-12)


def test_binned_equals_exact_when_few_scores(spark):
    rng = random.Random(3)
    data = {"r": [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(500)]}
    exact = M.curve_areas(_frame(spark, data), ["run_id"]).first().auc_roc
    binned = M.curve_areas(_frame(spark, data), ["run_id"], num_bins=1000).first().auc_roc
    assert binned == pytest.approx(exact, abs=1e-15)


def test_binned_close_to_exact_with_many_scores(spark):
    rng = random.Random(5)
    data = {"r": [(rng.random(), int(rng.random() < 0.3)) for _ in range(5000)]}
    exact = M.curve_areas(_frame(spark, data), ["run_id"]).first().auc_roc
    binned = M.curve_areas(_frame(spark, data), ["run_id"], num_bins=1000).first().auc_roc
    assert abs(binned - exact) <= 0.002


def test_precision_recall_null_when_undefined(spark):
    scored = spark.createDataFrame([("a", 0.0, 0.0), ("a", 1.0, 0.0), ("b", 0.0, 1.0)],
                                   "run_id string, label double, prediction double")
    counts = M.confusion_counts(scored, ["run_id"])
    out = {r.run_id: r for r in M.precision_recall(counts, ["run_id"]).collect()}
    assert out["a"].precision is None and out["a"].recall == 0.0
    assert out["b"].precision == 0.0 and out["b"].recall is None


def test_running_totals_span_slices(spark):
    rows = [("g", i, 1) for i in range(1000)] + [("h", i, 2) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, s long, c long")
    out = M.running_totals(df, ["g"], "s", ["c"], descending=False, num_parts=7).collect()
    for r in out:
        step = 1 if r.g == "g" else 2
        assert r.cum_c == (r.s + 1) * step and r.cum_rows == r.s + 1


def test_argmax_ties_lowest(spark):
    df = spark.createDataFrame([([0.1, 0.5, 0.5],), ([0.2, 0.2],)], "p array<double>")
    assert [r[0] for r in df.select(M.argmax_index(df.p)).collect()] == [1, 0]


def test_probability_of_a_class_that_does_not_exist(spark):
    rows = spark.createDataFrame([([1.0, 3.0], 1), ([1.0, 3.0], -1), ([1.0, 3.0], 2), ([1.0, 3.0], None)], "probs array<double>, label int")
    found = rows.select(M.true_class_probability(rows.probs, rows.label).alias("p")).collect()
    assert [r.p for r in found] == [0.75, None, None, None]
