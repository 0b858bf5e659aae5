"""Drift and percentiles against plain computations on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from modelyard.plans import monitoring


def _groups(rows):
    out = {}
    for group, feature, value in rows:
        out.setdefault((group, feature), []).append(value)
    return out


def _table(spark, rows, kind):
    return spark.createDataFrame(rows, f"grp string, feature string, value {kind}").repartition(3)


def test_numeric_drift_is_the_largest_distance_of_cumulative_shares(spark):
    random = np.random.default_rng(2)
    training = [(None, f, int(v)) for f, spread in (("a", 4), ("b", 900)) for v in random.normal(0, spread, 300)]
    rows = [(g, f, int(v)) for g, f, shift in (("x", "a", 0), ("x", "b", 400), ("y", "a", 30), ("z", "a", -30)) for v in random.normal(shift, 5, 40)]
    rows += [("same", f, v) for _, f, v in training] + [("one", "a", 0), ("one", "untrained", 7)] + [("hot", "b", 3)] * 500
    known = {f: np.array(own) for (_, f), own in _groups(training).items()}
    expected = {}
    for (g, f), own in _groups(rows).items():
        own, base = np.array(own), known.get(f, np.array([]))
        points = np.concatenate([own, base])
        share = lambda values: (values[:, None] <= points).mean(axis=0) if len(values) else np.zeros(len(points))
        expected[g, f] = (len(own), pytest.approx(np.abs(share(own) - share(base)).max(), abs=1e-12))
    found = monitoring.numeric_drift(_table(spark, rows, "bigint"), _table(spark, training, "bigint").drop("grp"), ["grp"])
    found = {(r.grp, r.feature): (r.n_inputs, r.drift) for r in found.collect()}
    assert found == expected and found["same", "a"][1] == 0 and found["y", "a"][1] == 1


def test_categorical_drift_counts_categories_of_either_side(spark):
    training = [(None, "c", v) for v in "aaab"] + [(None, "d", "k")]
    rows = [("x", "c", v) for v in "aaab"] + [("y", "c", v) for v in ("A", "a ", "b", "b")] + [("y", "d", "k"), ("z", "c", "new")]
    found = monitoring.categorical_drift(_table(spark, rows, "string"), _table(spark, training, "string").drop("grp"), ["grp"])
    assert {(r.grp, r.feature): (r.n_inputs, r.drift) for r in found.collect()} == {
        ("x", "c"): (4, 0.0), ("y", "c"): (4, 0.75), ("y", "d"): (1, 0.0), ("z", "c"): (1, 1.0)}


def test_percentiles_are_values_that_occur(spark):
    random = np.random.default_rng(3)
    groups = {"one": [5], "ties": [1] * 99 + [7], "hot": random.integers(-50, 50, 2000).tolist(), "twenty": list(range(20))}
    rows = spark.createDataFrame([(g, v) for g, own in groups.items() for v in own], "grp string, value bigint").repartition(5)
    for r in monitoring.exact_percentiles(rows, ["grp"], "value").collect():
        own = sorted(groups[r.grp])
        assert r.n == len(own)
        assert [r.p50, r.p90, r.p95, r.p99] == [own[-(-p * len(own) // 100) - 1] for p in monitoring.PERCENTILES]
