"""Training jobs: maximum-likelihood fit, tree and sweep laws, release metrics, run logging."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from modelyard.plans import census, training
from tests.oracle import duckdb_rows


def test_single_feature_fit_is_the_mle(spark, sf001):
    got = {r.term: r.coefficient for r in training.logreg_single_feature(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, r"""
        SELECT hours_per_week::DOUBLE, CASE WHEN regexp_replace(trim(income), '\.$', '') = '>50K' THEN 1 ELSE 0 END
        FROM census_rows
        WHERE hours_per_week IS NOT NULL AND regexp_replace(trim(income), '\.$', '') IN ('<=50K', '>50K')
          AND ('0x' || substr(md5('122423:' || record_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7""")
    x = np.array([[1.0, r[0]] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    w = np.zeros(2)
    for _ in range(30):  # Newton's method on the log-likelihood
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    assert got["intercept"] == pytest.approx(w[0], abs=1e-6)
    assert got["hours_per_week"] == pytest.approx(w[1], abs=1e-8)


def test_tree_and_sweep_laws(spark, sf001):
    tree = training.decision_tree_depth3(spark, sf001)
    assert tree.select("probability").distinct().count() <= 8
    assert tree.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0

    regs = training.sweep_regularization(spark, sf001).collect()
    assert sorted(r.reg_param for r in regs) == [0.0, 0.01, 0.5, 2.0]
    assert all(r.tp + r.fp + r.tn + r.fn == r.n_test for r in regs)
    depths = training.sweep_tree_depth(spark, sf001).collect()
    assert sorted(r.max_depth for r in depths) == [1, 3, 5, 10]
    assert len({r.n_test for r in depths + regs}) == 1


def test_release_model_metrics_and_predictions(spark, sf001):
    row = training.train_release_model(spark, sf001).first()
    assert row.tp + row.fp + row.tn + row.fn == row.n_scored <= row.n_test
    assert 0.5 < row.auc_roc <= 1.0
    pred = training.predict_rows(spark, sf001)
    bad = pred.where((F.abs(F.col("probability") - 1 / (1 + F.exp(-F.col("margin")))) > 1e-12)
                     | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0
    unlabelled = census.census_records(spark, sf001).where(F.col("income").isNull()).select("record_id")
    assert pred.join(unlabelled, "record_id").count() > 0


def test_feature_terms_follow_vector_order(spark, sf001):
    coefs = training.logreg_all_features(spark, sf001).collect()
    terms = [r.term for r in sorted(coefs, key=lambda r: (r.position is None, r.position))]
    assert terms[0].startswith("workclass_") and terms[-2] == "hours_per_week" and terms[-1] == "intercept"
    assert len(terms) == len(set(terms))


def test_release_job_writes_its_metrics_document(spark, sf001):
    from modelyard.plans.evaluation import read_metrics_document
    run = training.fit_release_model(spark, sf001)
    doc = read_metrics_document(spark, run.metrics_path).collect()
    assert len(doc) == 1
    m = run.metrics
    assert (doc[0].True_Positives, doc[0].False_Positives, doc[0].True_Negatives, doc[0].False_Negatives) == (
        m["tp"], m["fp"], m["tn"], m["fn"])
    assert doc[0].Area_Under_ROC == m["auc_roc"] and doc[0].Area_Under_PR == m["auc_pr"]
    reloaded = training.PipelineModel.load(run.model_path)
    assert len(reloaded.stages) == len(run.model.stages)
