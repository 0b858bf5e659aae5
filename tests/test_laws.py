"""Laws the jobs without a SQL statement must satisfy on the sample tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from modelyard.plans import census, digits, images, scoring
from modelyard.sources.tables import read_table


def test_seeded_split_is_complete_and_near_seventy_percent(spark, sf001):
    split = census.seeded_random_split(spark, sf001)
    n = read_table(spark, sf001, "census_rows").count()
    assert split.count() == n and split.select("record_id").distinct().count() == n
    train = split.where(F.col("split") == "train").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    assert sorted(split.collect()) == sorted(census.seeded_random_split(spark, sf001).collect())


def test_preview_and_names(spark, sf001):
    preview = census.preview_rows(spark, sf001)
    n = read_table(spark, sf001, "census_rows").count()
    assert preview.select("record_id").distinct().count() == min(5000, n)
    names = census.normalize_column_names(spark, sf001).orderBy("position").collect()
    assert [r.source_name for r in names] == read_table(spark, sf001, "census_rows").columns
    assert all(r.name == r.source_name.replace("-", "_") for r in names)


def test_boundary_probe_flips_at_the_root(spark, data_root):
    from modelyard.plans import training
    sf01 = os.path.join(data_root, "sf0.1")
    terms = {r.term: r.coefficient for r in training.logreg_single_feature(spark, sf01).collect()}
    root = -terms["intercept"] / terms["hours_per_week"]
    rows = training.boundary_probe(spark, sf01).collect()
    assert rows and all(65 < r.hours_per_week < 69 for r in rows)
    for r in rows:
        assert (r.prediction == 1.0) == ((r.hours_per_week - root) * terms["hours_per_week"] > 0)
    by_hours = sorted({(r.hours_per_week, r.probability) for r in rows})
    probs = [p for _, p in by_hours]
    assert probs == sorted(probs) or probs == sorted(probs, reverse=True)


def test_collected_results_are_the_array_requests(spark, sf001):
    results = {r.request_id: r.result for r in scoring.score_requests_batch(spark, sf001).collect()}
    collected = {r.request_id: r.response for r in scoring.collect_request_results(spark, sf001).collect()}
    assert collected == {k: v for k, v in results.items() if v.startswith('{"result"')}
    for response in collected.values():
        assert response.startswith('{"result": "') and response.endswith('"}')


def test_image_classifier_generalises(spark, sf001):
    final = {r.split: r for r in images.train_image_classifier(spark, sf001).collect()}
    assert final["test"].accuracy >= 0.8
    history = images.image_training_history(spark, sf001).collect()
    assert sorted({r.epoch for r in history}) == list(range(1, 31))
    last = {r.split: r for r in history if r.epoch == 30}
    assert last["train"].accuracy == final["train"].accuracy
    assert last["validation"].loss == final["test"].loss
    assert all(0 <= r.accuracy <= 1 and r.loss >= 0 for r in history)


def test_image_inference_laws(spark, sf001):
    folder = images.classify_image_folder(spark, sf001)
    split = images.image_ordinal_split(spark, sf001).select("blob_id", "split")
    test_rows = folder.join(split, "blob_id").where(F.col("split") == "test")
    assert test_rows.count() > 0
    assert test_rows.where(F.col("wrong")).count() <= 0.2 * test_rows.count()
    requests = images.classify_image_requests(spark, sf001)
    assert requests.where((F.col("status") == "ok") != F.col("class_name").isNotNull()).count() == 0
    assert requests.count() == read_table(spark, sf001, "image_requests").select("request_id").distinct().count()


def test_class_balance_and_scaling(spark, sf001):
    balance = images.image_class_balance(spark, sf001).collect()
    assert len(balance) == 10
    scan = images.image_blob_scan(spark, sf001)
    assert sum(r.n_train + r.n_test for r in balance) == scan.count()
    scaled = {r.blob_id: r.scaled for r in images.scale_pixels(spark, sf001).collect()}
    for r in scan.collect():
        assert len(scaled[r.blob_id]) == len(r.pixels) == r.height * r.width * 3
        assert all(abs(s - p / 255) < 1e-6 for s, p in zip(scaled[r.blob_id], r.pixels))


def test_digit_counts_are_sums_of_loaded_rows(spark, sf001):
    loaded = digits.load_digit_shards(spark, sf001).collect()
    counts = {r.label: r for r in digits.digit_class_counts(spark, sf001).collect()}
    assert sum(r.n for r in counts.values()) == len(loaded)
    for label, row in counts.items():
        pixels = [p for d in loaded if d.label == label for p in d.pixels]
        assert row.mean_pixel == sum(pixels) / len(pixels)
