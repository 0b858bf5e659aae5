"""Image jobs on small made-up landing tables: names, decoding, archives, requests, digits."""

from __future__ import annotations

import base64
import datetime as dt
import glob
import gzip
import io
import json
import os
import struct
import tempfile
import zipfile

import numpy as np
import pytest
from modelyard.plans import digits, image_scores, images

CLASSES = ["airplane", "automobile", "bird", "cat", "deer", "dog", "frog", "horse", "ship", "truck"]
WHEN = dt.datetime(2026, 1, 5)


def test_models_are_ranked_by_accuracy_loss_and_name(spark, tmp_path):
    sure, torn = [1.0] + [0.0] * 9, [0.5, 0.5] + [0.0] * 8
    runs = {"b": [sure, torn], "a": [sure, torn], "best": [sure, sure], "tied": [torn, torn], "wrong": [sure[::-1]] * 2}
    rows = [(i, run, 1, 0, probs) for run, own in runs.items() for i, probs in enumerate(own)] + [(9, "unlabelled", 1, None, sure)]
    spark.createDataFrame(rows, "score_id bigint, run_id string, blob_id bigint, label int, probs array<double>").write.parquet(
        f"{tmp_path}/image_scores.parquet")
    ranked = [r for r in image_scores.compare_image_models(spark, str(tmp_path)).orderBy("rank").collect() if r.run_id != "unlabelled"]
    assert [(r.run_id, r["rank"], r.accuracy) for r in ranked] == [("best", 1, 1), ("a", 2, 1), ("b", 3, 1), ("tied", 4, 1), ("wrong", 5, 0)]


def _idx(magic, dims, payload):
    return gzip.compress(struct.pack(">I" + "I" * len(dims), magic, *dims) + payload)


def test_digit_shards_pair_and_report(spark):
    tmp = tempfile.mkdtemp(prefix="digits-", dir="/tmp")
    img = bytes(range(2 * 3 * 3))
    files = [
        ("d/a-images-idx3-ubyte.gz", _idx(2051, (2, 3, 3), img)),
        ("d/a-labels-idx1-ubyte.gz", _idx(2049, (2,), bytes([4, 7]))),
        ("d/a-images-idx1-ubyte.gz", _idx(2051, (1, 3, 3), img[:9])),  # a stray file, not of the pair
        ("d/b-images-idx3-ubyte.gz", _idx(2051, (2, 3, 3), img)),
        ("d/b-labels-idx1-ubyte.gz", _idx(2049, (1,), bytes([4]))),
        ("d/c-images-idx3-ubyte.gz", _idx(9999, (2, 3, 3), img)),
        ("d/c-labels-idx1-ubyte.gz", _idx(2049, (2,), bytes([1, 2]))),
        ("d/e-images-idx3-ubyte.gz", _idx(2051, (3, 3, 3), img)),
        ("d/e-labels-idx1-ubyte.gz", _idx(2049, (3,), bytes([1, 2, 3]))),
        ("d/f-images-idx3-ubyte.gz", _idx(2051, (1, 3, 3), img[:9])),
    ]
    spark.createDataFrame([(i, p, c) for i, (p, c) in enumerate(files)], "file_id long, path string, content binary") \
        .write.parquet(f"{tmp}/digit_shards.parquet")
    rows = {(r.shard, r.pos): r for r in digits.load_digit_shards(spark, tmp).collect()}
    assert set(rows) == {("d/a", 0), ("d/a", 1)}
    assert rows[("d/a", 1)].label == 7 and list(rows[("d/a", 1)].pixels) == list(img[9:])
    problems = {r.shard: r.reason for r in digits.digit_shard_problems(spark, tmp).collect()}
    assert problems == {"d/b": "count_mismatch", "d/c": "images_bad_magic", "d/e": "images_bad_length",
                        "d/f": "missing_labels"}
