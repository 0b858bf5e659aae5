"""Request validation and scoring against a plain-Python check of every payload."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from modelyard.operators.features import category_labels
from modelyard.plans import scoring, training
from modelyard.sources.census import CATEGORICAL, FEATURES, NUMERIC
from modelyard.sources.requests import request_json_scan


class _Invalid(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise _Invalid(name)


def python_reasons(payload, vocabulary):
    """(pos, reason) of every refused part of a payload, by the documented rules."""
    try:
        doc = json.loads(payload, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        return [(None, "not_json_array")]
    if not isinstance(doc, list):
        return [(None, "not_json_array")]
    if not doc:
        return [(None, "empty")]
    out = []
    for pos, e in enumerate(doc):
        if not isinstance(e, dict):
            out.append((pos, "not_object"))
        elif any(f not in e for f in FEATURES):
            out.append((pos, "missing_field"))
        elif any(e[f] is None for f in FEATURES):
            out.append((pos, "null_field"))
        elif any(not (isinstance(e[f], int) and not isinstance(e[f], bool) and -2**31 <= e[f] < 2**31)
                 for f in NUMERIC) or any(not isinstance(e[f], str) for f in CATEGORICAL):
            out.append((pos, "wrong_type"))
        elif any(e[f] not in vocabulary[f] for f in CATEGORICAL):
            out.append((pos, "unseen_category"))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_match_python_rules(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    vocabulary = {c: set(v) for c, v in category_labels(training.load_release_model(spark, data_dir)).items()}
    firsts = scoring.distinct_requests(spark, data_dir).select("request_id", "payload").collect()
    expected = sorted((r.request_id, pos, reason) for r in firsts
                      for pos, reason in python_reasons(r.payload, vocabulary))
    got = sorted(tuple(r) for r in scoring.score_request_rejects(spark, data_dir).collect())
    key = lambda t: (t[0], -1 if t[1] is None else t[1])
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_results_have_one_slot_per_element(spark, sf001):
    results = scoring.score_requests_batch(spark, sf001)
    rows = results.collect()
    ids = [r.request_id for r in rows]
    assert len(ids) == len(set(ids))
    rejects = scoring.score_request_rejects(spark, sf001).where(F.col("pos").isNotNull()).collect()
    refused = {(r.request_id, r.pos) for r in rejects}
    for r in rows:
        if r.result.startswith('{"error"'):
            assert r.n_records == 0
            continue
        slots = json.loads(r.result)["result"].split(",")
        assert len(slots) == r.n_records
        assert sum(s == "" for s in slots) == r.n_rejected
        for pos, s in enumerate(slots):
            assert (s == "") == ((r.request_id, pos) in refused)
            assert s in ("", "1.0", "0.0")


def test_audit_has_one_row_per_element(spark, sf001):
    audit = scoring.audit_capture(spark, sf001)
    keys = audit.select("request_id", "pos")
    assert keys.count() == keys.distinct().count()
    scored = audit.where(F.col("status") == "scored")
    assert scored.where(F.col("probability").isNull() | F.col("prediction").isNull()).count() == 0
    rejected = audit.where(F.col("status") == "rejected")
    assert rejected.where(F.col("prediction").isNotNull()).count() == 0


def test_request_json_scan_types(spark):
    # Made-up payloads for the test, covering the dirty cases the parser must survive.
    good = {"age": 61, "workclass": "Private", "fnlwgt": 100001, "education": "Masters",
            "education_num": 14, "marital_status": "Widowed", "occupation": "Sales",
            "relationship": "Unmarried", "race": "Other", "sex": "Female", "capital_gain": 12,
            "capital_loss": 3, "hours_per_week": 22, "native_country": "Portugal"}
    odd = dict(good, age="61", comment="ünïcode")
    payloads = [(1, json.dumps([good, odd, 5])), (2, "[{'age': None}]"), (3, "[]"), (4, None), (5, '{"a": 1}')]
    at = dt.datetime(2026, 1, 5, 12, 0, 0)
    df = spark.createDataFrame(
        [(i, p, at) for i, p in payloads], "request_id long, payload string, received_at timestamp")
    rows = {(r.request_id, r.pos): r for r in request_json_scan(df).collect()}
    assert set(rows) == {(1, 0), (1, 1), (1, 2)}
    assert rows[(1, 0)].age == 61 and rows[(1, 0)].native_country == "Portugal"
    assert rows[(1, 1)].age is None and rows[(1, 1)].fnlwgt == 100001
    assert all(rows[(1, 2)][c] is None for c in FEATURES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_json_scan_matches_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    firsts = scoring.distinct_requests(spark, data_dir).select("request_id", "payload").collect()
    expected = []
    for r in firsts:
        try:
            doc = json.loads(r.payload, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, list):
            continue
        for pos, e in enumerate(doc):
            e = e if isinstance(e, dict) else {}
            vals = []
            for c in FEATURES:
                v = e.get(c)
                if c in NUMERIC:
                    ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
                else:
                    ok = isinstance(v, str)
                vals.append(v if ok else None)
            expected.append((r.request_id, pos, *vals))
    got = [tuple(row) for row in scoring.request_json_scan(spark, data_dir).collect()]
    key = lambda t: (t[0], t[1])
    assert sorted(got, key=key) == sorted(expected, key=key)


def _requests(spark, *rows):
    at = dt.datetime(2026, 3, 1, 8)
    return spark.createDataFrame([(i, name, at, payload) for i, name, payload in rows],
                                 "request_id bigint, model_name string, received_at timestamp, payload string")


def test_audit_keeps_inputs_and_names_as_sent(spark, sf0001, tmp_path):
    # Made-up payloads whose numbers, field order, names and escapes a rewritten text would change.
    sent = ['{"b":39.0,"a":1}', '1e2', '{"z": [1.50, {"y": "],\\" [", "x": null}]}', '"\\u00e9, ]"', "-0.0"]
    requests = _requests(spark, (1, "007", f"[ {sent[0]} ,{sent[1]},\n{sent[2]},{sent[3]}, {sent[4]}]"), (2, "", "[true]"), (3, " a", "[]"))
    model = training.load_release_model(spark, sf0001)
    run = scoring.run_scoring(spark, requests, model, str(tmp_path), batch_id=3)
    trail = scoring.read_audit_trail(spark, run).orderBy("request_id", "pos").collect()
    assert [(r.model_name, r.input) for r in trail] == [("007", s) for s in sent] + [("", "true")]
    assert {r.status for r in trail} == {"rejected"}

    scoring.run_scoring(spark, requests, model, str(tmp_path), batch_id=3)  # a retry replaces its own rows
    assert scoring.read_audit_trail(spark, run).count() == len(trail)
    with pytest.raises(ValueError, match="batch 3"):
        scoring.run_scoring(spark, _requests(spark, (9, "m", "[1]")), model, str(tmp_path), batch_id=3)


def test_audit_of_unusable_payloads_is_empty(spark, sf0001, tmp_path):
    model = training.load_release_model(spark, sf0001)
    run = scoring.run_scoring(spark, _requests(spark, (1, "m", None), (2, "m", "{")), model, str(tmp_path), batch_id=0)
    assert scoring.read_audit_trail(spark, run).count() == 0


def test_text_after_the_array_is_refused(spark):
    # Made-up payloads that go on after a complete array.
    payloads = ['[1],"<end>"] x', "[1] x", "[1],2", '[1],"', " [1]\n"]
    rows = _requests(spark, *[(i, "m", p) for i, p in enumerate(payloads)])
    assert [r.request_id for r in request_json_scan(rows).collect()] == [4]
