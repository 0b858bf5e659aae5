"""Streams equal their batch jobs, survive restarts and ignore replayed batches."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F
from modelyard.operators.scoring import audit_differences
from modelyard.plans import scoring, training
from modelyard.sources.tables import read_table
from modelyard.streaming.scoring import (REQUEST_SCHEMA, start_scoring_stream, stream_audit_rows,
                                         stream_rejects, stream_results)


def _arrivals(df, col, n):
    ordered = [r[0] for r in df.select(F.unix_micros(col)).orderBy(1).collect()]
    cuts = [ordered[len(ordered) * i // n] for i in range(1, n)]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros(col) >= lo)
        if hi is not None:
            cond = cond & (F.unix_micros(col) < hi)
        yield df.where(cond)


def _drop_last_commit(checkpoint: str) -> None:
    """Forget that the last micro-batch finished, so a restart replays it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_scoring_stream_equals_batch_with_restarts_and_replay(spark, sf0001):
    work = tempfile.mkdtemp(prefix="score-stream-", dir="/tmp")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    model_path = training.fit_release_model(spark, sf0001).model_path
    for part in _arrivals(read_table(spark, sf0001, "score_requests"), "received_at", 3):
        part.coalesce(1).write.mode("append").parquet(landing)
        start_scoring_stream(spark, landing, out, ckpt, model_path).awaitTermination()
    _drop_last_commit(ckpt)
    start_scoring_stream(spark, landing, out, ckpt, model_path).awaitTermination()

    assert _rows(stream_results(spark, out)) == _rows(scoring.score_requests_batch(spark, sf0001))
    assert _rows(stream_rejects(spark, out)) == _rows(scoring.score_request_rejects(spark, sf0001))
    audit = stream_audit_rows(spark, out)
    assert audit.count() == audit.select("request_id", "pos").distinct().count() > 0
    assert audit_differences(audit, scoring.audit_capture(spark, sf0001, model_path)).count() == 0


def test_stream_keeps_the_earliest_delivery_in_any_order(spark, sf0001):
    work = tempfile.mkdtemp(prefix="score-order-", dir="/tmp")
    model = training.load_release_model(spark, sf0001)
    model.write().save(f"{work}/model")
    day = lambda d: dt.datetime(2026, 2, d, 9)
    # Made-up deliveries: request 1 comes last in its first version, request 2 twice in one file.
    arrivals = [[(1, "m", day(5), '[{"late": 1}]'), (2, "m", day(7), "[7]"), (2, "m", day(6), "[6, 6]")],
                [(3, "m", day(1), "no array"), (1, "m", day(9), "[]")],
                [(1, "n", day(2), '[{"first": 1.0}, 2]'), (3, "m", day(3), "[3]")]]
    for rows in arrivals:
        rows = [(i, name, "c", at, at, payload) for i, name, at, payload in rows]
        spark.createDataFrame(rows, REQUEST_SCHEMA).write.mode("append").parquet(f"{work}/landing")
        start_scoring_stream(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt", f"{work}/model").awaitTermination()
    audit = stream_audit_rows(spark, f"{work}/out").orderBy("request_id", "pos").collect()
    assert [(r.request_id, r.pos, r.model_name, r.received_at, r.input) for r in audit] == [
        (1, 0, "n", day(2), '{"first": 1.0}'), (1, 1, "n", day(2), "2"), (2, 0, "m", day(6), "6"), (2, 1, "m", day(6), "6")]
    results = {r.request_id: r.result for r in stream_results(spark, f"{work}/out").collect()}
    assert results == {1: '{"result": ","}', 2: '{"result": ","}', 3: '{"error": "not_json_array"}'}
    assert {(r.request_id, r.pos) for r in stream_rejects(spark, f"{work}/out").collect()} == {(1, 0), (1, 1), (2, 0), (2, 1), (3, None)}


def test_stream_gathers_the_audit_rows_of_a_model_and_day(spark, sf0001, tmp_path):
    training.load_release_model(spark, sf0001).write().save(f"{tmp_path}/model")
    at = dt.datetime(2026, 2, 3, 9)
    # Made-up requests of one model and day, enough for every task to get some.
    rows = [(i, "m", "c", at, at, "[1, 2]") for i in range(200)]
    spark.createDataFrame(rows, REQUEST_SCHEMA).write.parquet(f"{tmp_path}/landing")
    start_scoring_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/ckpt", f"{tmp_path}/model").awaitTermination()
    for table in ("audit_inputs", "audit_predictions"):
        assert len(glob.glob(f"{tmp_path}/out/{table}/batch_id=0/model=m/day=*/*.parquet")) == 1
    assert len(glob.glob(f"{tmp_path}/out/rejects/batch_id=0/*.parquet")) == 1
    assert stream_audit_rows(spark, f"{tmp_path}/out").count() == 400
