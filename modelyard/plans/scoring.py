"""Batch scoring of stored requests with the saved release model, and request-log reports.

``score_requests`` holds requests as received: copies of a row, redeliveries
of a request id with a later ``received_at``, late arrivals, and dirty
payloads.  The scoring job counts each request id once (its first delivery),
validates each record against the training schema and the model's category
vocabulary, scores the valid records, and writes results, rejects and two
audit tables that share the key (request_id, pos).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import scoring as SC
from modelyard.plans.training import load_release_model, release_vocabulary
from modelyard.session import new_work_dir
from modelyard.sources import requests as RQ
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "score_requests_batch",
    "score_request_rejects",
    "collect_request_results",
    "audit_capture",
    "request_json_scan",
    "request_volume_by_model_day",
    "request_delivery_audit",
    "request_delivery_by_caller",
)


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of every request id."""
    raw = read_table(spark, data_dir, "score_requests").select(
        "request_id", "model_name", "received_at", "payload")
    return RQ.first_deliveries(raw)


@dataclass
class ScoringRun:
    """Paths of the tables one scoring run or stream writes."""
    results: str
    rejects: str
    audit_inputs: str
    audit_predictions: str

    @classmethod
    def under(cls, out_dir: str) -> ScoringRun:
        return cls(*(f"{out_dir}/{name}" for name in ("results", "rejects", "audit_inputs", "audit_predictions")))


def run_scoring(spark: SparkSession, requests: DataFrame, model, out_dir: str,
                batch_id: int) -> ScoringRun:
    """Score distinct requests and write every output table under ``out_dir``.

    Outcomes are computed once and kept (memory, then disk) while the four
    tables are written from them.  Every table is partitioned by ``batch_id``
    (audit tables also by model and day), and a batch's partition is replaced
    as a whole: running a batch again replaces its rows.  An id that already
    holds other requests is refused.
    """
    run = ScoringRun.under(out_dir)
    outcomes = SC.score_payloads(requests, model).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        SC.claim_batch(outcomes, f"{out_dir}/batches", batch_id)
        SC.write_batch(SC.request_results(outcomes), run.results, batch_id)
        # Rejects are few and spread over all tasks; gathered, they take few files.
        SC.write_batch(SC.request_rejects(outcomes).hint("rebalance"), run.rejects, batch_id)
        SC.write_batch(SC.audit_inputs(outcomes), run.audit_inputs, batch_id, ("model", "day"))
        SC.write_batch(SC.audit_predictions(outcomes), run.audit_predictions, batch_id, ("model", "day"))
    finally:
        outcomes.unpersist()
    return run


def scoring_run(spark: SparkSession, data_dir: str, model_path: str | None = None) -> ScoringRun:
    """Score all requests stored now, in a folder of their own.

    Uses the saved model at ``model_path``, or trains one on the current records.
    """
    model = load_release_model(spark, data_dir, model_path)
    return run_scoring(spark, distinct_requests(spark, data_dir), model, new_work_dir(spark, "scoring"), batch_id=0)


RESULT_COLUMNS = ["request_id", "model_name", "n_records", "n_rejected", "result"]


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result per distinct request: model, record count, rejects and response."""
    return spark.read.schema(SC.RESULTS).parquet(scoring_run(spark, data_dir).results).select(*RESULT_COLUMNS)


def score_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload or record that could not be scored, with its reason.

    Whether a record can be scored depends on the release model's categories
    only, so no classifier is fitted.
    """
    checked = SC.check_payloads(distinct_requests(spark, data_dir), release_vocabulary(spark, data_dir))
    return SC.request_rejects(checked).select("request_id", "pos", "reason")


def collect_request_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response documents of requests whose payload is a non-empty JSON array."""
    results = spark.read.schema(SC.RESULTS).parquet(scoring_run(spark, data_dir).results)
    return results.where(F.col("result").startswith('{"result"')).select(
        "request_id", F.col("result").alias("response"))


def first_results(spark: SparkSession, run: ScoringRun) -> DataFrame:
    """The result of each request's earliest delivery."""
    return SC.first_delivered(spark.read.schema(SC.RESULTS).parquet(run.results))


def read_audit_trail(spark: SparkSession, run: ScoringRun) -> DataFrame:
    """The audit trail of a scoring run or stream: each element of every request as first delivered.

    A first delivery may hold no elements, so the results, which name every
    delivery, decide which one counts.
    """
    inputs = spark.read.schema(SC.AUDIT_INPUTS).parquet(run.audit_inputs)
    inputs = inputs.join(first_results(spark, run), ["request_id", "received_at"], "left_semi")
    return SC.audit_rows(inputs, spark.read.schema(SC.AUDIT_PREDICTIONS).parquet(run.audit_predictions))


def audit_capture(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The audit trail: each scored input and its outcome under the model name."""
    return read_audit_trail(spark, scoring_run(spark, data_dir, model_path))


def request_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows, one per array element, of every distinct request."""
    return RQ.request_json_scan(read_table(spark, data_dir, "score_requests"))


def request_volume_by_model_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and records per model and UTC day of first receipt."""
    first = distinct_requests(spark, data_dir)
    n = F.coalesce(F.array_size(RQ.payload_elements(RQ.parsed_payload(F.col("payload")))), F.lit(0))
    return (first.select("model_name", SC.utc_date(F.col("received_at")).alias("day"), n.alias("n"))
            .groupBy("model_name", "day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"),
                 F.sum("n").cast("bigint").alias("n_records")))


def request_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each request was stored and delivered, and its delivery delay."""
    raw = read_table(spark, data_dir, "score_requests").select("request_id", "sent_at", "received_at")
    per = raw.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("received_at").cast("bigint").alias("n_deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("sent_at", "received_at").alias("_sent_at"))
    delay = (F.unix_micros("first_received_at") - F.unix_micros("_sent_at")) / F.lit(1e6)
    return per.select("request_id", "n_rows", "n_deliveries", "first_received_at", "last_received_at",
                      delay.cast("double").alias("delay_seconds"))


def request_delivery_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller and UTC day of first receipt: requests, redelivered ones and mean delay.

    A request counts once, on the day it was first received; it is redelivered
    when it arrived at more than one ``received_at``.  The delay is the first
    receipt minus ``sent_at``, in seconds.
    """
    raw = read_table(spark, data_dir, "score_requests").select("request_id", "caller", "sent_at", "received_at")
    per = raw.groupBy("request_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.min_by("caller", "received_at").alias("caller"),
        F.min_by("sent_at", "received_at").alias("sent_at"),
        F.count_distinct("received_at").alias("n_deliveries"))
    delay = (F.unix_micros("first_received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return (per.select("caller", SC.utc_date(F.col("first_received_at")).alias("day"),
                       (F.col("n_deliveries") > 1).alias("_again"), delay.alias("_delay"))
            .groupBy("caller", "day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"),
                 F.count_if("_again").cast("bigint").alias("n_redelivered"),
                 F.avg("_delay").alias("mean_delay_seconds")))


# Reference SQL (DuckDB) of the request-log reports, used by the tests.
REQUEST_DELIVERY_AUDIT_SQL = """
SELECT request_id, count(*)::BIGINT AS n_rows, count(DISTINCT received_at)::BIGINT AS n_deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       ((epoch_us(min(received_at)) - epoch_us(arg_min(sent_at, received_at))) / 1e6)::DOUBLE AS delay_seconds
FROM score_requests GROUP BY request_id
"""

REQUEST_VOLUME_BY_MODEL_DAY_SQL = """
WITH f AS (
  SELECT request_id, arg_min(model_name, received_at) AS model_name, min(received_at) AS received_at,
         arg_min(payload, received_at) AS payload
  FROM score_requests GROUP BY request_id)
SELECT model_name, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*)::BIGINT AS n_requests,
       sum(CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'
                THEN json_array_length(payload::JSON) ELSE 0 END)::BIGINT AS n_records
FROM f GROUP BY ALL
"""

REQUEST_DELIVERY_BY_CALLER_SQL = """
WITH per AS (
  SELECT request_id, min(received_at) AS first_received_at, arg_min(caller, received_at) AS caller,
         arg_min(sent_at, received_at) AS sent_at, count(DISTINCT received_at) AS n_deliveries
  FROM score_requests GROUP BY request_id)
SELECT caller, CAST(timezone('UTC', first_received_at) AS DATE) AS day, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE n_deliveries > 1)::BIGINT AS n_redelivered,
       avg((epoch_us(first_received_at) - epoch_us(sent_at)) / 1e6) AS mean_delay_seconds
FROM per GROUP BY ALL
"""
