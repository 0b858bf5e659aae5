"""Scoring of request payloads with a fitted pipeline, with rejects and audit records.

Every element of every array payload gets exactly one status.  Valid elements
are scored by the model; rejected ones keep their slot, so positions in the
response never shift.  The same functions serve the batch job and each
micro-batch of the stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators import models as MD
from modelyard.operators.features import category_labels
from modelyard.sources import requests as RQ
from modelyard.sources.census import FEATURES


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


OUTCOME_COLUMNS = ["request_id", "pos", "model_name", "received_at", "payload_reason", "n_records",
                   "input", "status", "reason", "probability", "prediction"]

# Columns of the stored tables, besides those that only partition them.
RESULTS = "request_id bigint, received_at timestamp, model_name string, n_records int, n_rejected int, result string"
REJECTS = "request_id bigint, received_at timestamp, pos int, reason string"
AUDIT_INPUTS = "request_id bigint, pos int, model_name string, received_at timestamp, input string"
AUDIT_PREDICTIONS = ("request_id bigint, pos int, received_at timestamp, status string, reason string, "
                     "probability double, prediction double")


def check_payloads(requests: DataFrame, vocabulary: dict[str, list[str]]) -> DataFrame:
    """Validate the payloads of requests against a model's category vocabulary.

    ``requests`` has one row per request: request_id, model_name, received_at,
    payload.  The result has one row per array element, with the element's text
    as sent, its features and the ``reason`` it cannot be scored, if any; and,
    for a payload that yields no records, one row with ``pos`` NULL and its
    ``payload_reason``.
    """
    parsed = requests.select("request_id", "model_name", "received_at",
                             RQ.payload_elements(RQ.parsed_payload(F.col("payload"))).alias("_elements"),
                             RQ.element_texts(F.col("payload")).alias("_texts"))
    # The facts of a payload are taken before its elements become rows; else every row carries all of them.
    checked = parsed.select(
        "request_id", "model_name", "received_at",
        F.when(F.col("_elements").isNull(), F.lit("not_json_array"))
        .when(F.array_size("_elements") == 0, F.lit("empty")).alias("payload_reason"),
        F.coalesce(F.array_size("_elements"), F.lit(0)).cast("int").alias("n_records"),
        RQ.checked_elements(F.col("_elements"), vocabulary, F.col("_texts")).alias("_checked"))
    rows = checked.select("request_id", "model_name", "received_at", "payload_reason", "n_records",
                          F.posexplode_outer("_checked").alias("pos", "c"))
    return rows.select(
        "request_id", F.col("pos").cast("int").alias("pos"), "model_name", "received_at",
        "payload_reason", "n_records", F.col("c.input").alias("input"), F.col("c.reason").alias("reason"),
        *[F.col(f"c.{f}").alias(f) for f in FEATURES])


def score_payloads(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Validate and score the payloads of distinct requests in one pass.

    Adds to the rows of ``check_payloads`` their ``status`` ('scored' or
    'rejected'), probability and prediction.  So that every row goes through the
    model in the same pass, a rejected element is given placeholder values the
    model accepts (each column's most frequent category, zero for numbers) and
    its prediction is dropped afterwards.
    """
    vocabulary = category_labels(model)
    checked = check_payloads(requests, vocabulary)
    ok = F.col("pos").isNotNull() & F.col("reason").isNull()
    placeholders = {c: vocabulary[c][0] if c in vocabulary else 0 for c in FEATURES}
    model_input = checked.select(
        *OUTCOME_COLUMNS[:7], "reason", ok.alias("_ok"),
        *[F.when(ok, F.col(c)).otherwise(F.lit(placeholders[c])).alias(c) for c in FEATURES])
    scored = model.transform(model_input)
    return scored.select(
        *OUTCOME_COLUMNS[:7],
        F.when(F.col("_ok"), F.lit("scored")).when(F.col("pos").isNotNull(), F.lit("rejected")).alias("status"),
        "reason",
        F.when(F.col("_ok"), MD.positive_probability()).alias("probability"),
        F.when(F.col("_ok"), F.col("prediction")).alias("prediction"))


def request_results(outcomes: DataFrame) -> DataFrame:
    """One result document per request.

    ``{"result": "p0,p1,..."}`` joins predictions in position order with an
    empty slot per rejected element; a payload that yields no records gives
    ``{"error": "<reason>"}``.  Each request's rows come from one payload, so
    every group is bounded by the size of a single request.
    """
    slot = F.when(F.col("status") == "scored", F.col("prediction").cast("string")).otherwise(F.lit(""))
    grouped = outcomes.groupBy("request_id", "received_at").agg(
        F.first("model_name").alias("model_name"),
        F.first("payload_reason", ignorenulls=True).alias("_payload_reason"),
        F.count_if(F.col("pos").isNotNull()).cast("int").alias("n_records"),
        F.count_if(F.col("status") == "rejected").cast("int").alias("n_rejected"),
        F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(),
                                           F.struct(F.col("pos"), slot.alias("slot"))))).alias("_slots"))
    result = F.when(F.col("_payload_reason").isNotNull(),
                    F.concat(F.lit('{"error": "'), F.col("_payload_reason"), F.lit('"}'))).otherwise(
        F.concat(F.lit('{"result": "'), F.array_join(F.col("_slots.slot"), ","), F.lit('"}')))
    return grouped.select("request_id", "received_at", "model_name", "n_records", "n_rejected", result.alias("result"))


def request_rejects(checked: DataFrame) -> DataFrame:
    """Every payload or element that cannot be scored, from checked or scored payloads, with its reason."""
    reason = F.coalesce("payload_reason", "reason")
    return checked.where(reason.isNotNull()).select("request_id", "received_at", "pos", reason.alias("reason"))


def audit_inputs(outcomes: DataFrame) -> DataFrame:
    """Audit rows of inputs, keyed by (request_id, received_at, pos)."""
    return outcomes.where(F.col("pos").isNotNull()).select(
        "request_id", "pos", "model_name", "received_at", "input", *_audit_partition())


def audit_predictions(outcomes: DataFrame) -> DataFrame:
    """Audit rows of outcomes, keyed by (request_id, received_at, pos)."""
    return outcomes.where(F.col("pos").isNotNull()).select(
        "request_id", "pos", "received_at", "status", "reason", "probability", "prediction", *_audit_partition())


def _audit_partition() -> list[Column]:
    """Copies to partition by: a name in a path loses its type, and an empty one its value."""
    return [F.col("model_name").alias("model"), utc_date(F.col("received_at")).alias("day")]


def audit_rows(inputs: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per scored or rejected element: the audit inputs with their outcomes."""
    outcomes = predictions.select("request_id", "received_at", "pos", "status", "probability", "prediction")
    return inputs.join(outcomes, ["request_id", "received_at", "pos"]).select(
        "request_id", "pos", "model_name", "received_at", "input", "status", "probability", "prediction")


def first_delivered(rows: DataFrame) -> DataFrame:
    """The rows that belong to the earliest stored delivery of their request."""
    firsts = rows.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    return rows.join(firsts, ["request_id", "received_at"], "left_semi")


def audit_differences(one: DataFrame, other: DataFrame) -> DataFrame:
    """Rows that only one of two audit trails has, with ``n_one`` and ``n_other``: how often each has them."""
    sides = one.withColumn("_side", F.lit(1)).unionByName(other.withColumn("_side", F.lit(2)))
    counted = sides.groupBy(*one.columns).agg(F.count_if(F.col("_side") == 1).alias("n_one"),
                                              F.count_if(F.col("_side") == 2).alias("n_other"))
    return counted.where(F.col("n_one") != F.col("n_other"))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one batch's rows as the ``batch_id=<id>`` partition of the table at ``root``.

    The batch's folder is replaced as a whole, so writing the same batch again
    (a retry or a replayed micro-batch) replaces its rows instead of adding
    them, and other batches are untouched.  Inside it, rows are partitioned by
    ``partition_cols`` after a rebalance on them: each partition gets few
    files while adaptive execution still splits an oversized one.  A failed
    write raises and fails the job rather than being reported as written.
    """
    rows = df.hint("rebalance", *partition_cols) if partition_cols else df
    writer = rows.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{root}/batch_id={batch_id}")


def claim_batch(outcomes: DataFrame, root: str, batch_id: int) -> None:
    """Note which requests a batch holds; refuse an id that other requests already have.

    A retry brings the same requests and may replace what it wrote before.
    """
    spark, path = outcomes.sparkSession, f"{root}/batch_id={batch_id}"
    own = outcomes.agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("request_id", "received_at", "pos")).alias("digest"))
    own = spark.createDataFrame(own.collect(), own.schema)
    try:
        earlier = spark.read.schema(own.schema).parquet(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        earlier = None
    if earlier is None:
        own.coalesce(1).write.mode("overwrite").parquet(path)
    elif earlier != own.first():
        raise ValueError(f"batch {batch_id} already holds other requests; choose a new id")
