"""Scoring requests as they arrive, with the same outputs as the batch job.

Requests are read as a file stream.  A stateful ``dropDuplicates`` on request
and delivery time (kept in the checkpoint's state store) lets each delivery
through once.  Each micro-batch is scored by the batch scoring code and written
as a batch of its own, so one replayed after a failure replaces its rows
instead of adding them.  A request may be delivered again, and the deliveries may arrive in any
order, also long apart; readers take the rows of the earliest one.  So neither
the order of arrival nor the size of the micro-batches changes what they see.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators import scoring as SC
from modelyard.sources.requests import first_deliveries

ADAPTIVE = "spark.sql.adaptive.enabled"

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("caller", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def start_scoring_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         model_path: str, files_per_batch: int | None = None, available_now: bool = True,
                         redelivery_horizon: str | None = None) -> StreamingQuery:
    """Start scoring the request files landing in ``source_dir``.

    The model is loaded once when the stream starts and reused by every
    micro-batch.  Outputs (results, rejects, audit inputs and predictions)
    go under ``out_dir`` exactly as the batch job writes them.

    By default every delivery ever seen stays in the state store, so a copy is
    dropped however late it comes.  ``redelivery_horizon`` (for example
    ``"30 days"``) bounds that state instead: deliveries are forgotten once
    ``received_at`` has moved that far past them.  ``files_per_batch`` limits
    the size of a micro-batch.
    """
    from modelyard.plans.scoring import run_scoring

    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = reader.parquet(source_dir).select("request_id", "model_name", "received_at", "payload")
    if redelivery_horizon is None:
        deliveries = requests.dropDuplicates(["request_id", "received_at"])
    else:
        deliveries = requests.withWatermark("received_at", redelivery_horizon).dropDuplicatesWithinWatermark(
            ["request_id", "received_at"])

    adaptive = spark.conf.get(ADAPTIVE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A stream turns adaptive execution off for its state.  Without it the rows of a
        # model and day are not gathered, and every task writes a file for each of them.
        session = batch.sparkSession
        own = session.conf.get(ADAPTIVE)
        session.conf.set(ADAPTIVE, adaptive)
        try:
            run_scoring(session, first_deliveries(batch), model, out_dir, batch_id=batch_id)
        finally:
            session.conf.set(ADAPTIVE, own)

    writer = deliveries.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result of every request the stream has scored so far."""
    from modelyard.plans.scoring import RESULT_COLUMNS, ScoringRun, first_results

    return first_results(spark, ScoringRun.under(out_dir)).select(*RESULT_COLUMNS)


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every payload or record the stream could not score so far, with the reason."""
    from modelyard.plans.scoring import ScoringRun, first_results

    run = ScoringRun.under(out_dir)
    rejects = spark.read.schema(SC.REJECTS).parquet(run.rejects)
    return rejects.join(first_results(spark, run), ["request_id", "received_at"], "left_semi").select(
        "request_id", "pos", "reason")


def stream_audit_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit trail of all requests the stream has scored so far."""
    from modelyard.plans.scoring import ScoringRun, read_audit_trail

    return read_audit_trail(spark, ScoringRun.under(out_dir))
