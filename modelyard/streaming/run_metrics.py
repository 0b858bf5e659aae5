"""Current run metrics maintained from the run log read as a stream.

Retried events (same ``event_id``) are dropped by a stateful
``dropDuplicates``, even across micro-batches.  A streaming aggregation keeps,
per (run_id, name), the value of the latest event (by logged_at, then
event_id) and the number of distinct events; late events update it when they
are later.  Each micro-batch writes its updated rows into its own partition of
a versions table, replacing that partition if the batch is replayed.  The
current table is the newest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators.runs import RUN_EVENT_SCHEMA
from modelyard.operators.scoring import write_batch


def start_run_metrics_stream(spark: SparkSession, source_dir: str, versions_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1, available_now: bool = True,
                             retry_horizon: str | None = None) -> StreamingQuery:
    """Start maintaining current scalar run metrics from event files in ``source_dir``.

    Retried event ids are remembered forever by default; ``retry_horizon``
    (for example ``"7 days"``) bounds that state by ``logged_at`` instead.
    """
    events = (spark.readStream.schema(RUN_EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    if retry_horizon is None:
        distinct = events.dropDuplicates(["event_id"])
    else:
        distinct = events.withWatermark("logged_at", retry_horizon).dropDuplicatesWithinWatermark(["event_id"])
    scalars = distinct.where(F.col("idx").isNull() & F.col("value").isNotNull())
    latest = F.max_by(F.struct("experiment", "value"), F.struct("logged_at", "event_id"))
    current = scalars.groupBy("run_id", "name").agg(
        latest.alias("_latest"), F.count(F.lit(1)).cast("bigint").alias("n_logged"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("_latest.experiment").alias("experiment"), "run_id", "name",
                            F.col("_latest.value").alias("value"), "n_logged")
        write_batch(rows, versions_dir, batch_id)

    writer = (current.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_run_metrics(spark: SparkSession, versions_dir: str) -> DataFrame:
    """The newest version of every (run_id, name) written by the stream."""
    versions = spark.read.parquet(versions_dir)
    newest = F.max_by(F.struct("experiment", "value", "n_logged"), F.col("batch_id"))
    return (versions.groupBy("run_id", "name").agg(newest.alias("_v"))
            .select(F.col("_v.experiment").alias("experiment"), "run_id", "name",
                    F.col("_v.value").alias("value"), F.col("_v.n_logged").alias("n_logged")))
