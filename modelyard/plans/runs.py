"""Run-tracking jobs over the stored run event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import runs as RN
from modelyard.session import new_work_dir
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "run_metrics_log",
    "latest_run_metrics",
    "run_metric_series",
    "best_child_per_sweep",
)


def run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated run table, appended under a new log folder and read back."""
    path = f"{new_work_dir(spark, 'run-log')}/runs"
    RN.append_run_events(spark, run_events(spark, data_dir), path)
    return RN.read_run_log(spark, path)


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every scalar metric or parameter per run."""
    return RN.scalar_metrics(run_events(spark, data_dir))


def run_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-valued entries and per-epoch curves, one row per position."""
    return RN.series_entries(run_events(spark, data_dir))


def best_child_per_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The child run with the highest logged ROC area under each parent run."""
    return RN.best_child(run_events(spark, data_dir), "au_roc")
