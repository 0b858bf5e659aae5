"""Catalogue of the jobs by name, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans import (census, decisions, digits, entities, evaluation, image_release, image_scores, images,
                             monitoring, releases, runs, scoring, training)

JOB_MODULES = (evaluation, image_scores, census, training, releases, scoring, decisions, monitoring, entities, runs, images,
               image_release, digits)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of ``(spark, data_dir)``, by its name."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in JOB_MODULES:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
