"""The job catalogue and the command-line runner."""

from __future__ import annotations

import inspect

from modelyard.__main__ import main
from modelyard.jobs import available_jobs


def test_catalogue_lists_plain_jobs():
    jobs = available_jobs()
    assert len(jobs) >= 70
    for name, job in jobs.items():
        assert job.__name__ == name
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]


def test_cli_runs_a_job(spark, sf0001, capsys):
    assert main(["label_index", sf0001, "--rows", "5"]) == 0
    assert ">50K" in capsys.readouterr().out
