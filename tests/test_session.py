"""Tests that concurrent steps behave as if they ran on the calling thread."""

import threading
import time

import pytest

from truestars.session import run_concurrently
from truestars.sources import files
from truestars.sources.workspace import stage, temporary_stages


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_step(step_id):
        barrier.wait()
        return step_id, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "nightly")
    results = run_concurrently(spark, lambda: run_step(1), lambda: run_step(2))
    sc.setLocalProperty("owner", None)
    assert results == ((1, "nightly"), (2, "nightly"))


def test_failure_waits_for_other_steps_and_cleans_up_staged_tables(spark):
    staged_files = []

    def stage_after_delay():
        time.sleep(0.2)
        staged_files.extend(stage(spark.range(3)).inputFiles())

    with pytest.raises(ZeroDivisionError), temporary_stages(spark):
        run_concurrently(spark, lambda: 1 / 0, stage_after_delay)
    assert staged_files and not any(files.is_file(spark, path) for path in staged_files)
