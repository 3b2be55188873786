"""Test that task and stage retries neither drop nor duplicate rows in materialized results or archives."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.failing_tasks import JOBS


@pytest.fixture(scope="module")
def undisturbed(spark, small_dir):
    results = {
        name: Counter(job(spark, small_dir).collect()) for name, job in JOBS.items()
    }
    assert all(results.values())
    return results


def run_jobs_with_faults(spark, module_name, data_dir, output_dir):
    command = [
        sys.executable,
        "-m",
        f"tests.llm.{module_name}",
        data_dir,
        str(output_dir),
    ]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        check=True,
        capture_output=True,
        timeout=600,
    )
    return {
        name: Counter(spark.read.parquet(f"{output_dir}/{name}").collect())
        for name in JOBS
    }


def test_results_unchanged_when_every_python_task_fails_once(
    spark, small_dir, tmp_path, undisturbed
):
    assert (
        run_jobs_with_faults(spark, "failing_tasks", small_dir, tmp_path) == undisturbed
    )
    assert len(list(tmp_path.glob("died-*"))) >= 8


def test_results_unchanged_when_shuffle_output_is_lost(
    spark, small_dir, tmp_path, undisturbed
):
    assert (
        run_jobs_with_faults(spark, "lost_shuffles", small_dir, tmp_path) == undisturbed
    )
    assert list(tmp_path.glob("retried-*"))
