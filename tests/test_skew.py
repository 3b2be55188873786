"""Test that a hot key with a third of the rows is split across tasks in an externally created SparkSession."""

import json
import subprocess
import sys
from pathlib import Path

from tests.skewed_jobs import NUM_ROWS


def test_hot_key_is_split_across_tasks(tmp_path):
    command = [sys.executable, "-m", "tests.skewed_jobs", str(tmp_path)]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=600,
    )
    (event_log,) = tmp_path.glob("local-*")
    tasks = [
        json.loads(line)
        for line in event_log.open()
        if line.startswith('{"Event":"SparkListenerTaskEnd"')
    ]
    rows_read = [
        task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
    ]
    assert sum(rows_read) > 6 * NUM_ROWS and max(rows_read) < NUM_ROWS / 8
    assert "skew=true" in event_log.read_text()
