"""Tests for distributed file listing on the executors."""

import gzip
import json
import random

import pyarrow as pa
import pytest

from ladderworks.session import preferring
from ladderworks.sources.folders import FILE_LOOKUP_SETTING, read_snapshot_folder
from tests.compare import assert_same_rows
from tests.tables import record, write_files

VALID_JSON = json.dumps([record("a"), record("b")])


def test_executor_listing_matches_spark_file_scan(spark, tmp_path):
    visible = {
        "100%+é/a b.json": VALID_JSON,
        "_day=1/a.jsonl": f"{json.dumps(record('a'))}\n" * 3,
        "a/empty": "",
        "_a=b": "[",
    }
    hidden = dict.fromkeys(
        ["_SUCCESS", "a/.draft", "a/_temporary/0.json", "a/b.json._COPYING_"],
        VALID_JSON,
    )
    folder = write_files(tmp_path / "_raw files", visible | hidden)
    listed_parts = read_snapshot_folder(spark, folder).collect()
    with preferring(spark, {FILE_LOOKUP_SETTING: "false"}):
        assert_same_rows(listed_parts, read_snapshot_folder(spark, folder).collect())
    assert {row.object_key for row in listed_parts} == set(visible)
