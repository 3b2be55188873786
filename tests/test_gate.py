"""Tests for snapshot validation on table rows and files. All malformed content is synthetic."""

import json

import pytest
from pyspark.sql.functions import col, concat, count, lit, max_by, repeat

from ladderworks.operators.gate import (
    validate_snapshots,
    filter_valid_files,
    select_record_rows,
    explode_files,
)
from ladderworks.plans.quality.files import validate_lines
from ladderworks.schemas import PLAYER_SCHEMA
from ladderworks.sources.folders import read_snapshot_folder
from tests.compare import assert_same_rows
from tests.tables import day, make_df, record, make_upload

# Object key -> (content, first failed check, record count).
CASES = {
    "valid": (b'[{"puuid":"a"},{"puuid":"b"}]', None, 2),
    "zero bytes": (b"", "too_small", None),
    "empty list": (b"[]", "too_small", None),
    "nine bytes": (b'[{"a":1}]', "too_small", None),
    "ten bytes": (b'[{"a":12}]', "no_puuid", None),
    "cut off": (b'[{"puuid":"a"},{"puuid":', "not_json", None),
    "text after the list": (b'[{"puuid":"a"}]<html>', "not_json", None),
    "a bracket too many": (b'[{"puuid":"a"}]]', "not_json", None),
    "two lists": (b'[{"puuid":"a"}],[{"puuid":"b"}]', "not_json", None),
    "a list and a cut-off one": (b'[{"puuid":"a"}][{"pu', "not_json", None),
    "text after an object": (b'{"puuid":"a"} x', "not_json", None),
    "white space after the list": (b'[{"puuid":"a"}] \r\n', None, 1),
    "repeated key": (b'[{"puuid":"a"},{"x":1,"x":2}]', None, 2),
    "single quotes": (b"[{'puuid':'a'}]", "not_json", None),
    "not utf-8": (b'[{"puuid":"\xff"}]', "not_json", None),
    "an object": (b'{"puuid":"a"}', "not_a_list", None),
    "padded empty list": (b"[        ]", "not_a_list", None),
    "first lacks the key": (b'[{"wins":1},{"puuid":"a"}]', "no_puuid", None),
    "first is a string": (b'["has puuid"]', "no_puuid", None),
    "deep/later lacks the key": (b'[{"puuid":"a"},{"wins":1},7]', None, 3),
    "null id 100%+é": (b'[{"puuid":null}]', None, 1),
}
EXPECTED_RESULTS = [
    (key, not failure, failure, len(content), records)
    for key, (content, failure, records) in CASES.items()
]
MISSING_FILE_RESULT = ("absent", False, "missing", None, None)


@pytest.fixture(scope="module")
def expected(spark):
    return make_df(
        spark,
        "expected_snapshots",
        [make_upload(key, b"") for key in [*CASES, "absent"]],
    ).select("object_key")


@pytest.fixture(scope="module")
def files(spark):
    rows = [make_upload(key, content) for key, (content, _, _) in CASES.items()]
    return make_df(
        spark, "snapshot_files", [*rows, make_upload("unexpected", [record("a")])]
    )


def test_reports_first_failed_check_per_table_row(expected, files):
    assert_same_rows(
        validate_snapshots(expected, files).collect(),
        [*EXPECTED_RESULTS, MISSING_FILE_RESULT],
    )


def test_folder_validation_matches_table_validation(spark, expected, tmp_path):
    for key, (content, _, _) in CASES.items():
        path = tmp_path / "raw files" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    results = validate_snapshots(
        expected, read_snapshot_folder(spark, f"{tmp_path}/raw files/")
    )
    assert_same_rows(results.collect(), [*EXPECTED_RESULTS, MISSING_FILE_RESULT])


def test_missing_folder_fails_validation(spark, expected, tmp_path):
    results = validate_snapshots(
        expected, read_snapshot_folder(spark, str(tmp_path / "nowhere"))
    )
    assert {row.first_failure for row in results.collect()} == {"missing"}


def test_single_file_uses_filename_as_object_key(spark, tmp_path):
    (tmp_path / "players.json").write_bytes(b"")
    parts = read_snapshot_folder(spark, str(tmp_path / "players.json"))
    assert_same_rows(
        parts.select("object_key", "content").collect(), [("players.json", b"")]
    )


def test_filter_keeps_only_valid_expected_files(expected, files):
    valid_files = filter_valid_files(files, validate_snapshots(expected, files))
    assert {row.object_key for row in valid_files.collect()} == {
        key for key, case in CASES.items() if not case[1]
    }


def test_multipart_snapshot_passes_only_if_all_parts_are_valid(spark):
    parts = [make_upload(key, [record("a")]) for key in ("whole", "whole", "torn")] + [
        make_upload("torn", b'[{"puuid":"a"},')
    ]
    files = make_df(spark, "snapshot_files", parts)
    results = validate_snapshots(files.select("object_key").distinct(), files).drop(
        "size_bytes"
    )
    assert_same_rows(
        results.collect(), [("whole", True, None, 2), ("torn", False, "not_json", None)]
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    elements = [
        record("a", wins="7", tier=5),
        None,
        record("b", losses=2.0, rank=["I"], leaguePoints=2**63),
        {},
    ]
    records = select_record_rows(
        explode_files(make_df(spark, "snapshot_files", [make_upload("f", elements)]))
    )
    assert_same_rows(
        records.select("record_pos", *PLAYER_SCHEMA.names).collect(),
        [
            (0, None, "a#1", "a", 100, "I", None, 10),
            (2, "MASTER", "b#1", "b", None, None, 10, None),
            (3, None, None, None, None, None, None, None),
        ],
    )


def test_reads_all_records_from_large_file(spark):
    """Guard against quadratic parsing: repeating per-file work for each element would take hours."""
    elements = repeat(lit(json.dumps(record("a")) + ","), col("id") + 150_000)
    content = concat(lit("["), elements, lit(json.dumps(record("last")) + "]")).cast(
        "binary"
    )
    records = select_record_rows(
        explode_files(spark.range(1).select(content.alias("content")))
    )
    totals = records.agg(
        count("*"), max_by("puuid", "record_pos"), count("first_failure")
    )
    assert tuple(totals.first()) == (150_001, "last", 0)


def test_quarantines_invalid_lines_and_parses_valid_lines(spark, output):
    lines = [json.dumps(record("a", wins="7")), "", '{"puuid":"a"', "[1]"]
    rows = [
        {
            "object_key": "f",
            "line_no": line_no,
            "ladder_id": 1,
            "snapshot_date": day(0),
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]
    results = validate_lines(make_df(spark, "snapshot_lines", rows), output)
    assert_same_rows(results.collect(), [("f", 4, 1, 1, 1, 1, 3, False)])
    quarantine = spark.read.parquet(f"{output}/quarantine").select(
        "object_key", "line_no", "reason", "line_text"
    )
    assert_same_rows(
        quarantine.collect(),
        [("f", 3, "not_json", lines[2]), ("f", 4, "no_puuid", lines[3])],
    )
    records = spark.read.parquet(f"{output}/records").select(
        "line_no", *PLAYER_SCHEMA.names
    )
    assert_same_rows(records.collect(), [(1, "MASTER", "a#1", "a", 100, "I", None, 10)])
