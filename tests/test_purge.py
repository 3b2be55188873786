"""Tests for purging closed accounts from all stored tables. IDs and malformed payloads are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ladderworks.plans.storage.purge import purge_closed_accounts
from ladderworks.sources.partitioned_table import PartitionedTable
from tests.compare import assert_same_rows
from tests.tables import (
    account,
    at,
    day,
    make_entry,
    make_lookup,
    record,
    make_snapshot,
    make_upload,
    write_tables,
)

MIXED_JSON = b'[ {"z": 1.0, "puuid": "back"},\n {"puuid": "g\\u006fne"}, 7, {"puuid": "gone"}, {"puuid": "tied"} ]'
JSON_LINES = [json.dumps(record("gone")), '{"puuid": "back"}', '{"puuid": "cut', ""]

EXPECTED_COUNTS = [
    ("player_snapshots", 1, day(0), 2, 1, 1),
    ("player_snapshots", 1, day(1), 1, 0, 0),
    ("player_snapshots", 1, day(2), 0, 1, 1),
    ("ladder_entries", 1, day(0), 1, 2, 0),
    ("snapshot_files", 1, day(0), 3, 3, 2),
    ("snapshot_lines", 1, day(0), 1, 3, 1),
]


@pytest.fixture
def data(tmp_path):
    responses = [
        ("gone", 404, 1),
        ("back", 404, 1),
        ("back", 200, 2),
        ("tied", 404, 0),
        ("", 404, 1),
    ]
    file_metadata = {"object_key": "lines", "ladder_id": 1, "snapshot_date": day(0)}
    return write_tables(
        tmp_path / "data",
        accounts=[account("gone"), account("tied")],
        account_responses=[
            make_lookup(0, puuid, status=status, fetched_at=at(hours=h))
            for puuid, status, h in responses
        ],
        player_snapshots=[
            *[make_snapshot("gone")] * 2,
            make_snapshot("back"),
            make_snapshot("gone", 1),
            make_snapshot("tied", 2),
        ],
        ladder_entries=[
            make_entry(puuid, entry_pos=n) for n, puuid in enumerate(["gone", None, ""])
        ],
        snapshot_files=[
            make_upload("mixed", MIXED_JSON),
            make_upload("only", [record("gone")]),
            make_upload("cut", b'[{"puuid": "x"'),
        ],
        snapshot_lines=[
            file_metadata | {"line_no": n, "line_text": text}
            for n, text in enumerate(JSON_LINES, start=1)
        ],
    )


def test_interrupted_purge_resumes_and_removes_closed_accounts_from_all_files(
    spark, data, output, monkeypatch
):
    original_write_marker = PartitionedTable._take_note

    def crash_before_done_marker(table, name, write):
        if (name, write.number) == ("done", 2):
            raise InterruptedError
        original_write_marker(table, name, write)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_take_note", crash_before_done_marker)
        purge_closed_accounts(spark, data, output)
    unaffected_files = list(
        Path(output).glob(f"player_snapshots/snapshot_date={day(2)}/part-*")
    )
    assert_same_rows(
        purge_closed_accounts(spark, data, output).collect(), EXPECTED_COUNTS
    )

    data_files = sorted(Path(output).glob("*_*/**/part-*.parquet"))
    assert unaffected_files and set(unaffected_files) < set(data_files)
    assert not [
        path
        for path in data_files
        if "gone" in str(pq.ParquetFile(path).read().to_pylist())
    ]
    contents = dict(
        spark.read.parquet(f"{output}/snapshot_files")
        .select("object_key", "content")
        .collect()
    )
    assert contents == {
        "mixed": b'[ {"z": 1.0, "puuid": "back"}, 7, {"puuid": "tied"} ]',
        "only": b"[]",
        "cut": b'[{"puuid": "x"',
    }
    unreadable_df = spark.read.parquet(f"{output}/unreadable").select(
        "object_key", "position"
    )
    assert_same_rows(unreadable_df.collect(), [("cut", None), ("lines", 3)])

    assert_same_rows(
        purge_closed_accounts(spark, data, output).collect(), EXPECTED_COUNTS
    )
    assert sorted(Path(output).glob("*_*/**/part-*.parquet")) == data_files
