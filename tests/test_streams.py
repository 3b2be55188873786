"""Test that streaming queries produce the same tables regardless of row order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ladderworks.catalog import all_queries
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.tables import BATCH_BYTES_SETTING
from ladderworks.streaming.entries import stream_tier_changes, stream_tier_summary
from ladderworks.streaming.lookups import stream_collector_sessions
from ladderworks.streaming.snapshots import stream_gated_snapshots
from tests.awkward import make_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import (
    make_arrow_table,
    at,
    day,
    make_entry,
    make_lookup,
    record,
    make_upload,
)

STREAMING_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.startswith("ladderworks.streaming")
}


def append_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def remove_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.iterdir():
            if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
                path.unlink()


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    """Run every stream on the edge-case tables in three shuffled batches, restarting after the first."""
    base_dir = tmp_path_factory.mktemp("replay")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(BATCH_BYTES_SETTING, "1")
    tables = make_edge_case_tables()
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    append_parquet_file(
        base_dir / "data", "collection_runs", tables.pop("collection_runs")
    )

    def run_all():
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(
                    query, session, f"{base_dir}/data", f"{base_dir}/{name}"
                )
                for name, query in STREAMING_QUERIES.items()
            }

    for name, rows in tables.items():
        append_parquet_file(base_dir / "data", name, rows[0::3])
    for name, first_run in run_all().items():
        first_run.result()
        remove_last_commit(base_dir / name)
    for name, rows in tables.items():
        append_parquet_file(base_dir / "data", name, rows[1::3])
        append_parquet_file(base_dir / "data", name, rows[2::3])
    return base_dir, run_all()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_sql_with_out_of_order_input_and_restart(replayed, name):
    base_dir, futures = replayed
    assert_matches_sql(
        futures[name].result(), STREAMING_QUERIES[name], f"{base_dir}/data"
    )
    assert all(
        len(list(commits_dir.glob("[0-9]*"))) == 3
        for commits_dir in base_dir.glob(f"{name}/progress/*/commits")
    )


def test_state_stores_use_rocksdb_in_default_session(replayed):
    base_dir, _ = replayed
    state_dirs = list(base_dir.glob("*/progress/*/state"))
    assert len({state_dir.parents[2].name for state_dir in state_dirs}) == 6
    assert all(
        any(state_dir.rglob("*.changelog")) and not any(state_dir.rglob("*.delta"))
        for state_dir in state_dirs
    )


def test_state_stores_disable_disk_preallocation(replayed):
    _, futures = replayed
    session = futures["stream_enrich_entries"].result().sparkSession
    assert (
        session.conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", None)
        == "false"
    )


def test_late_lookups_are_written_to_side_output_exactly_once(spark, replayed):
    base_dir, _ = replayed
    sql = "SELECT DISTINCT lookup_id FROM account_responses WHERE landed_at > fetched_at + INTERVAL 1 HOUR"
    late_df = spark.read.parquet(f"{base_dir}/stream_throttle_alerts/late").select(
        "lookup_id"
    )
    assert_same_rows(late_df.collect(), run_sql(sql, f"{base_dir}/data")[1])


def test_every_file_is_either_accepted_or_quarantined(spark, replayed):
    base_dir, _ = replayed
    expected_df = all_queries()["quality_gate"](spark, f"{base_dir}/data").select(
        "object_key", "first_failure"
    )
    accepted_df = spark.read.parquet(
        f"{base_dir}/stream_gated_snapshots/accepted"
    ).selectExpr("object_key", "null")
    quarantined_df = spark.read.parquet(
        f"{base_dir}/stream_gated_snapshots/quarantine"
    ).select(expected_df.columns)
    assert_same_rows(
        accepted_df.collect() + quarantined_df.collect(), expected_df.collect()
    )


def test_unreadable_league_responses_are_reported(spark, replayed):
    base_dir, _ = replayed
    expected_df = all_queries()["quarantine_bad_responses"](
        spark, f"{base_dir}/data"
    ).filter("source = 'league' and fatal")
    reported_df = (
        spark.read.parquet(f"{base_dir}/stream_live_ladder/unreadable")
        .select("response_id", "defect")
        .distinct()
    )
    assert_same_rows(
        reported_df.collect(), expected_df.select("source_id", "reason").collect()
    )


def test_late_entry_retracts_tier_change(spark, tmp_path, output):
    append_parquet_file(
        tmp_path,
        "ladder_entries",
        [make_entry("a", 0, "grandmaster"), make_entry("a", 2, "master")],
    )
    changes_df = stream_tier_changes(spark, str(tmp_path), output)
    assert_same_rows(
        changes_df.collect(),
        [(1, "a", day(2), day(0), "grandmaster", "master", "demoted")],
    )
    append_parquet_file(tmp_path, "ladder_entries", [make_entry("a", 2, "grandmaster")])
    assert stream_tier_changes(spark, str(tmp_path), output).collect() == []


def test_late_valid_file_clears_only_earlier_failures(spark, tmp_path, output):
    append_parquet_file(
        tmp_path,
        "snapshot_files",
        [make_upload(f"bad{offset}", b"", days=offset) for offset in (0, 1, 3)],
    )
    assert stream_gated_snapshots(spark, str(tmp_path), output).collect() == [
        (1, 3, 0, None, None, 3)
    ]
    remove_last_commit(Path(output))
    append_parquet_file(
        tmp_path, "snapshot_files", [make_upload("good", [record("a")], days=2)]
    )
    assert stream_gated_snapshots(spark, str(tmp_path), output).collect() == [
        (1, 4, 1, "good", 1, 1)
    ]
    assert "array" not in spark.read.parquet(f"{output}/health/*").schema.simpleString()


def test_late_lookup_merges_two_sessions(spark, tmp_path, output):
    append_parquet_file(
        tmp_path,
        "account_responses",
        [
            make_lookup(1, "a"),
            make_lookup(2, "a", fetched_at=at(minutes=10), status=None),
        ],
    )
    assert stream_collector_sessions(spark, str(tmp_path), output).count() == 2
    append_parquet_file(
        tmp_path, "account_responses", [make_lookup(3, "a", fetched_at=at(minutes=5))]
    )
    sessions_df = stream_collector_sessions(spark, str(tmp_path), output)
    assert_same_rows(sessions_df.collect(), [(1, at(), at(minutes=10), 3, 1)])


def test_failed_write_stops_stream_without_data_loss(
    spark, tmp_path, output, monkeypatch
):
    def fail_write(*_):
        raise OSError("The store is out of reach.")

    append_parquet_file(
        tmp_path,
        "ladder_entries",
        [make_entry("a"), make_entry("b", entry_pos=1, league_points=None)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "replace", fail_write)
        stream_tier_summary(spark, str(tmp_path), output)
    assert_same_rows(
        stream_tier_summary(spark, str(tmp_path), output).collect(),
        [(day(0), "MASTER", 0.5, 50.0, 2)],
    )
