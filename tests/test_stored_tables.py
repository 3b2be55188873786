"""Test that stored tables reach the same state when loads are split, repeated or interrupted."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, count, expr, lit, pmod, xxhash64

from ladderworks.plans.daily.uploads import publish_uploads, publish_last_good_snapshot
from ladderworks.plans.storage import entries, names, snapshots, summary
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import at, day, make_entry, make_df, make_snapshot, write_tables

SCHEMA = "key string, value bigint"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_next_write(monkeypatch, table_name):
    """Make the next write to the given table raise SimulatedCrash instead of writing."""
    original_replace = KeyedTable.replace

    def crash_once(table, df, number=None):
        if not table.path.endswith(table_name):
            return original_replace(table, df, number)
        monkeypatch.undo()
        raise SimulatedCrash

    monkeypatch.setattr(KeyedTable, "replace", crash_once)


def split_with_redelivery(df, key):
    """Split a DataFrame into two batches by key hash, then repeat the first to simulate redelivery."""
    first_df, second_df = (
        df.filter(pmod(xxhash64(key), lit(2)) == bucket) for bucket in (0, 1)
    )
    return first_df, second_df, first_df


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replace_upserts_rows_by_key(spark, output, file_format):
    table = KeyedTable(spark, output, SCHEMA, ["key"], file_format, max_changes=2)
    batches = [
        [("a", 1), ("a", 1), ("b", 2), (None, 3)],
        [("b", 4), ("c", None)],
        [(None, 5)],
        [("a", 6)],
        [("c", 7)],
    ]
    expected = []
    for rows in batches:
        table.replace(spark.createDataFrame(rows, SCHEMA))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(table.read().collect(), expected)
    write_types = [path.name.split("-")[1] for path in sorted(Path(output).iterdir())]
    assert write_types == ["full", "change", "change", "full", "change"]


def test_partial_write_is_not_visible_and_can_be_retried(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"])
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA), number=3)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).select(
                lit("a").alias("key"), expr("1 div (id - 2) as value")
            ),
            number=5,
        )
    table.replace(spark.createDataFrame([("a", 2)], SCHEMA), number=5)
    next(Path(output).glob("*5-change/_SUCCESS")).unlink()
    assert table.version() == 3 and table.read().collect() == [("a", 1)]

    for value in (3, 4):
        table.replace(spark.createDataFrame([("a", value)], SCHEMA), number=5)
    assert table.version() == 5 and table.read().collect() == [("a", 3)]


def test_out_of_order_uploads_publish_latest_valid_snapshot(
    spark, awkward_dir, output, monkeypatch
):
    files_df = read_table(spark, awkward_dir, "snapshot_files")
    crash_on_next_write(monkeypatch, "players")
    with pytest.raises(SimulatedCrash):
        publish_uploads(files_df, output)
    rejected_df = (
        spark.read.parquet(f"{output}/rejected")
        .filter("ladder_id = 9")
        .select("object_key", "first_failure")
    )
    assert_same_rows(
        rejected_df.collect(),
        [("raw/only-bad", "too_small"), ("raw/also-bad", "too_small")],
    )
    for batch_df in split_with_redelivery(files_df, "object_key"):
        players_df = publish_uploads(batch_df, output)
    assert_matches_sql(players_df, publish_last_good_snapshot, awkward_dir)


def test_merge_files_is_order_independent(spark, awkward_dir, output):
    for batch_df in split_with_redelivery(
        read_table(spark, awkward_dir, "snapshot_files"), "object_key"
    ):
        archive_df = snapshots.merge_files(
            read_table(spark, awkward_dir, "player_snapshots"), batch_df, output
        )
    assert_matches_sql(archive_df, snapshots.merge_files_into_archive, awkward_dir)


def test_unreadable_files_are_reported_when_loading(spark, awkward_dir, output):
    snapshots.load_snapshot_records(spark, awkward_dir, output)
    failure_counts_df = (
        spark.read.parquet(f"{output}/unreadable").groupBy("first_failure").count()
    )
    assert_same_rows(
        failure_counts_df.collect(),
        [("too_small", 2), ("not_json", 3), ("not_a_list", 2)],
    )


def test_merge_lookups_is_order_independent(spark, awkward_dir, output):
    # Exclude stored failures: any successful lookup overwrites them, so load order matters for those players.
    accounts_df = read_table(spark, awkward_dir, "accounts").filter("status = 200")
    lookups_df = read_table(spark, awkward_dir, "account_responses")
    for batch_df in split_with_redelivery(lookups_df, "lookup_id"):
        merged_df = names.merge_lookups(accounts_df, batch_df, output)
    assert_same_rows(
        merged_df.collect(),
        names.merge_lookups(accounts_df, lookups_df, f"{output}-at-once").collect(),
    )


def test_upsert_accounts_is_idempotent(spark, awkward_dir, output):
    names.upsert_accounts(spark, awkward_dir, output)
    assert_matches_sql(
        names.upsert_accounts(spark, awkward_dir, output),
        names.upsert_accounts,
        awkward_dir,
    )


def test_merge_name_history_is_order_independent(spark, awkward_dir, output):
    for batch_df in split_with_redelivery(
        read_table(spark, awkward_dir, "player_snapshots"), "snapshot_date"
    ):
        history_df = names.merge_name_history(batch_df, output)
    assert_matches_sql(history_df, names.name_history, awkward_dir)


def test_standings_resume_from_high_watermark_after_crash(
    spark, awkward_dir, output, monkeypatch
):
    entries_df = read_table(spark, awkward_dir, "ladder_entries")
    table = entries.standings_table(spark, output)
    boundaries = entries.compute_load_boundaries(entries_df, loads=4)
    entries.load_standings(table, entries_df, boundaries[0])
    crash_on_next_write(monkeypatch, "standings")
    with pytest.raises(SimulatedCrash):
        entries.load_standings(table, entries_df, boundaries[1])
    assert entries.get_high_watermark(table) == boundaries[0]
    for boundary in boundaries:
        entries.load_standings(table, entries_df, boundary)
    assert_matches_sql(
        entries.read_current_standings(table),
        entries.upsert_current_standings,
        awkward_dir,
    )


def test_standings_include_new_rows_at_high_watermark(spark, tmp_path, output):
    rows = [make_entry("a", 0), make_entry("b", 1), make_entry("c", 1, entry_pos=1)]
    for num_rows in (2, 3):
        data_dir = write_tables(
            tmp_path / f"data-{num_rows}", ladder_entries=rows[:num_rows]
        )
        standings_df = entries.upsert_current_standings(spark, data_dir, output)
    assert_matches_sql(standings_df, entries.upsert_current_standings, data_dir)


def test_summary_includes_late_rows_for_already_loaded_day(spark, tmp_path, output):
    rows = [
        make_snapshot(str(hours), landed_at=at(hours=hours), league_points=hours)
        for hours in (1, 5, 30)
    ]
    for num_rows in (1, 2, 3):
        data_dir = write_tables(
            tmp_path / f"data-{num_rows}", player_snapshots=rows[:num_rows]
        )
        revisions_df = summary.incremental_tier_summary(spark, data_dir, output)
    expected = [
        (day(0), "MASTER", day(0), 1, 2, 2, 3.0, 0.5),
        (day(0), "MASTER", day(1), 2, 1, 3, 12.0, 0.5),
    ]
    assert_same_rows(revisions_df.collect(), expected)


def test_summary_loads_are_idempotent_across_reruns_and_restarts(
    spark, awkward_dir, output, monkeypatch
):
    archive_df = read_table(spark, awkward_dir, "player_snapshots")
    versioned_summary = summary.VersionedSummary(spark, output)
    for cutoff_date in (day(-8), day(-7), day(-7), day(-8)):
        versioned_summary.load(archive_df, cutoff_date)
    crash_on_next_write(monkeypatch, "summary")
    with pytest.raises(SimulatedCrash):
        versioned_summary.load(archive_df, day(-2))
    versioned_summary.load(archive_df, day(2) + timedelta(days=5))

    assert_matches_sql(
        versioned_summary.revisions(), summary.incremental_tier_summary, awkward_dir
    )
    expected_df = archive_df.groupBy("snapshot_date", "tier").agg(
        count("*"), avg("league_points")
    )
    current_df = versioned_summary.current().select(
        "snapshot_date", "tier", "numberOfPlayers", "averageLeaguePoints"
    )
    assert_same_rows(current_df.collect(), expected_df.collect())


def test_compaction_overwrites_only_affected_partitions(spark, output):
    entries.compact_entries(
        make_df(
            spark,
            "ladder_entries",
            [make_entry("a", 0), make_entry("a", 0), make_entry("b", 1)],
        ),
        output,
    )
    unaffected_files = sorted(Path(output, f"snapshot_date={day(0)}").iterdir())
    counts_df = entries.compact_entries(
        make_df(spark, "ladder_entries", [make_entry("c", 1)] * 3), output
    )
    assert_same_rows(counts_df.collect(), [(day(1), 3, 1, 1, 0)])
    assert sorted(Path(output, f"snapshot_date={day(0)}").iterdir()) == unaffected_files
    assert sorted(row.puuid for row in spark.read.parquet(output).collect()) == [
        "a",
        "c",
    ]
