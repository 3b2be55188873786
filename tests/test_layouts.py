"""Tests that the date-partitioned archive and bucketed account directory give the same results with less work."""

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from ladderworks.catalog import get_query_sql
from ladderworks.cli import main
from ladderworks.plans.collection.selection import enrich_accounts
from ladderworks.plans.storage.names import refresh_directory, upsert_accounts
from ladderworks.session import preferring
from ladderworks.sources import layouts
from ladderworks.sources.layouts import load_archive, load_directory, read_directory
from ladderworks.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import account, at, day, make_entry, make_df, make_lookup

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def find_scans(plan, ancestors=()):
    """Yield each scan in a physical plan with the names of its ancestor operators."""
    children = plan.children()
    if children.isEmpty():
        yield plan.toString(), ancestors
    for index in range(children.size()):
        yield from find_scans(children.apply(index), (*ancestors, plan.nodeName()))


def test_bucketed_join_does_not_shuffle_directory(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "o'data 100%"
    load_args = ["load", "accounts", "--data", str(data_dir), "--source"]
    assert main([*load_args, f"{awkward_dir}/accounts.parquet", "--buckets", "3"]) == 0
    assert main([*load_args, f"{data_dir}/accounts.parquet", "--buckets", "5"]) == 0
    (data_dir / "ladder_entries.parquet").symlink_to(
        Path(awkward_dir, "ladder_entries.parquet")
    )
    with preferring(spark, NO_BROADCAST_CONF):
        result = enrich_accounts(spark, str(data_dir))
        assert_matches_sql(result, enrich_accounts, awkward_dir)
        paths = [
            ancestors
            for scan, ancestors in find_scans(
                result._jdf.queryExecution().executedPlan()
            )
            if "game_name" in scan
        ]
    assert any("SortMergeJoin" in ancestors for ancestors in paths) and not any(
        "Exchange" in ancestors for ancestors in paths
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("ladderworks")
    ]


def test_lookup_upsert_does_not_shuffle_directory(
    spark, awkward_dir, output, monkeypatch
):
    load_directory(read_table(spark, awkward_dir, "accounts"), output, buckets=3)
    original_write, paths = layouts._write_buckets, []

    def capture_plan_and_write(df, *args):
        plan = df._jdf.queryExecution().executedPlan()
        paths.extend(
            ancestors for scan, ancestors in find_scans(plan) if "game_name" in scan
        )
        original_write(df, *args)

    upsert_args = [
        "load",
        "lookups",
        "--source",
        f"{awkward_dir}/account_responses.parquet",
        "--data",
        output,
    ]
    expected = [
        row[:-1] for row in run_sql(get_query_sql(upsert_accounts), awkward_dir)[1]
    ]
    with monkeypatch.context() as patch, preferring(spark, NO_BROADCAST_CONF):
        patch.setattr(layouts, "_write_buckets", capture_plan_and_write)
        assert main(upsert_args) == 0
    assert len(paths) == 2 and not any("Exchange" in ancestors for ancestors in paths)
    assert_same_rows(read_table(spark, output, "accounts").collect(), expected)
    assert main(upsert_args) == 0
    assert_same_rows(
        spark.read.parquet(f"{output}/accounts.parquet").collect(), expected
    )
    assert len(list(Path(output).glob("accounts.parquet/part-*"))) == 3


@pytest.mark.parametrize(
    ("folder", "names"),
    [("_staged_accounts", ["a", "b"]), ("accounts.parquet", ["b", "new"])],
)
def test_interrupted_upsert_is_atomic(spark, output, monkeypatch, folder, names):
    load_directory(
        make_df(spark, "accounts", [account("a"), account("b")]), output, buckets=2
    )
    original_write = layouts._write_buckets

    def truncate_and_interrupt(df, path, buckets):
        if path.endswith(folder):
            df.limit(0).write.parquet(path, mode="overwrite")
            raise InterruptedError
        original_write(df, path, buckets)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(layouts, "_write_buckets", truncate_and_interrupt)
        refresh_directory(
            make_df(
                spark,
                "account_responses",
                [make_lookup(1, "a", "new", fetched_at=at(days=1))],
            ),
            output,
        )
    for directory in read_table(spark, output, "accounts"), read_directory(
        spark, output, 2
    ):
        assert sorted(row.game_name for row in directory.collect()) == names
    refresh_directory(
        make_df(spark, "account_responses", [make_lookup(2, "z")]), output
    )
    assert sorted(
        row.game_name
        for row in spark.read.parquet(f"{output}/accounts.parquet").collect()
    ) == [*names, "z"]


def test_rejects_upsert_into_missing_directory_and_empty_overwrite(spark, output):
    with pytest.raises(FileNotFoundError):
        refresh_directory(
            make_df(spark, "account_responses", [make_lookup(1, "a")]), output
        )
    load_directory(make_df(spark, "accounts", [account("a")]), output, buckets=2)
    with pytest.raises(ValueError, match="stays as it is"):
        load_directory(make_df(spark, "accounts", []), output)
    assert read_table(spark, output, "accounts").count() == 1


def test_hot_key_does_not_skew_bucketed_join(spark, output):
    load_directory(
        make_df(spark, "accounts", [account(str(n)) for n in range(3000)]),
        output,
        buckets=8,
    )
    entries = [make_entry(str(n if n % 3 else 0), entry_pos=n) for n in range(3000)]
    make_df(spark, "ladder_entries", entries * 2).write.parquet(
        f"{output}/ladder_entries.parquet"
    )
    with preferring(spark, NO_BROADCAST_CONF):
        partition_sizes = [
            count
            for _, count in enrich_accounts(spark, output)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 500


def test_load_rejects_existing_table_with_different_layout(spark, awkward_dir):
    for name, load in {
        "player_snapshots": load_archive,
        "accounts": load_directory,
    }.items():
        with pytest.raises(FileExistsError):
            load(make_df(spark, name, []), awkward_dir)
