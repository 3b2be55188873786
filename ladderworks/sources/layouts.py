"""Optimized storage layouts for two landed tables. The daily jobs also accept the plain layout, at a higher cost.

The archive is partitioned by collection day, so the latest day can be found from partition names alone. The account
directory is bucketed by player, so joins do not have to shuffle it on every run.

An overwrite deletes the existing files first, so new accounts are written to a staging path. Readers use the staged
copy until every bucket has been copied to the final path. An interrupted commit is completed by the next load.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from ladderworks.rules import PLAYER_KEY, SCHEDULE_ZONE
from ladderworks.schemas import SNAPSHOT_KEY, TABLES
from ladderworks.session import preferring
from ladderworks.sources import filesystem
from ladderworks.sources.partitioned_table import PartitionedTable, Partitioning

BUCKETS = 64
COLLECTION_DAY = Partitioning(
    "collection_day", f"date(convert_timezone('UTC', '{SCHEDULE_ZONE}', collected_at))"
)

_DIRECTORY = "accounts.parquet"
_STAGED_DIRECTORY = "_staged_accounts"

# Force a bucketed scan. Without a join, Spark would read plain splits and write several files per bucket.
_TASK_PER_BUCKET = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


def get_daily_archive(spark: SparkSession, data_dir: str) -> PartitionedTable:
    """Return `player_snapshots` as a table partitioned by collection day. Any other layout reports no partitions."""
    path = f"{data_dir}/player_snapshots.parquet"
    keys = [*SNAPSHOT_KEY, "collected_at"]
    return PartitionedTable(
        spark, path, TABLES["player_snapshots"], keys, COLLECTION_DAY
    )


def load_archive(snapshots: DataFrame, data_dir: str) -> list[str]:
    """Upsert snapshots into the archive, keyed by ladder, day and collection time.

    Writes and returns only the affected collection day partitions. Raises if the table exists in another layout.
    """
    archive = get_daily_archive(snapshots.sparkSession, data_dir)
    if not archive.partitions():
        _require_empty_path(archive.spark, archive.path)
    return archive.replace(snapshots)


def read_latest_archived_day(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the latest non-empty day. Return None if there is none or the archive is not partitioned by day."""
    archive = get_daily_archive(spark, data_dir)
    daily_dfs = (
        archive.read([day])
        for day in reversed(archive.partitions())
        if day[0].isdigit()
    )
    return next((df for df in daily_dfs if not df.isEmpty()), None)


def load_directory(accounts: DataFrame, data_dir: str, buckets: int = BUCKETS) -> None:
    """Overwrite the `accounts` table with one sorted file per bucket.

    Joins run one task per bucket, so choose enough buckets to keep the cluster busy. Raises if the table
    exists in another layout or the input is empty.
    """
    spark = accounts.sparkSession
    if not _commit_staged_directory(spark, data_dir):
        _require_empty_path(spark, f"{data_dir}/{_DIRECTORY}")
    if accounts.isEmpty():
        raise ValueError(
            "There are no accounts to load, so the directory stays as it is."
        )
    _write_buckets(
        accounts.repartition(buckets, PLAYER_KEY),
        f"{data_dir}/{_STAGED_DIRECTORY}",
        buckets,
    )
    _commit_staged_directory(spark, data_dir)


def merge_into_directory(
    accounts: DataFrame,
    data_dir: str,
    should_update: Callable[[Column, Column], Column],
) -> None:
    """Upsert accounts, at most one row per player, into the table written by `load_directory`.

    New players are inserted. Existing players are updated where `should_update(source_row, target_row)` is true.
    Only the source rows are shuffled: each task merges them into one bucket and rewrites that bucket.
    """
    spark = accounts.sparkSession
    buckets = _commit_staged_directory(spark, data_dir)
    if not buckets:
        raise FileNotFoundError(
            f"{data_dir} has no directory in buckets. Load one first."
        )
    target_df = read_directory(spark, data_dir, buckets)
    row_struct = struct(*target_df.columns)
    target_row = col("stored")
    source_row = col("offered")
    source_df = accounts.select(PLAYER_KEY, row_struct.alias("offered")).repartition(
        buckets, PLAYER_KEY
    )
    joined_df = target_df.select(PLAYER_KEY, row_struct.alias("stored")).join(
        source_df, PLAYER_KEY, "full"
    )
    merged_row = coalesce(
        when(should_update(source_row, target_row), source_row), target_row, source_row
    ).alias("merged")
    _write_buckets(
        joined_df.select(merged_row).select("merged.*"),
        f"{data_dir}/{_STAGED_DIRECTORY}",
        buckets,
    )
    _commit_staged_directory(spark, data_dir)


def get_directory_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of a complete `accounts` table: the staging path if a commit is pending, else the final path."""
    staging_path = f"{data_dir}/{_STAGED_DIRECTORY}"
    return (
        staging_path
        if _read_bucket_count(spark, staging_path)
        else f"{data_dir}/{_DIRECTORY}"
    )


def get_directory_bucket_count(spark: SparkSession, data_dir: str) -> int:
    """Return the bucket count of the `accounts` table, or 0 if it is not bucketed."""
    return _read_bucket_count(spark, get_directory_path(spark, data_dir))


def read_directory(spark: SparkSession, data_dir: str, buckets: int) -> DataFrame:
    """Read `accounts` through the catalog so the optimizer can use its bucketing and sort order."""
    path = (
        filesystem.qualified_path(spark, get_directory_path(spark, data_dir))
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({TABLES['accounts']}) USING parquet "
            f"CLUSTERED BY ({PLAYER_KEY}) SORTED BY ({PLAYER_KEY}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        return spark.table(table_name)


def _commit_staged_directory(spark: SparkSession, data_dir: str) -> int:
    """Copy any staged accounts to the final path and return the bucket count."""
    staging_path = f"{data_dir}/{_STAGED_DIRECTORY}"
    if buckets := _read_bucket_count(spark, staging_path):
        with preferring(spark, _TASK_PER_BUCKET):
            _write_buckets(
                read_directory(spark, data_dir, buckets),
                f"{data_dir}/{_DIRECTORY}",
                buckets,
            )
        filesystem.write_bytes(spark, f"{staging_path}/_buckets", b"")
    return get_directory_bucket_count(spark, data_dir)


def _write_buckets(accounts: DataFrame, path: str, buckets: int) -> None:
    """Write a bucketed table. The `_buckets` count file is written last, so it doubles as a commit marker."""
    spark = accounts.sparkSession
    with _temporary_table_name(spark) as table_name:
        writer = accounts.write.bucketBy(buckets, PLAYER_KEY).sortBy(PLAYER_KEY)
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=filesystem.qualified_path(spark, path),
        )
    filesystem.write_bytes(spark, f"{path}/_buckets", str(buckets).encode())


def _read_bucket_count(spark: SparkSession, path: str) -> int:
    return int(filesystem.read_bytes(spark, f"{path}/_buckets") or 0)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name, as bucketing requires a catalog entry. Drop the table on exit, keeping its files."""
    table_name = f"ladderworks_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _require_empty_path(spark: SparkSession, path: str) -> None:
    if filesystem.list_child_names(spark, path, "[!_.]*"):
        raise FileExistsError(
            f"{path} holds a table in another layout. Load into a data folder without it."
        )
