"""Purge players with closed accounts from every store, including raw JSON."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from ladderworks.catalog import query
from ladderworks.functions.players import is_non_empty
from ladderworks.operators.gate import classify_lines, explode_files
from ladderworks.operators.joins import join_groups
from ladderworks.rules import HTTP_NOT_FOUND, HTTP_OK
from ladderworks.schemas import SNAPSHOT_KEY
from ladderworks.session import configure_python_workers
from ladderworks.sources.json_scan import without_elements
from ladderworks.sources.metrics import observe_metrics
from ladderworks.sources.partitioned_table import BY_DAY, PartitionedTable
from ladderworks.sources.sinks import overwrite_parquet, write_problems
from ladderworks.sources.tables import read_output, read_table
from ladderworks.sources.workspace import resolve_output_dir, materialize

STORES = ("player_snapshots", "ladder_entries", "snapshot_files", "snapshot_lines")

_REMOVAL_KEY = ("store", *SNAPSHOT_KEY)
_REMOVALS_SCHEMA = "store string, ladder_id bigint, snapshot_date date, removed bigint"


def find_closed_accounts(accounts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the `puuid`s whose latest 404 response is strictly newer than every successful response."""
    responses = accounts.unionByName(lookups, allowMissingColumns=True)
    last_ok, last_404 = (
        F.max(when(col("status") == status, col("fetched_at")))
        for status in (HTTP_OK, HTTP_NOT_FOUND)
    )
    conclusive = responses.filter(
        is_non_empty("puuid") & col("status").isin(HTTP_OK, HTTP_NOT_FOUND)
    )
    players = conclusive.groupBy("puuid").agg(
        (last_ok.isNull() | (last_404 > last_ok)).alias("is_closed")
    )
    return players.filter("is_closed").select("puuid")


def purge_players(
    tables: Mapping[str, DataFrame], players: DataFrame, output: str
) -> DataFrame:
    """Delete all records of `players` from the stores in `output`, which are seeded from `tables`.

    Returns one row per store, ladder and day with the cumulative `removed` count, plus the counts of `kept` records
    and distinct `players` read back afterwards. Only affected day partitions are rewritten, and their old versions
    are deleted. Unreadable files and lines cannot be purged and are reported in `output/unreadable`.
    The next run completes an interrupted purge without double counting.
    """
    spark = players.sparkSession
    players = materialize(players.select("puuid").distinct(), "purged-players")
    remaining, unreadable = [], []
    for store_name, df in tables.items():
        # Closed accounts appear on most days, so nearly every row is written twice: on initial load and on rewrite.
        path = f"{output}/{store_name}"
        store = PartitionedTable(
            spark,
            path,
            df.schema,
            SNAPSHOT_KEY,
            BY_DAY,
            rebalance=False,
            compression="zstd",
        )
        if not store.finish():
            store.replace(df)
        unreadable.append(
            _purge_store(
                store_name, store, players, f"{output}/removals/store={store_name}"
            )
        )
        remaining.append(_extract_records(store_name, store.read()).filter("is_record"))
    write_problems(
        reduce(DataFrame.union, unreadable),
        f"{output}/unreadable",
        "store",
        "Not purged, as unreadable",
    )

    valid_puuid = when(is_non_empty("puuid"), col("puuid"))
    retained_counts = reduce(DataFrame.union, remaining).groupBy(*_REMOVAL_KEY)
    retained_counts = retained_counts.agg(
        count("*").alias("kept"), count_distinct(valid_puuid).alias("players")
    )
    removals = read_output(spark, f"{output}/removals", _REMOVALS_SCHEMA)
    removed_counts = removals.groupBy(*_REMOVAL_KEY).agg(
        F.sum("removed").alias("removed")
    )
    return removed_counts.join(retained_counts, list(_REMOVAL_KEY), "full").fillna(
        0, ["removed", "kept", "players"]
    )


def _extract_records(store_name: str, df: DataFrame) -> DataFrame:
    """Return a store's records with their `puuid` and any in-file `position`, plus a row per file without records."""
    metadata = {
        "object_key": lit(None).cast("string"),
        "position": lit(None).cast("long"),
    }
    metadata |= {"is_record": lit(True), "readable": lit(True)}
    if store_name == "snapshot_files":
        df = explode_files(df)
        metadata = {"position": col("record_pos"), "is_record": isnotnull("record_pos")}
    elif store_name == "snapshot_lines":
        df = classify_lines(df)
        metadata = {
            "position": col("line_no"),
            "is_record": lit(True),
            "readable": col("line_class") != "not_json",
        }
    records = df.withColumns(metadata | {"store": lit(store_name)})
    return records.select(
        *_REMOVAL_KEY, "object_key", "position", "puuid", "is_record", "readable"
    )


def _purge_store(
    store_name: str, store: PartitionedTable, players: DataFrame, audit_path: str
) -> DataFrame:
    """Purge one store and return its unreadable files or lines.

    Removal counts are logged under the sequence number of the upcoming write, so retrying that write
    overwrites the audit entry.
    """
    flagged = join_groups(
        _extract_records(store_name, store.read()),
        players.withColumn("goes", lit(True)),
        ["puuid"],
        "left",
    )
    findings = flagged.filter(col("goes") | ~col("readable")).select(
        *_REMOVAL_KEY, "object_key", "position", "readable"
    )
    findings, metrics = observe_metrics(
        findings, days=collect_set(when(col("readable"), BY_DAY.label()))
    )
    findings = materialize(findings, "purge-findings")
    to_delete = findings.filter("readable")
    removed_counts = to_delete.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("removed"))
    overwrite_parquet(removed_counts, f"{audit_path}/write={store.writes() + 1}")
    if affected_days := sorted(metrics.get["days"]):
        df = store.read(affected_days)
        if store_name == "snapshot_files":
            retained = _remove_records_from_files(df, to_delete)
        else:
            records = classify_lines(df) if store_name == "snapshot_lines" else df
            retained = join_groups(records, players, ["puuid"], "left_anti")
        store.rewrite(retained, affected_days)
    return findings.filter(~col("readable")).drop("readable")


def _remove_records_from_files(files: DataFrame, to_delete: DataFrame) -> DataFrame:
    """Remove JSON array elements from the raw bytes, since re-serializing would reformat the remaining records."""
    configure_python_workers(files.sparkSession)
    positions = to_delete.groupBy("object_key").agg(
        collect_list("position").alias("positions")
    )
    affected_content = when(isnotnull("positions"), col("content"))
    purged_content = arrow_udf(_remove_array_elements, "binary")(
        affected_content, "positions"
    )
    return files.join(positions, "object_key", "left").withColumn(
        "content", coalesce(purged_content, "content")
    )


def _remove_array_elements(contents: pa.Array, positions: pa.Array) -> pa.Array:
    pairs = zip(contents.to_pylist(), positions.to_pylist())
    return pa.array(
        [content and without_elements(content, indices) for content, indices in pairs],
        pa.binary(),
    )


@query
def purge_closed_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge players with closed accounts from all stores and report removed and retained record counts."""
    closed = find_closed_accounts(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "account_responses"),
    )
    tables = {name: read_table(spark, data_dir, name) for name in STORES}
    return purge_players(tables, closed, resolve_output_dir(spark, output, "purge"))
