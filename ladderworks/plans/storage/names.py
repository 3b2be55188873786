"""Player name tables: the current account directory and the full name history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from ladderworks.catalog import query
from ladderworks.functions.players import is_success_status
from ladderworks.operators.ranking import first_row_per_key
from ladderworks.operators.responses import parse_valid_lookups, get_latest_lookups
from ladderworks.rules import HTTP_OK
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.layouts import merge_into_directory
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import resolve_output_dir

_DIRECTORY_SCHEMA = (
    "puuid string, status int, game_name string, tag_line string, fetched_at timestamp_ntz, action string, "
    "lookup_id bigint"
)
_HISTORY_SCHEMA = (
    "puuid string, version int, summoner_name string, valid_from date, valid_to date, is_current boolean, "
    "sightings array<struct<snapshot_date: date, collected_at: timestamp_ntz>>"
)


def merge_lookups(accounts: DataFrame, lookups: DataFrame, output: str) -> DataFrame:
    """Upsert lookups into `output/directory`, seeded from `accounts`, and return the directory.

    A lookup is applied only if it has a complete name and is either newer than the stored row or replaces a
    failed lookup. `action` records how each row has changed since the table was seeded.
    """
    directory = KeyedTable(
        accounts.sparkSession, f"{output}/directory", _DIRECTORY_SCHEMA, ["puuid"]
    )
    directory.seed(accounts.withColumn("action", lit("unchanged")))

    stored = directory.read().select(
        "puuid", struct("status", "fetched_at", "lookup_id", "action").alias("stored")
    )
    candidates = get_latest_lookups(parse_valid_lookups(lookups)).join(
        stored, "puuid", "left"
    )
    fetched_at = col("fetched_at")
    stored_fetched_at = col("stored.fetched_at")
    wins_tiebreak = (fetched_at == stored_fetched_at) & (
        col("lookup_id") > col("stored.lookup_id")
    )
    upserts = candidates.filter(
        ~is_success_status("stored.status")
        | (fetched_at > stored_fetched_at)
        | wins_tiebreak
    )
    is_new = col("stored").isNull() | (col("stored.action") == "inserted")
    directory.replace(
        upserts.withColumn("action", when(is_new, "inserted").otherwise("updated"))
    )
    return directory.read().drop("lookup_id")


def refresh_directory(lookups: DataFrame, data_dir: str) -> None:
    """Upsert lookups into the bucketed account directory in `data_dir`, which `enrich_accounts` reads names from.

    Uses the same rules as `merge_lookups`, except that a valid stored name always wins a timestamp tie.
    The merge is idempotent and does not shuffle the directory.
    """

    def should_update(lookup: Column, stored: Column) -> Column:
        return ~stored["status"].eqNullSafe(HTTP_OK) | (
            lookup["fetched_at"] > stored["fetched_at"]
        )

    merge_into_directory(
        get_latest_lookups(parse_valid_lookups(lookups)), data_dir, should_update
    )


def merge_name_history(snapshots: DataFrame, output: str) -> DataFrame:
    """Merge snapshots into `output/history`, an SCD Type 2 table with one row per name period, and return it.

    Each period stores the dates on which its name was observed, so loads are idempotent and can run out of
    order. Only the players in `snapshots` are rewritten.
    """
    history = KeyedTable(
        snapshots.sparkSession, f"{output}/history", _HISTORY_SCHEMA, ["puuid"]
    )
    incoming = snapshots.select(
        "puuid", "summoner_name", "snapshot_date", "collected_at"
    )
    stored = history.read_keys(incoming).select(
        "puuid", "summoner_name", inline("sightings")
    )
    history.replace(_build_name_periods(incoming.unionByName(stored)))
    return history.read().drop("sightings")


def _build_name_periods(observations: DataFrame) -> DataFrame:
    daily_names = first_row_per_key(
        observations,
        ["puuid", "snapshot_date"],
        [desc("collected_at"), "summoner_name"],
    )
    player_window = Window.partitionBy("puuid").orderBy("snapshot_date")
    name_changed = ~col("summoner_name").eqNullSafe(
        lag("summoner_name").over(player_window)
    )
    periods = (
        daily_names.withColumn("renamed", name_changed)
        .withColumn("version", count_if("renamed").over(player_window).cast("int"))
        .groupBy("puuid", "version", "summoner_name")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            collect_list(struct("snapshot_date", "collected_at")).alias("sightings"),
        )
    )
    history = periods.withColumn(
        "valid_to",
        lead("valid_from").over(Window.partitionBy("puuid").orderBy("version")),
    )
    return history.withColumn("is_current", col("valid_to").isNull())


@query
def upsert_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new lookups into the account directory, ignoring failed and stale lookups."""
    return merge_lookups(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "account_responses"),
        resolve_output_dir(spark, output, "accounts"),
    )


@query
def name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each player's display names."""
    return merge_name_history(
        read_table(spark, data_dir, "player_snapshots"),
        resolve_output_dir(spark, output, "names"),
    )
