"""Streaming jobs over ladder entries: the running tier summary, and promotions and demotions.

No watermark is set, because entries may arrive arbitrarily late and must not be dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    sort_array,
    struct,
    transform,
    when,
)

from ladderworks.catalog import query
from ladderworks.functions.players import (
    league_from_order,
    league_order,
    points_or_zero,
    tier_label,
    win_rate,
)
from ladderworks.operators.entries import filter_with_player_id
from ladderworks.operators.listings import MEMBER_KEY
from ladderworks.operators.responses import filter_leagues
from ladderworks.operators.summaries import summarize
from ladderworks.schemas import ENTRY_KEY
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.tables import stream_table
from ladderworks.sources.workspace import resolve_output_dir
from ladderworks.streaming.runner import await_all, start_upserts


def maintain_tier_summary(entries_df: DataFrame, output: str) -> DataFrame:
    """Deduplicate entries and upsert daily per-tier aggregates across all ladders into `output/summary`."""
    players_df = filter_with_player_id(entries_df).select(
        *ENTRY_KEY, points_or_zero().alias("leaguePoints"), win_rate().alias("winRate")
    )
    keys = ["snapshot_date", "tier"]
    summary_df = summarize(
        players_df.dropDuplicates(list(ENTRY_KEY)).withColumn("tier", tier_label()),
        keys,
    )
    table = KeyedTable(
        entries_df.sparkSession, f"{output}/summary", summary_df.schema, keys
    )
    await_all(start_upserts(summary_df, output, "summary", table))
    return table.read()


def maintain_tier_changes(entries_df: DataFrame, output: str) -> DataFrame:
    """Upsert into `output/changes` each day on which a player's highest league differs from the prior observed day.

    The state for each player and ladder is the set of observed (day, league) pairs, at most three per day.
    Each micro-batch recomputes the full change history of the affected players, which also retracts changes
    invalidated by late-arriving data.
    """
    league_history = sort_array(
        collect_set(struct("snapshot_date", league_order().alias("level")))
    )
    history_df = (
        filter_with_player_id(filter_leagues(entries_df))
        .groupBy(*MEMBER_KEY)
        .agg(league_history.alias("seen"))
    )
    daily_df = history_df.select(
        *MEMBER_KEY, _highest_per_day(col("seen")).alias("days")
    )
    changes_df = daily_df.select(
        *MEMBER_KEY, _level_changes(col("days")).alias("changes")
    )
    table = KeyedTable(
        entries_df.sparkSession, f"{output}/changes", changes_df.schema, MEMBER_KEY
    )
    await_all(start_upserts(changes_df, output, "changes", table))

    stored_df = table.read().select(*MEMBER_KEY, inline("changes"))
    return stored_df.select(
        *MEMBER_KEY,
        col("after.snapshot_date").alias("snapshot_date"),
        col("before.snapshot_date").alias("previous_date"),
        league_from_order(col("before.level")).alias("from_league"),
        league_from_order(col("after.level")).alias("to_league"),
        when(col("after.level") < col("before.level"), "promoted")
        .otherwise("demoted")
        .alias("direction"),
    )


def _highest_per_day(history: Column) -> Column:
    return F.filter(
        history,
        lambda item, i: ~item["snapshot_date"].eqNullSafe(
            get(history, i - 1)["snapshot_date"]
        ),
    )


def _level_changes(daily_levels: Column) -> Column:
    transitions = transform(
        daily_levels,
        lambda day, i: struct(
            get(daily_levels, i - 1).alias("before"), day.alias("after")
        ),
    )
    return F.filter(
        transitions,
        lambda transition: transition["before"]["level"]
        != transition["after"]["level"],
    )


@query
def stream_tier_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily tier summary from the ladder entries stream."""
    entries_df = stream_table(spark, data_dir, "ladder_entries")
    return maintain_tier_summary(
        entries_df, resolve_output_dir(spark, output, "tier-summary")
    )


@query
def stream_tier_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report promotions and demotions from the ladder entries stream, correcting them for late-arriving data."""
    entries_df = stream_table(spark, data_dir, "ladder_entries")
    return maintain_tier_changes(
        entries_df, resolve_output_dir(spark, output, "tier-changes")
    )
