"""Derive player activity between listings from cumulative season totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    count_distinct,
    datediff,
    lag,
    last,
    struct,
    try_divide,
    when,
)

from ladderworks.catalog import query
from ladderworks.functions.clock import calendar_window
from ladderworks.functions.players import league_from_order, league_order
from ladderworks.operators.entries import with_default_points, filter_with_player_id
from ladderworks.operators.joins import max_value_subquery
from ladderworks.operators.listings import (
    LISTING_KEY,
    MEMBER_KEY,
    compute_listing_deltas,
    listings,
    member_history_window,
)
from ladderworks.rules import LEAGUES
from ladderworks.sources.tables import read_table


def compute_listing_progress(entries: DataFrame) -> DataFrame:
    """Compute the days, points and games since each player's previous listing, and the rolling 7-day win rate."""
    deltas = compute_listing_deltas(entries).filter(col("days_elapsed").isNotNull())
    week_window = calendar_window(*MEMBER_KEY).rangeBetween(-6, 0)
    win_rate_7d = try_divide(
        F.sum("games_won").over(week_window),
        F.sum(col("games_won") + col("games_lost")).over(week_window),
    )
    return deltas.select(
        *LISTING_KEY,
        "days_elapsed",
        "points_gained",
        "games_won",
        "games_lost",
        win_rate_7d.alias("form_7d"),
    )


def find_idle_players(entries: DataFrame, min_days: int = 7) -> DataFrame:
    """Return players on the latest snapshot date whose wins and losses are unchanged for at least `min_days`.

    `points_lost` is their drop in points over the idle period.
    """
    valid_listings = listings(entries).dropna(subset=["wins", "losses"])
    member_window = member_history_window()
    totals = struct("wins", "losses")
    has_played = ~totals.eqNullSafe(lag(totals).over(member_window))
    last_played = last(
        when(col("played"), struct("snapshot_date", "league_points")), ignorenulls=True
    )
    latest_listings = (
        valid_listings.withColumn("played", has_played)
        .withColumn(
            "since",
            last_played.over(member_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(col("snapshot_date") == max_value_subquery(entries))
    )
    idle_stats = latest_listings.select(
        *MEMBER_KEY,
        "league",
        "league_points",
        col("since.snapshot_date").alias("idle_since"),
        datediff("snapshot_date", "since.snapshot_date").alias("idle_days"),
        (col("since.league_points") - col("league_points")).alias("points_lost"),
    )
    return idle_stats.filter(col("idle_days") >= min_days)


def build_season_profiles(
    entries: DataFrame, leagues: Sequence[str] = LEAGUES
) -> DataFrame:
    """Return one row per player across all ladders, with days listed, peak points and best league.

    The collected sets hold distinct dates, so they stay small regardless of a player's row count.
    """
    snapshot_date = col("snapshot_date")
    peak = F.min(
        struct(
            (-col("league_points")).alias("negated_points"), snapshot_date, "ladder_id"
        )
    )
    players = (
        with_default_points(filter_with_player_id(entries))
        .groupBy("puuid")
        .agg(
            count_distinct("ladder_id").alias("ladders"),
            collect_set(snapshot_date).alias("days"),
            collect_set(when(col("league") == leagues[0], snapshot_date)).alias(
                "top_days"
            ),
            peak.alias("peak"),
            F.min(league_order(leagues=leagues)).alias("best_level"),
        )
    )
    return players.select(
        "puuid",
        "ladders",
        array_size("days").cast("long").alias("days_listed"),
        array_size("top_days").cast("long").alias(f"{leagues[0]}_days"),
        array_min("days").alias("first_seen"),
        array_max("days").alias("last_seen"),
        (-col("peak.negated_points")).alias("peak_points"),
        col("peak.snapshot_date").alias("peak_date"),
        col("peak.ladder_id").alias("peak_ladder_id"),
        league_from_order(col("best_level"), leagues).alias("best_league"),
    )


@query
def daily_player_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's daily games, points gained and rolling 7-day win rate."""
    return compute_listing_progress(read_table(spark, data_dir, "ladder_entries"))


@query
def inactive_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who are still listed but have not played for a week or more."""
    return find_idle_players(read_table(spark, data_dir, "ladder_entries"))


@query
def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one season profile per player across all ladders."""
    return build_season_profiles(read_table(spark, data_dir, "ladder_entries"))
