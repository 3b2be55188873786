"""Consistency checks on ladder entries: duplicate players and decreasing season totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lag, sort_array, when

from ladderworks.catalog import query
from ladderworks.operators.entries import (
    deduplicate_entries,
    with_default_points,
    filter_with_player_id,
)
from ladderworks.operators.listings import LISTING_KEY, listings, member_history_window
from ladderworks.schemas import SNAPSHOT_KEY
from ladderworks.sources.tables import read_table


def find_duplicate_players(entries: DataFrame) -> DataFrame:
    """Find players with multiple entries for the same ladder and day. Redelivered rows count once."""
    deduplicated = with_default_points(
        deduplicate_entries(filter_with_player_id(entries), "puuid", "league_points")
    )
    player_stats = deduplicated.groupBy(*SNAPSHOT_KEY, "puuid").agg(
        count("*").alias("listings"),
        sort_array(collect_set("league")).alias("leagues"),
        F.min("league_points").alias("min_points"),
        F.max("league_points").alias("max_points"),
    )
    return player_stats.filter(col("listings") > 1)


def find_decreasing_totals(entries: DataFrame) -> DataFrame:
    """Find listings with fewer wins or losses than the player's previous listing with both totals non-null."""
    history_window = member_history_window()
    with_previous = listings(entries.dropna(subset=["wins", "losses"])).select(
        *LISTING_KEY,
        lag("snapshot_date").over(history_window).alias("previous_date"),
        "wins",
        lag("wins").over(history_window).alias("previous_wins"),
        "losses",
        lag("losses").over(history_window).alias("previous_losses"),
    )
    fewer_wins = col("wins") < col("previous_wins")
    fewer_losses = col("losses") < col("previous_losses")
    kind = (
        when(fewer_wins & fewer_losses, "both")
        .when(fewer_wins, "wins")
        .otherwise("losses")
    )
    return with_previous.filter(fewer_wins | fewer_losses).withColumn("kind", kind)


@query
def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who are listed more than once for the same ladder and day."""
    return find_duplicate_players(read_table(spark, data_dir, "ladder_entries"))


@query
def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose season totals decreased, which suggests a reset or a bad response."""
    return find_decreasing_totals(read_table(spark, data_dir, "ladder_entries"))
