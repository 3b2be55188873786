"""Build the published outputs: processed players, summary statistics and the tier distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from ladderworks.functions.players import percent_of, win_rate
from ladderworks.schemas import API_NAMES

SUMMARY_MEASURES = ("averageWinRate", "averageLeaguePoints", "numberOfPlayers")
DISTRIBUTION_MEASURES = ("numberOfPlayers", "totalPlayers", "percentage")


def process_players(players_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project snapshot or archive records to the published schema, dropping the player ID and adding `winRate`."""
    return players_df.withColumnsRenamed(API_NAMES).select(
        *extra_cols,
        "tier",
        "summonerName",
        "leaguePoints",
        "rank",
        "wins",
        "losses",
        win_rate().alias("winRate")
    )


def summary_measures() -> list[Column]:
    """Return the aggregate expressions that summarize processed players.

    `averageWinRate` is not weighted by games played. Players with a null value are excluded from that
    average but included in the count.
    """
    return [
        avg("winRate").alias("averageWinRate"),
        avg("leaguePoints").alias("averageLeaguePoints"),
        count("*").alias("numberOfPlayers"),
    ]


def summarize(processed_df: DataFrame, keys: Sequence[str] = ("tier",)) -> DataFrame:
    """Compute the average win rate, average league points and player count per key."""
    return processed_df.groupBy(*keys).agg(*summary_measures())


def count_players(players_df: DataFrame, keys: Sequence[str] = ("tier",)) -> DataFrame:
    return players_df.groupBy(*keys).agg(count("*").alias("numberOfPlayers"))


def with_total_players(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `totalPlayers` per key to the tier counts. The window is cheap because it runs over one row per tier."""
    return counts_df.withColumn(
        "totalPlayers", F.sum("numberOfPlayers").over(Window.partitionBy(*keys))
    )


def with_tier_percentages(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `totalPlayers` per key and each tier's `percentage` of that total."""
    return with_total_players(counts_df, keys).withColumn(
        "percentage", percent_of("numberOfPlayers", "totalPlayers")
    )
