"""Player standings reports: percentiles, league cutoffs, global rankings and weekly top gainers.

Many entries share a score, so ranks are computed from a histogram with one row per score. Its size
scales with the range of points, not the number of players.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, desc, explode, lit, when

from ladderworks.catalog import query
from ladderworks.functions.clock import calendar_window
from ladderworks.functions.players import league_from_order, league_order, percent_of
from ladderworks.operators.entries import (
    deduplicate_entries,
    get_named_accounts,
    with_default_points,
    filter_with_player_id,
)
from ladderworks.operators.joins import (
    join_groups,
    max_value_subquery,
    filter_latest_snapshot_date,
)
from ladderworks.operators.listings import MEMBER_KEY, listings
from ladderworks.operators.ranking import first_row_per_key, top_n_per_key
from ladderworks.operators.responses import filter_leagues
from ladderworks.rules import LEAGUES
from ladderworks.schemas import SNAPSHOT_KEY
from ladderworks.sources.tables import read_table


def compute_points_histogram(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count entries per key and score."""
    return entries.groupBy(*keys, "league_points").agg(count("*").alias("entries"))


def compute_exact_percentiles(
    entries: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of points per day and league."""

    def percentile(percent: int) -> Column:
        meets_threshold = col("at_or_below") * 100 >= col("total") * percent
        return F.min(when(meets_threshold, col("league_points"))).alias(f"p{percent}")

    keys = ["snapshot_date", "league"]
    window = Window.partitionBy(keys)
    histogram = compute_points_histogram(
        with_default_points(deduplicate_entries(entries, "league_points")), keys
    ).withColumns(
        {
            "at_or_below": F.sum("entries").over(window.orderBy("league_points")),
            "total": F.sum("entries").over(window),
        }
    )
    return histogram.groupBy(keys).agg(
        F.sum("entries").alias("entries"),
        *map(percentile, percents),
        F.max("league_points").alias("max_points"),
    )


def compute_league_cutoffs(
    entries: DataFrame, leagues: Sequence[str] = LEAGUES
) -> DataFrame:
    """Compute the minimum score of every league except the lowest, per ladder and day.

    `cutoff_change` is the change from the previous calendar day, and `contenders` counts the entries in the
    league below whose points exceed the cutoff.
    """
    scored = filter_leagues(entries, leagues).filter(col("league_points").isNotNull())
    histogram = compute_points_histogram(
        deduplicate_entries(scored, "league_points"), [*SNAPSHOT_KEY, "league"]
    )

    # Emit each score twice: as a member of its own league and as a potential contender for the league above.
    exploded = histogram.withColumn("is_member", explode(lit([True, False])))
    level = league_order(leagues=leagues) - (~col("is_member")).cast("int")
    exploded = exploded.withColumn("level", level).filter(
        col("level").between(1, len(leagues) - 1)
    )
    keys = [*SNAPSHOT_KEY, "level"]
    is_member = col("is_member")
    points = col("league_points")
    entry_count = col("entries")
    cutoffs = (
        exploded.withColumn(
            "cutoff", F.min(when(is_member, points)).over(Window.partitionBy(keys))
        )
        .filter(col("cutoff").isNotNull())
        .groupBy(*keys, "cutoff")
        .agg(
            F.sum(when(is_member, entry_count)).alias("entries"),
            F.sum(
                when(~is_member & (points > col("cutoff")), entry_count).otherwise(0)
            ).alias("contenders"),
        )
    )
    previous_cutoff = F.max("cutoff").over(
        calendar_window("ladder_id", "level").rangeBetween(-1, -1)
    )
    return cutoffs.select(
        *SNAPSHOT_KEY,
        league_from_order(col("level"), leagues).alias("league"),
        "entries",
        "cutoff",
        (col("cutoff") - previous_cutoff).alias("cutoff_change"),
        "contenders",
    )


def rank_all_players(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank players on the latest snapshot date by their best entry on any ladder. Ties share a `place`."""
    latest_entries = with_default_points(
        filter_with_player_id(filter_latest_snapshot_date(entries))
    )
    candidates = latest_entries.select("puuid", "ladder_id", "league", "league_points")
    best_entries = first_row_per_key(
        candidates, ["puuid"], [desc("league_points"), "ladder_id", "league"]
    )
    rank_window = Window.orderBy(desc("league_points"))
    rank = F.sum("entries").over(rank_window) - col("entries") + 1
    total_players = F.sum("entries").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    score_ranks = compute_points_histogram(best_entries, []).select(
        "league_points",
        rank.alias("place"),
        percent_of(rank, total_players).alias("top_percent"),
    )
    with_names = best_entries.join(get_named_accounts(accounts), "puuid", "left")
    return join_groups(with_names, score_ranks, ["league_points"]).select(
        *candidates.columns,
        "place",
        "top_percent",
        col("summoner_name").alias("summonerName"),
    )


def find_top_gainers(entries: DataFrame, days: int = 7, top_n: int = 10) -> DataFrame:
    """Find each ladder's `top_n` players by points gained over the last `days` days of data."""
    scored = entries.filter(col("league_points").isNotNull())

    def get_listings(days_ago: int, prefix: str) -> DataFrame:
        target_date = max_value_subquery(entries, date_sub("snapshot_date", days_ago))
        return listings(scored.filter(col("snapshot_date") == target_date)).select(
            *MEMBER_KEY,
            col("league").alias(f"{prefix}_league"),
            col("league_points").alias(f"{prefix}_points"),
        )

    joined = get_listings(days, "start").join(get_listings(0, "end"), list(MEMBER_KEY))
    gains = joined.withColumn("gain", col("end_points") - col("start_points")).filter(
        col("gain") > 0
    )
    top_gainers = top_n_per_key(
        gains, ["ladder_id"], [desc("gain"), desc("end_points"), "puuid"], top_n
    )
    return top_gainers.select(
        "ladder_id",
        "place",
        "puuid",
        "start_league",
        "end_league",
        "start_points",
        "end_points",
        "gain",
    )


@query
def points_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of points for each league and day across all ladders."""
    return compute_exact_percentiles(read_table(spark, data_dir, "ladder_entries"))


@query
def tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's daily points cutoff and how many players in the league below exceed it."""
    return compute_league_cutoffs(read_table(spark, data_dir, "ladder_entries"))


@query
def global_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players across all ladders on the latest snapshot date, including their names."""
    return rank_all_players(
        read_table(spark, data_dir, "ladder_entries"),
        read_table(spark, data_dir, "accounts"),
    )


@query
def top_climbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ladder's top ten players by points gained in the last week."""
    return find_top_gainers(read_table(spark, data_dir, "ladder_entries"))
