"""Approximate counts and quantiles, computed in a single scan that shuffles only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from ladderworks.catalog import query
from ladderworks.functions.clock import calendar_window
from ladderworks.operators.entries import filter_with_player_id
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import materialize

# Sketches with 2^14 slots have a standard error of 0.8%.
_LG_SKETCH_SIZE = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_players(entries: DataFrame) -> DataFrame:
    """Estimate distinct players per league for each day and its trailing window of seven calendar days."""
    sketches = (
        filter_with_player_id(entries)
        .groupBy("snapshot_date", "league")
        .agg(hll_sketch_agg("puuid", _LG_SKETCH_SIZE).alias("players"))
    )
    weekly_sketch = hll_union_agg("players").over(
        calendar_window("league").rangeBetween(-6, 0)
    )
    return sketches.select(
        "snapshot_date",
        "league",
        hll_sketch_estimate("players").alias("daily_players"),
        hll_sketch_estimate(weekly_sketch).alias("weekly_players"),
    )


def estimate_player_overlap(entries: DataFrame) -> DataFrame:
    """Estimate the size of the player intersection and union for each pair of dates.

    Each date is reduced to one Theta sketch, so the cost after the scan depends only on the number of dates.
    """
    sketch = theta_sketch_agg("puuid", _LG_SKETCH_SIZE).alias("players")
    sketches = materialize(
        filter_with_player_id(entries).groupBy("snapshot_date").agg(sketch),
        "daily-sketches",
    )
    later_days = collect_list("snapshot_date").over(
        Window.orderBy("snapshot_date").rowsBetween(1, Window.unboundedFollowing)
    )
    dates = sketches.select(
        col("snapshot_date").alias("earlier_date"), later_days.alias("later_days")
    )
    date_pairs = (
        dates.select("earlier_date", explode("later_days").alias("later_date"))
        .join(sketches.toDF("earlier_date", "earlier"), "earlier_date")
        .join(sketches.toDF("later_date", "later"), "later_date")
    )
    return date_pairs.select(
        "earlier_date",
        "later_date",
        theta_sketch_estimate(theta_intersection("earlier", "later")).alias("on_both"),
        theta_sketch_estimate(theta_union("earlier", "later", _LG_SKETCH_SIZE)).alias(
            "on_either"
        ),
    )


def estimate_points_quantiles(
    entries: DataFrame,
    ladders: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the season's points per realm and league, with exact row counts."""
    scored = entries.filter(col("league_points").isNotNull()).join(
        ladders, "ladder_id", "left"
    )
    quantiles = percentile_approx(
        "league_points", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    league_stats = scored.groupBy("realm", "league").agg(
        count("*").alias("entries"), quantiles.alias("quantiles")
    )
    percentile_map = map_from_arrays(lit(list(percents)), "quantiles")
    percentile_rows = league_stats.select(
        "*", explode(percentile_map).alias("percentile", "points")
    )
    return percentile_rows.select("realm", "league", "percentile", "entries", "points")


@query
def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each league's daily and weekly distinct players across all ladders."""
    return estimate_distinct_players(read_table(spark, data_dir, "ladder_entries"))


@query
def approx_returning_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of players common to each pair of dates."""
    return estimate_player_overlap(read_table(spark, data_dir, "ladder_entries"))


@query
def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the season's distribution of points for each realm and league."""
    return estimate_points_quantiles(
        read_table(spark, data_dir, "ladder_entries"),
        read_table(spark, data_dir, "ladders"),
    )
