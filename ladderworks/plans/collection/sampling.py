"""Measure the selection bias that the top-N cap adds to published metrics, and draw an unbiased sample."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, least, lit, xxhash64

from ladderworks.catalog import query
from ladderworks.functions.players import percent_of, win_rate
from ladderworks.operators.entries import (
    cap_order,
    deduplicate_entries,
    with_default_points,
)
from ladderworks.operators.ranking import top_n_per_key
from ladderworks.rules import CAP, CAPPED_LEAGUE
from ladderworks.schemas import SNAPSHOT_KEY
from ladderworks.sources.tables import read_table

_KEYS = list(SNAPSHOT_KEY)


def measure_cap_bias(
    entries_df: DataFrame, league: str = CAPPED_LEAGUE, cap: int = CAP
) -> DataFrame:
    """Compare the league's averages and ladder share with and without the cap, for snapshots that exceed it."""

    def avg_columns(prefix: str) -> list[Column]:
        return [
            avg("league_points").alias(f"{prefix}_points"),
            avg(win_rate()).alias(f"{prefix}_win_rate"),
        ]

    in_league = col("league") == league
    league_df = with_default_points(
        deduplicate_entries(
            entries_df.filter(in_league), "league_points", "wins", "losses"
        )
    )
    full_stats_df = (
        league_df.groupBy(_KEYS)
        .agg(count("*").alias("size"), *avg_columns("full"))
        .filter(col("size") > cap)
    )
    capped_stats_df = (
        top_n_per_key(league_df, _KEYS, cap_order(), cap)
        .groupBy(_KEYS)
        .agg(*avg_columns("capped"))
    )
    other_counts_df = (
        deduplicate_entries(entries_df.filter(~in_league))
        .groupBy(_KEYS)
        .agg(count("*").alias("others"))
    )
    league_count = col("size")
    other_count = coalesce("others", lit(0))
    return (
        full_stats_df.join(capped_stats_df, _KEYS)
        .join(other_counts_df, _KEYS, "left")
        .select(
            *_KEYS,
            league_count.alias(f"{league}_entries"),
            "full_points",
            "capped_points",
            "full_win_rate",
            "capped_win_rate",
            percent_of(league_count, league_count + other_count).alias(
                "full_percentage"
            ),
            percent_of(lit(cap), cap + other_count).alias("capped_percentage"),
        )
    )


def sample_league(
    entries_df: DataFrame, league: str = CAPPED_LEAGUE, size: int = CAP, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of a league per ladder and day. `weight` is the number of entries a row represents.

    Entries are ordered by a hash of their key, so the sample is deterministic regardless of input
    partitioning or task retries.
    """
    league_df = deduplicate_entries(
        entries_df.filter(col("league") == league), "puuid", "league_points"
    )
    key_hash = xxhash64(lit(seed), *_KEYS, "entry_pos")
    sample_df = top_n_per_key(league_df, _KEYS, [key_hash, "entry_pos"], size)
    weights_df = league_df.groupBy(_KEYS).agg(
        (count("*") / least(count("*"), lit(size))).alias("weight")
    )
    weighted_df = with_default_points(sample_df).join(weights_df, _KEYS)
    return weighted_df.select(*_KEYS, "entry_pos", "puuid", "league_points", "weight")


@query
def cap_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the cap biases the master tier's averages and its share of players."""
    return measure_cap_bias(read_table(spark, data_dir, "ladder_entries"))


@query
def sample_master_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased sample of 100 master entries per ladder and day, with sampling weights."""
    return sample_league(read_table(spark, data_dir, "ladder_entries"))
