"""Data quality checks on validated, archived snapshots: invalid values, gaps, stale data and volume anomalies.

Window functions in this module run on aggregated data, with one row per ladder and day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ladderworks.catalog import query
from ladderworks.functions.clock import calendar_window
from ladderworks.functions.players import is_non_empty
from ladderworks.operators.joins import max_value_subquery
from ladderworks.rules import LEAGUES
from ladderworks.schemas import PLAYER_COLUMNS, SNAPSHOT_KEY
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import materialize

_KEYS = list(SNAPSHOT_KEY)

# Row hashes are reduced modulo this value so that their sum cannot overflow.
_HASH_RANGE = 2**20


def profile_snapshots(snapshots: DataFrame) -> DataFrame:
    """Profile each snapshot for duplicates, missing values, zero games and negative values."""
    points = col("league_points")
    wins = col("wins")
    losses = col("losses")
    checks = {
        "null_points": points.isNull(),
        "missing_rank": ~is_non_empty("rank"),
        "null_games": wins.isNull() | losses.isNull(),
        "zero_games": (wins == 0) & (losses == 0),
        "negative_values": least(points, wins, losses) < 0,
    }
    record_counts = snapshots.groupBy(*_KEYS, *PLAYER_COLUMNS).agg(
        count("*").alias("copies")
    )
    return record_counts.groupBy(_KEYS).agg(
        F.sum("copies").alias("records"),
        count_distinct("puuid").alias("distinct_players"),
        count("*").alias("distinct_records"),
        *(
            F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
        F.min(points).alias("min_points"),
        F.max(points).alias("max_points"),
    )


def find_gaps(snapshots: DataFrame, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    """Find dates with a missing tier or snapshot, from each ladder's first date to the archive's latest."""
    all_tiers = lit([league.upper() for league in leagues])
    day = col("snapshot_date")
    ladder_window = Window.partitionBy("ladder_id").orderBy("snapshot_date")
    daily_tiers = (
        snapshots.select(*_KEYS, "tier")
        .distinct()
        .groupBy(_KEYS)
        .agg(collect_list("tier").alias("tiers"))
    )
    coverage = daily_tiers.withColumn(
        "lacking", array_except(all_tiers, "tiers")
    ).withColumns(
        {
            "last_complete_date": F.max(when(array_size("lacking") == 0, day)).over(
                ladder_window
            ),
            "next_date": lead(day).over(ladder_window),
        }
    )
    # Expand each snapshot into one row for its own date and one for each missing date that follows it.
    coverage = coverage.withColumn(
        "until", coalesce(date_sub("next_date", 1), max_value_subquery(snapshots))
    )
    date_spine = coverage.withColumn(
        "days_later", explode(sequence(lit(0), datediff("until", day)))
    )
    is_missing_day = col("days_later") > 0
    return date_spine.filter(is_missing_day | (array_size("lacking") > 0)).select(
        "ladder_id",
        date_add(day, col("days_later")).alias("snapshot_date"),
        when(is_missing_day, all_tiers)
        .otherwise(col("lacking"))
        .alias("missing_tiers"),
        is_missing_day.alias("missed_day"),
        "last_complete_date",
    )


def find_stale_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find snapshots whose records match the ladder's previous snapshot, with the date they last changed.

    A checksum rules out nearly all snapshots without shuffling their rows. Only those whose checksum matches
    the previous snapshot's are compared record by record, so the result is exact.
    """
    ladder_window = Window.partitionBy("ladder_id").orderBy("snapshot_date")
    checksum = F.sum(pmod(xxhash64(*PLAYER_COLUMNS), lit(_HASH_RANGE)))
    digest = struct("records", "checksum")
    checksums = snapshots.groupBy(_KEYS).agg(
        count("*").alias("records"), checksum.alias("checksum")
    )
    checksums = checksums.withColumns(
        {
            "previous_date": lag("snapshot_date").over(ladder_window),
            "suspect": digest.eqNullSafe(lag(digest).over(ladder_window)),
        }
    )
    checksums = materialize(checksums, "snapshot-checksums")

    date_signs = create_map("snapshot_date", lit(1), "previous_date", lit(-1))
    comparison_dates = checksums.filter("suspect").select(
        "ladder_id",
        col("snapshot_date").alias("suspect_date"),
        explode(date_signs).alias("snapshot_date", "sign"),
    )
    changed_snapshots = (
        snapshots.join(comparison_dates, _KEYS)
        .groupBy("ladder_id", "suspect_date", *PLAYER_COLUMNS)
        .agg(F.sum("sign").alias("surplus"))
        .filter(col("surplus") != 0)
        .select(
            "ladder_id",
            col("suspect_date").alias("snapshot_date"),
            lit(True).alias("differs"),
        )
        .distinct()
    )
    is_stale = col("suspect") & col("differs").isNull()
    fresh_date = F.max(when(~is_stale, col("snapshot_date"))).over(ladder_window)
    freshness = checksums.join(changed_snapshots, _KEYS, "left").withColumn(
        "fresh_date", fresh_date
    )
    return freshness.filter(is_stale).select(
        *_KEYS, "previous_date", "fresh_date", "records"
    )


def find_volume_anomalies(
    snapshots: DataFrame, tolerance: float = 0.25, days: int = 7, min_days: int = 3
) -> DataFrame:
    """Find snapshots whose row count is not within `tolerance` of the ladder's median over the previous `days`."""
    lookback = calendar_window("ladder_id").rangeBetween(-days, -1)
    records = col("records")
    baseline = col("baseline")
    row_counts = snapshots.groupBy(_KEYS).agg(count("*").alias("records"))
    with_baseline = row_counts.withColumns(
        {
            "baseline": percentile(records, 0.5).over(lookback),
            "baseline_days": count("*").over(lookback),
        }
    ).filter(col("baseline_days") >= min_days)
    alert = when(records < baseline * (1 - tolerance), "low").when(
        records > baseline * (1 + tolerance), "high"
    )
    return with_baseline.withColumn("alert", alert).filter(col("alert").isNotNull())


@query
def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every archived snapshot for nulls, duplicate players, zero games and negative values."""
    return profile_snapshots(read_table(spark, data_dir, "player_snapshots"))


@query
def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing snapshot dates and snapshots with a missing tier."""
    return find_gaps(read_table(spark, data_dir, "player_snapshots"))


@query
def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect snapshots that are unchanged from the previous snapshot."""
    return find_stale_snapshots(read_table(spark, data_dir, "player_snapshots"))


@query
def snapshot_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that are much smaller or larger than usual for their ladder."""
    return find_volume_anomalies(read_table(spark, data_dir, "player_snapshots"))
