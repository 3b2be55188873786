"""Track players entering, leaving and moving between leagues. A missing ladder snapshot produces no transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    when,
)

from ladderworks.catalog import query
from ladderworks.operators.entries import filter_with_player_id
from ladderworks.operators.listings import (
    MEMBER_KEY,
    join_ladder_calendar,
    member_history_window,
    compute_player_transitions,
)
from ladderworks.schemas import SNAPSHOT_KEY
from ladderworks.sources.tables import read_table

# Maps each column tracked by the change feed to its output name.
_TRACKED_COLUMNS = {
    "league": "league",
    "league_points": "points",
    "wins": "wins",
    "losses": "losses",
}


def build_change_feed(entries: DataFrame) -> DataFrame:
    """Return the players who `entered`, `left` or were `updated` since their ladder's previous snapshot."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "entered").when(new.isNull(), "left").otherwise("updated")
    )
    value_cols = [
        col(f"{side}.{column}").alias(f"{side}_{name}")
        for column, name in _TRACKED_COLUMNS.items()
        for side in ("old", "new")
    ]
    changed = compute_player_transitions(entries, *_TRACKED_COLUMNS).filter(
        ~old.eqNullSafe(new)
    )
    return changed.select(
        *SNAPSHOT_KEY, "puuid", change_type.alias("change_type"), *value_cols
    )


def count_daily_transitions(entries: DataFrame) -> DataFrame:
    """Count players per day by source and destination league. A null league means off the ladder.

    Only ladders that were collected on both consecutive calendar days are included.
    """
    daily_transitions = compute_player_transitions(entries, "league").filter(
        datediff("snapshot_date", "day_before") == 1
    )
    counts = daily_transitions.groupBy(
        "snapshot_date",
        col("old.league").alias("from_league"),
        col("new.league").alias("to_league"),
    ).agg(count("*").alias("players"))
    from_league_window = Window.partitionBy("snapshot_date", "from_league")
    return counts.withColumn(
        "share", col("players") / F.sum("players").over(from_league_window)
    )


def find_league_spells(entries: DataFrame) -> DataFrame:
    """Return one row per spell, a run of consecutive snapshots that a player spent in one league.

    `ended_by` is `moved` or `left`, or `open` if the spell is ongoing.
    """
    member_window = member_history_window()
    starts_spell = ~col("listed_before") | (
        col("league") != lag("league").over(member_window)
    )
    last_snapshot = F.max(struct("snapshot_date", "day_after", "listed_after"))
    spells = (
        join_ladder_calendar(entries)
        .withColumn("starts_spell", starts_spell)
        .withColumn(
            "start_date",
            F.max(when(col("starts_spell"), col("snapshot_date"))).over(member_window),
        )
        .groupBy(*MEMBER_KEY, "start_date", "league")
        .agg(
            last_snapshot.alias("last"),
            count("*").alias("snapshots"),
            F.max("league_points").alias("peak_points"),
        )
    )
    ended_by = when(col("last.day_after").isNull(), "open").when(
        col("last.listed_after"), "moved"
    )
    return spells.select(
        *MEMBER_KEY,
        "start_date",
        col("last.snapshot_date").alias("end_date"),
        "league",
        "snapshots",
        "peak_points",
        ended_by.otherwise("left").alias("ended_by"),
    )


def compute_cohort_retention(entries: DataFrame) -> DataFrame:
    """Compute retention by cohort date (a player's first appearance on a ladder) and days since that date.

    Players in their ladder's first snapshot are excluded, as their arrival date is unknown. A cohort
    is observed only on days on which its ladder was collected.
    """
    valid_entries = filter_with_player_id(entries)
    members = valid_entries.groupBy(*MEMBER_KEY).agg(
        collect_set("snapshot_date").alias("days")
    )
    cohorts = (
        members.withColumn("cohort_date", array_min("days"))
        .select("ladder_id", "cohort_date", explode("days").alias("day"))
        .groupBy("ladder_id", "cohort_date", "day")
        .count()
        .groupBy("ladder_id", "cohort_date")
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("present"))
    )
    calendars = valid_entries.groupBy("ladder_id").agg(
        collect_set("snapshot_date").alias("days")
    )
    cohort_date = col("cohort_date")
    counts_by_date = col("present")
    observations = (
        cohorts.join(calendars, "ladder_id")
        .filter(cohort_date > array_min("days"))
        .withColumn("day", explode("days"))
        .filter(col("day") >= cohort_date)
    )
    totals = observations.groupBy(
        cohort_date, datediff("day", cohort_date).alias("days_since")
    ).agg(
        F.sum(counts_by_date[cohort_date]).alias("observed"),
        F.sum(coalesce(counts_by_date[col("day")], lit(0))).alias("retained"),
    )
    return totals.withColumn("retention", col("retained") / col("observed"))


@query
def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full daily snapshots into a change feed of players who entered, left or were updated."""
    return build_change_feed(read_table(spark, data_dir, "ladder_entries"))


@query
def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily promotions, demotions, stays, arrivals and departures."""
    return count_daily_transitions(read_table(spark, data_dir, "ladder_entries"))


@query
def tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each player's history into continuous periods in one league."""
    return find_league_spells(read_table(spark, data_dir, "ladder_entries"))


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention over time for each daily cohort of new players."""
    return compute_cohort_retention(read_table(spark, data_dir, "ladder_entries"))
