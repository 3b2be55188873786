"""Daily player listings, the basis for all player histories.

Entries are deduplicated to at most one listing per player, ladder and day. A window partitioned by player
and ladder is therefore bounded by the number of days in the season.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from ladderworks.operators.entries import with_default_points, filter_with_player_id
from ladderworks.operators.joins import join_groups
from ladderworks.operators.ranking import first_row_per_key
from ladderworks.schemas import SNAPSHOT_KEY

MEMBER_KEY = ("ladder_id", "puuid")
LISTING_KEY = (*MEMBER_KEY, "snapshot_date")

# Deduplication order: if a player has several entries for a ladder and day, the first is kept as the listing.
LISTING_ORDER = ("league", "entry_pos")


def listings(entries: DataFrame) -> DataFrame:
    """Return one row per ladder, player and day. Entries without an ID are dropped; missing points default to 0."""
    return with_default_points(
        first_row_per_key(filter_with_player_id(entries), LISTING_KEY, LISTING_ORDER)
    )


def member_history_window() -> WindowSpec:
    """Return a window partitioned by ladder and player, ordered by ascending snapshot date."""
    return Window.partitionBy(*MEMBER_KEY).orderBy("snapshot_date")


def compute_listing_deltas(entries: DataFrame) -> DataFrame:
    """Return listings with the days, points and games since the player's previous listing, all null for the first.

    Game deltas are also null if a win or loss total is missing, is negative or has decreased.
    """
    previous = lag(struct("snapshot_date", "league_points", "wins", "losses")).over(
        member_history_window()
    )
    wins_delta = col("wins") - col("before.wins")
    losses_delta = col("losses") - col("before.losses")
    is_valid = (
        (col("before.wins") >= 0)
        & (col("before.losses") >= 0)
        & (wins_delta >= 0)
        & (losses_delta >= 0)
    )
    deltas = {
        "days_elapsed": datediff("snapshot_date", "before.snapshot_date"),
        "points_gained": col("league_points") - col("before.league_points"),
        "games_won": when(is_valid, wins_delta),
        "games_lost": when(is_valid, losses_delta),
    }
    return (
        listings(entries)
        .withColumn("before", previous)
        .withColumns(deltas)
        .drop("before")
    )


def build_ladder_calendar(entries: DataFrame) -> DataFrame:
    """Return the dates on which each ladder has players, with `day_number`, `day_before` and `day_after`."""
    ladder_dates = filter_with_player_id(entries).select(*SNAPSHOT_KEY).distinct()
    ladder_window = Window.partitionBy("ladder_id").orderBy("snapshot_date")
    return ladder_dates.withColumns(
        {
            "day_number": row_number().over(ladder_window),
            "day_before": lag("snapshot_date").over(ladder_window),
            "day_after": lead("snapshot_date").over(ladder_window),
        }
    )


def join_ladder_calendar(
    entries: DataFrame, listing_subset: DataFrame | None = None
) -> DataFrame:
    """Return listings with their ladder's adjacent snapshot dates and flags for whether the player is listed on each.

    This distinguishes a player's absence from a day with no data for the whole ladder. To join only some listings
    of `entries`, pass them as `listing_subset`, including the `previous_listing` and `next_listing` date columns.
    """
    calendar = build_ladder_calendar(entries)
    false_lit = lit(False)
    if listing_subset is None:
        joined = join_groups(listings(entries), calendar, SNAPSHOT_KEY).withColumns(
            _adjacent_listing_dates()
        )
    else:
        joined = join_groups(listing_subset, calendar, SNAPSHOT_KEY)
    return joined.withColumns(
        {
            "listed_before": coalesce(
                col("previous_listing") == col("day_before"), false_lit
            ),
            "listed_after": coalesce(
                col("next_listing") == col("day_after"), false_lit
            ),
        }
    ).drop("previous_listing", "next_listing")


def compute_player_transitions(entries: DataFrame, *columns: str) -> DataFrame:
    """Return each player's transition between successive snapshots of a ladder, `day_before` and `snapshot_date`.

    `old` and `new` are structs of the listings' `columns`, or null if the player is not listed on that date.

    Entries are shuffled once, by player and ladder. No snapshot can fall between listings on consecutive days,
    so only the first and last listing of each streak are shuffled again to join the ladder calendar.
    """
    listing = struct(*columns)
    state_cols = {"old": lag(listing).over(member_history_window()), "new": listing}
    streak_flags = {
        "listed_yesterday": datediff("snapshot_date", "previous_listing").eqNullSafe(1),
        "listed_tomorrow": datediff("next_listing", "snapshot_date").eqNullSafe(1),
    }
    paired = (
        listings(_repartition_by_member(entries))
        .withColumns(_adjacent_listing_dates() | state_cols)
        .withColumns(streak_flags)
    )
    listed_yesterday, listed_tomorrow = map(col, streak_flags)
    streak_transitions = paired.filter(listed_yesterday).select(
        *MEMBER_KEY,
        col("previous_listing").alias("day_before"),
        "snapshot_date",
        "old",
        "new",
    )

    stay_or_arrival = struct(
        when(~listed_yesterday, col("day_before")).alias("day_before"),
        "snapshot_date",
        when(col("listed_before"), col("old")).alias("old"),
        "new",
    )
    departure = struct(
        col("snapshot_date").alias("day_before"),
        when(~col("listed_after"), col("day_after")).alias("snapshot_date"),
        col("new").alias("old"),
        lit(None).alias("new"),
    )
    streak_boundaries = join_ladder_calendar(
        entries, paired.filter(~(listed_yesterday & listed_tomorrow))
    )
    boundary_transitions = streak_boundaries.select(
        *MEMBER_KEY, inline(array(stay_or_arrival, departure))
    )
    return boundary_transitions.filter(
        col("day_before").isNotNull() & col("snapshot_date").isNotNull()
    ).union(streak_transitions)


def _adjacent_listing_dates() -> dict[str, Column]:
    history_window = member_history_window()
    return {
        "previous_listing": lag("snapshot_date").over(history_window),
        "next_listing": lead("snapshot_date").over(history_window),
    }


def _repartition_by_member(entries: DataFrame) -> DataFrame:
    """Repartition entries that have a player ID so that `listings` and `member_history_window` need no further shuffle.

    Repartitioning alone would send all duplicates of a hot key to one task. Partition sizes are therefore counted
    first, and any partition over twice the average is reduced to its listings beforehand, dropping duplicates map-side.
    """
    df = filter_with_player_id(entries)
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash(*MEMBER_KEY), lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    avg_size = sum(partition_sizes.values()) / num_partitions
    if skewed_partitions := [
        index for index, size in partition_sizes.items() if size > 2 * avg_size
    ]:
        is_skewed = partition_id.isin(skewed_partitions)
        df = df.filter(~is_skewed).unionByName(listings(df.filter(is_skewed)))
    return df.repartition(*MEMBER_KEY)
