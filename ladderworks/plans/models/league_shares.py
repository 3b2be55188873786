"""Model player movement on each ladder as a Markov chain over its leagues and an off-ladder state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lit,
    try_divide,
    when,
)

from ladderworks.catalog import query
from ladderworks.operators.listings import join_ladder_calendar, member_history_window
from ladderworks.operators.responses import filter_leagues
from ladderworks.rules import LEAGUES
from ladderworks.sources.tables import read_table

_OFF_LADDER = "off"


def project_shares(
    entries: DataFrame, steps: int = 30, leagues: Sequence[str] = LEAGUES
) -> DataFrame:
    """Return the share of players per ladder and state, at the ladder's latest snapshot and `steps` snapshots later.

    A transition's probability is its observed share of all transitions from the same state. A state with
    no observed transitions is treated as absorbing.
    """
    states = [*leagues, _OFF_LADDER]
    transition_counts = _count_transitions(filter_leagues(entries, leagues), leagues)

    def transition_prob(old: str, new: str) -> Column:
        total_outgoing = sum(col(f"{old}_to_{state}") for state in states)
        return coalesce(
            try_divide(f"{old}_to_{new}", total_outgoing), lit(float(old == new))
        )

    def apply_transitions(shares: Column, _: Column) -> Column:
        return array(
            *(
                sum(
                    shares[i] * transition_prob(old, new)
                    for i, old in enumerate(states)
                )
                for new in states
            )
        )

    current = array(*(col(f"now_{state}") / col("players") for state in states))
    projected = aggregate(array_repeat(lit(0), steps), current, apply_transitions)
    by_state = arrays_zip(
        lit(states).alias("state"),
        current.alias("current_share"),
        projected.alias("projected_share"),
    )
    return transition_counts.select("ladder_id", inline(by_state))


def _count_transitions(entries: DataFrame, leagues: Sequence[str]) -> DataFrame:
    """Return one row per ladder with counts for each transition, and for each state at its latest snapshot.

    Off-ladder days have no rows, so their counts are derived by subtracting the observed counts from the total.
    """
    member_window = member_history_window()
    league = col("league")
    previous_state = when(col("listed_before"), lag(league).over(member_window)).when(
        col("day_number") > 1, _OFF_LADDER
    )
    with_previous_state = join_ladder_calendar(entries).withColumns(
        {
            "came_from": previous_state,
            "is_first": lag(league).over(member_window).isNull(),
        }
    )
    is_latest = col("day_after").isNull()
    transitions = {
        f"{old}_to_{new}": (col("came_from") == old) & (league == new)
        for old in [*leagues, _OFF_LADDER]
        for new in leagues
    }
    transitions |= {
        f"{old}_to_{_OFF_LADDER}": (league == old) & ~is_latest & ~col("listed_after")
        for old in leagues
    }
    current_states = {
        f"now_{state}": (league == state) & is_latest for state in leagues
    }
    counts = with_previous_state.groupBy("ladder_id").agg(
        count_if("is_first").alias("players"),
        F.max("day_number").alias("days"),
        *(
            count_if(condition).alias(name)
            for name, condition in (transitions | current_states).items()
        ),
    )
    return counts.withColumns(
        {
            f"{_OFF_LADDER}_to_{_OFF_LADDER}": col("players") * (col("days") - 1)
            - sum(map(col, transitions)),
            f"now_{_OFF_LADDER}": col("players") - sum(map(col, current_states)),
        }
    )


@query
def projected_league_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each ladder's tier distribution 30 snapshots ahead from the observed transitions."""
    return project_shares(read_table(spark, data_dir, "ladder_entries"))
