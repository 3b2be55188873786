"""Column expressions for player names, leagues and match statistics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    try_divide,
    try_element_at,
    upper,
    when,
)

from ladderworks.rules import LEAGUES, HTTP_OK


def is_success_status(status: str = "status") -> Column:
    """Check whether a request succeeded. Timeouts have a null status and evaluate to false, not null."""
    return col(status).eqNullSafe(HTTP_OK)


def is_non_empty(column: str) -> Column:
    """Check whether a string is neither null nor empty. Whitespace-only strings count as non-empty."""
    return col(column).isNotNull() & (col(column) != "")


def tier_label(league: str = "league") -> Column:
    """Return the uppercase league name used in published outputs."""
    return upper(league)


def league_order(league: str = "league", leagues: Sequence[str] = LEAGUES) -> Column:
    """Return a league's 1-based position in `leagues`, or null if it is not listed."""
    return nullif(array_position(lit(list(leagues)), col(league)), lit(0))


def league_from_order(order: Column, leagues: Sequence[str] = LEAGUES) -> Column:
    """Return the league at a 1-based position in `leagues`. Inverse of `league_order`."""
    return try_element_at(lit(list(leagues)), order.cast("int"))


def display_name(game_name: str = "game_name", tag_line: str = "tag_line") -> Column:
    """Return `name#tag`, or null if either part is null or empty."""
    return when(
        is_non_empty(game_name) & is_non_empty(tag_line),
        concat(game_name, lit("#"), tag_line),
    )


def points_or_zero(points: str = "league_points") -> Column:
    """Return league points, defaulting null to 0."""
    return coalesce(points, lit(0))


def win_rate(wins: str = "wins", losses: str = "losses") -> Column:
    """Return wins divided by games played, or null if either count is null or no games were played."""
    win_count = col(wins).cast("double")
    return try_divide(win_count, win_count + col(losses))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(part, total) * 100
