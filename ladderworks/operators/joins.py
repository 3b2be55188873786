"""Joins that stay balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ladderworks.functions.clock import day_start_utc, local_date
from ladderworks.rules import SCHEDULE_ZONE
from ladderworks.session import SETTINGS, apply_default_settings


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a DataFrame that was aggregated or ranked by `keys`, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come directly from a
    shuffle. A regular equi-join would reuse the aggregate's partitioning and send the whole key to one task.
    Null-safe equality forces Spark to reshuffle `groups`, so skew handling still applies. If `groups` is small
    at runtime, it is broadcast instead. The required setting is applied here, so skew handling works in any
    session.
    """
    apply_default_settings(rows.sparkSession, SETTINGS)
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(groups.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def max_value_subquery(
    rows: DataFrame, column: Column | str = "snapshot_date"
) -> Column:
    """Return the maximum of `column` as a scalar subquery that filters can push down to the scan."""
    return rows.select(F.max(column)).scalar()


def filter_latest_local_day(
    rows: DataFrame, timestamp_col: str, zone: str = SCHEDULE_ZONE
) -> DataFrame:
    """Keep the rows whose UTC `timestamp_col` falls on the table's latest calendar day in `zone`."""
    latest = rows.select(F.max(timestamp_col).alias(timestamp_col))
    return rows.filter(
        col(timestamp_col)
        >= latest.select(day_start_utc(local_date(timestamp_col, zone), zone)).scalar()
    )


def filter_latest_snapshot_date(rows: DataFrame) -> DataFrame:
    """Keep the rows with the table's latest `snapshot_date`."""
    return rows.filter(col("snapshot_date") == max_value_subquery(rows))
