"""Date and time helpers for UTC TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    expr,
    lit,
    make_dt_interval,
    pmod,
    unix_date,
)

from ladderworks.rules import SCHEDULE_ZONE

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds."""
    return make_dt_interval(secs=lit(count))


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", col(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of `epoch_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def truncate_to_interval(timestamp: str, interval_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval, such as the minute or hour."""
    return from_epoch_micros(
        floor_to_multiple(epoch_micros(timestamp), interval_seconds * MICROS_PER_SECOND)
    )


def local_date(timestamp: str, zone: str = SCHEDULE_ZONE) -> Column:
    """Convert a UTC timestamp to the local date in `zone`."""
    return convert_timezone(lit("UTC"), lit(zone), timestamp).cast("date")


def day_start_utc(day: Column, zone: str = SCHEDULE_ZONE) -> Column:
    """Return the UTC timestamp at which `day` starts in `zone`. Filters against it support predicate pushdown."""
    return convert_timezone(lit(zone), lit("UTC"), day.cast("timestamp_ntz"))


def calendar_window(*partition_cols: str) -> WindowSpec:
    """Return a window ordered by snapshot date, so `rangeBetween` counts calendar days even across gaps."""
    return Window.partitionBy(*partition_cols).orderBy(unix_date("snapshot_date"))
