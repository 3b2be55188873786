"""Skew-resistant cumulative sums, minimums and maximums.

A window partitioned by key sorts all of that key's rows in a single task. This module splits each key into
blocks instead. The window runs within each block, and the contribution of the other blocks is computed from
one summary row per block, so a hot key can be spread over as many tasks as it has blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, lit


class CumulativeAggregate(NamedTuple):
    """An aggregate over the current row and all preceding rows, or all following rows if `backwards` is set."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def cumulative_sum(value: Column) -> CumulativeAggregate:
    return CumulativeAggregate(
        value, F.sum, lambda block_sum, offset: block_sum + coalesce(offset, lit(0))
    )


def cumulative_max(value: Column) -> CumulativeAggregate:
    return CumulativeAggregate(value, F.max, greatest)


def reverse_cumulative_min(value: Column) -> CumulativeAggregate:
    return CumulativeAggregate(value, F.min, least, backwards=True)


def add_cumulative_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **measures: CumulativeAggregate,
) -> DataFrame:
    """Add one cumulative column per measure, partitioned by `keys` and sorted ascending by `order`.

    `block` must be non-decreasing in that order, such as a timestamp truncated to the minute. The keys and
    `block` must not be null.
    """
    df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    block_summaries_df = df.groupBy(*block_keys).agg(
        *(m.aggregate(m.value).alias(name) for name, m in measures.items())
    )
    carry_cols = {
        f"_outside_{name}": m.aggregate(col(name)).over(
            _cumulative_window(keys, ["_block"], m.backwards, -1)
        )
        for name, m in measures.items()
    }
    cumulative_cols = {
        name: m.combine(
            m.aggregate(m.value).over(
                _cumulative_window(block_keys, order, m.backwards, 0)
            ),
            col(f"_outside_{name}"),
        )
        for name, m in measures.items()
    }
    # Force a sort-merge join: the window shuffles by block anyway, and Spark may underestimate and broadcast either side.
    carry_df = block_summaries_df.withColumns(carry_cols).drop(*measures).hint("merge")
    return (
        df.join(carry_df, block_keys)
        .withColumns(cumulative_cols)
        .drop("_block", *carry_cols)
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], descending: bool, frame_end: int
) -> WindowSpec:
    direction = desc if descending else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
