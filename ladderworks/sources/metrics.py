"""Metrics collected during a write, avoiding a separate Spark job to compute them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, when


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return `df` with metrics attached, and an Observation whose `get` returns their values after the write.

    Write the result without further transformations: Spark only avoids double-counting retried tasks in the
    final stage of a job.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def value_count_metrics(column: str, values: Iterable[str]) -> dict[str, Column]:
    """Build metrics that count the occurrences of each of `values` in `column`."""
    return {value: count(when(col(column) == value, 1)) for value in values}
