"""Forecast the points cutoffs of the upper leagues.

A cutoff is modeled as a random walk that reverts to its recent mean. The reversion strength and the forecast
error distribution are estimated per league and lead time by backtesting on every past day of every ladder.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from ladderworks.catalog import query
from ladderworks.functions.clock import calendar_window
from ladderworks.operators.joins import join_groups, max_value_subquery
from ladderworks.operators.ranking import last_row_per_key
from ladderworks.operators.responses import filter_leagues
from ladderworks.rules import LEAGUES
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import materialize

_SERIES_KEY = ("ladder_id", "league")

# Volatility prior for each series: a few pseudo-observations with a daily change of about one game's points.
_PRIOR_DAILY_CHANGE = 20.0
_PRIOR_DAYS = 3

# Prior for each league and lead time: this many pseudo-observations of a random walk with normal errors.
_PRIOR_TRIALS = 30


def forecast_cutoffs(
    entries: DataFrame,
    horizon_days: int = 7,
    coverage: float = 0.8,
    leagues: Sequence[str] = LEAGUES[:-1],
) -> DataFrame:
    """Forecast the cutoff per ladder and league for the `horizon_days` after the table's latest snapshot date.

    `lower` and `upper` bound a prediction interval with the nominal `coverage`. The interval is wider for
    ladders with a volatile cutoff, and for those that were last collected some days ago.
    """
    history = materialize(_build_cutoff_history(entries, leagues), "cutoff-history")
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    model_params = _fit_mean_reversion(history, horizon_days, quantile_levels)

    forecast_rows = (
        last_row_per_key(history, _SERIES_KEY, ["snapshot_date"])
        .withColumn("days_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn(
            "forecast_date", date_add(max_value_subquery(entries), col("days_ahead"))
        )
        .withColumn("days_unseen", datediff("forecast_date", "snapshot_date"))
        .withColumn("lead", least("days_unseen", lit(horizon_days)))
    )
    predicted = col("cutoff") + coalesce("pull", lit(0.0)) * col("gap_to_mean")

    def interval_bound(index: int) -> Column:
        normal_quantile = NormalDist().inv_cdf(quantile_levels[index])
        error = normal_quantile + coalesce(
            col("trust") * (col("errors")[index] - normal_quantile), lit(0.0)
        )
        return predicted + error * col("daily_move") * sqrt("days_unseen")

    min_points = lit(0.0)
    return join_groups(forecast_rows, model_params, ["league", "lead"], "left").select(
        *_SERIES_KEY,
        "forecast_date",
        "days_ahead",
        col("snapshot_date").alias("last_date"),
        col("cutoff").alias("last_cutoff"),
        greatest(predicted, min_points).alias("predicted_cutoff"),
        greatest(least(interval_bound(0), predicted), min_points).alias("lower"),
        greatest(interval_bound(1), predicted, min_points).alias("upper"),
    )


def _build_cutoff_history(entries: DataFrame, leagues: Sequence[str]) -> DataFrame:
    """Return daily cutoffs with point-in-time features: the gap to the 7-day mean and volatility (`daily_move`)."""
    with_points = filter_leagues(entries, leagues).filter(
        col("league_points").isNotNull()
    )
    cutoffs = with_points.groupBy(*_SERIES_KEY, "snapshot_date").agg(
        F.min("league_points").alias("cutoff")
    )
    series_window = calendar_window(*_SERIES_KEY)
    cutoff = col("cutoff")
    days_elapsed = datediff("snapshot_date", lag("snapshot_date").over(series_window))
    changes = cutoffs.withColumn(
        "squared_move",
        F.pow(cutoff - lag(cutoff).over(series_window), 2) / days_elapsed,
    )
    running_window = series_window.rangeBetween(Window.unboundedPreceding, 0)
    sum_squares = (
        coalesce(F.sum("squared_move").over(running_window), lit(0.0))
        + _PRIOR_DAYS * _PRIOR_DAILY_CHANGE**2
    )
    return changes.select(
        *cutoffs.columns,
        (avg(cutoff).over(series_window.rangeBetween(-6, 0)) - cutoff).alias(
            "gap_to_mean"
        ),
        sqrt(
            sum_squares / (count("squared_move").over(running_window) + _PRIOR_DAYS)
        ).alias("daily_move"),
    )


def _fit_mean_reversion(
    history: DataFrame, horizon_days: int, quantile_levels: list[float]
) -> DataFrame:
    """Fit the mean reversion model per league and lead time.

    `pull` is the reversion coefficient, `errors` holds the quantiles of the standardized residuals, and
    `trust` is the weight of the observed data relative to the prior.
    """
    future_cutoffs = collect_list(
        struct(
            col("snapshot_date").alias("later_date"),
            col("cutoff").alias("later_cutoff"),
        )
    )
    with_future = history.withColumn(
        "later",
        future_cutoffs.over(
            calendar_window(*_SERIES_KEY).rangeBetween(1, horizon_days)
        ),
    )
    lead_days = datediff("later_date", "snapshot_date")
    stddev = col("daily_move") * sqrt(lead_days)
    samples = with_future.select("*", inline("later")).select(
        "league",
        lead_days.alias("lead"),
        (col("gap_to_mean") / stddev).alias("gap"),
        ((col("later_cutoff") - col("cutoff")) / stddev).alias("move"),
    )
    keys = ["league", "lead"]
    gap = col("gap")
    change = col("move")
    slope = coalesce(try_divide(F.sum(gap * change), F.sum(gap * gap)), lit(0.0))
    data_weight = count("*") / (count("*") + _PRIOR_TRIALS)
    reversion_coef = data_weight * least(greatest(slope, lit(0.0)), lit(1.0))
    fitted = join_groups(
        samples, samples.groupBy(keys).agg(reversion_coef.alias("pull")), keys
    )
    error_quantiles = percentile_approx(change - col("pull") * gap, quantile_levels)
    return fitted.groupBy(keys).agg(
        F.max("pull").alias("pull"),
        error_quantiles.alias("errors"),
        data_weight.alias("trust"),
    )


@query
def forecast_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the challenger and grandmaster cutoffs for the coming week, with an 80% prediction interval."""
    return forecast_cutoffs(read_table(spark, data_dir, "ladder_entries"))
