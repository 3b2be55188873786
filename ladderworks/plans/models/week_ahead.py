"""Forecast each player's ladder exit probability and points one week ahead.

Both models use the same holdout split. They are trained on entries up to the as-of date, a week before the
latest snapshot date, and evaluated against the outcomes on the latest date. They are generalized linear
models, fitted in a few passes over any number of listings without holding them in memory.

Every horizon from one day to a week yields training examples, with longer horizons weighted more, so a history
shorter than a week is still usable. A ridge penalty and two neutral pseudo-examples shrink the models
towards a baseline prediction, more strongly when there is less training data.
"""

import math
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_get,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    struct,
    tanh,
    try_element_at,
    when,
)

from ladderworks.catalog import query
from ladderworks.functions.clock import calendar_window
from ladderworks.operators.joins import join_groups
from ladderworks.operators.listings import (
    LISTING_KEY,
    MEMBER_KEY,
    build_ladder_calendar,
    compute_listing_deltas,
    listings,
)
from ladderworks.operators.regression import fit_linear, fit_logistic
from ladderworks.schemas import SNAPSHOT_KEY
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import materialize

HORIZON_DAYS = 7

# Ridge penalty, expressed as a number of pseudo-examples in which no feature has any effect.
_PRIOR_EXAMPLES = 20.0

# Maps each horizon in days to its length as a fraction of a week.
_HORIZON_FRACTIONS = {days: days / HORIZON_DAYS for days in range(1, HORIZON_DAYS + 1)}


class _HoldoutSplit(NamedTuple):
    """Dates of a holdout split: forecasts made on the as-of date `today` are evaluated on `outcome_day`."""

    today: Column
    outcome_day: Column


def predict_exit_probabilities(entries: DataFrame) -> DataFrame:
    """Return the actual `exited` flag and the predicted exit probability for players listed on the as-of date.

    A missing snapshot does not imply an exit, so only ladders collected on the outcome date are included.
    """
    split = _make_holdout_split(entries)
    history = _build_feature_history(entries, split)
    calendar = build_ladder_calendar(entries).select(*SNAPSHOT_KEY)
    examples = materialize(
        _build_exit_examples(history, calendar, split), "exit-examples"
    )
    probability = 1 / (
        1 + exp(-_fit_linear_predictor(examples, fit_logistic, neutral=(0, 1)))
    )
    collected_dates = calendar.withColumnRenamed("snapshot_date", "later_date")
    with_outcome_date = history.withColumn("later_date", split.outcome_day)
    observable = join_groups(
        with_outcome_date, collected_dates, ["ladder_id", "later_date"], "left_semi"
    )
    return _with_actual_points(observable, entries, split).select(
        *MEMBER_KEY,
        col("actual_points").isNull().alias("exited"),
        probability.alias("exit_probability"),
    )


def forecast_points(entries: DataFrame) -> DataFrame:
    """Return each player's points on the as-of date, with their actual and predicted points a week later."""
    split = _make_holdout_split(entries)
    with_points = entries.filter(col("league_points").isNotNull())
    history = _build_feature_history(with_points, split)
    predicted_change = _fit_linear_predictor(
        _build_points_change_examples(history, split), fit_linear, neutral=(-1, 1)
    )
    return _with_actual_points(history, with_points, split).select(
        *MEMBER_KEY,
        col("league_points").alias("current_points"),
        "actual_points",
        greatest(col("league_points") + predicted_change, lit(0.0)).alias(
            "predicted_points"
        ),
    )


def _make_holdout_split(entries: DataFrame) -> _HoldoutSplit:
    (latest_date,) = entries.agg(F.max("snapshot_date")).first()
    outcome_day = latest_date or date.max
    return _HoldoutSplit(
        lit(outcome_day - timedelta(days=HORIZON_DAYS)), lit(outcome_day)
    )


def _build_feature_history(entries: DataFrame, split: _HoldoutSplit) -> DataFrame:
    """Return listings up to the as-of date, with point-in-time features and the following week's points."""
    member_window = calendar_window(*MEMBER_KEY)
    running_window = member_window.rangeBetween(Window.unboundedPreceding, 0)
    recent_window = member_window.rangeBetween(-2, 0)
    games = col("games_won") + col("games_lost")
    has_played = col("days_elapsed").isNull() | (games > 0)
    date_and_points = struct("snapshot_date", "league_points")
    history = compute_listing_deltas(
        entries.filter(col("snapshot_date") <= split.today)
    ).select(
        *LISTING_KEY,
        "league_points",
        "wins",
        "losses",
        "days_elapsed",
        datediff(
            "snapshot_date",
            F.max(when(has_played, col("snapshot_date"))).over(running_window),
        ).alias("idle_days"),
        F.sum("points_gained").over(recent_window).alias("recent_gain"),
        F.sum("games_won").over(recent_window).alias("recent_wins"),
        F.sum(games).over(recent_window).alias("recent_games"),
        F.sum("days_elapsed").over(recent_window).alias("recent_days"),
        map_from_entries(
            collect_list(date_and_points).over(
                member_window.rangeBetween(1, HORIZON_DAYS)
            )
        ).alias("later"),
    )
    return materialize(history, "player-features")


def _build_exit_examples(
    history: DataFrame, calendar: DataFrame, split: _HoldoutSplit
) -> DataFrame:
    """Add a `label_<days>` for every horizon up to the as-of date: 1 if the player was unlisted, otherwise 0.

    A label is null if the ladder was not collected that day. The history can be skewed towards one ladder, so the
    calendar join key includes the date, the week ahead is encoded as a bitmask, and a shuffle hash join avoids a sort.
    """
    future_dates = collect_list("snapshot_date").over(
        calendar_window("ladder_id").rangeBetween(1, HORIZON_DAYS)
    )
    train_calendar = calendar.filter(col("snapshot_date") <= split.today).withColumn(
        "later", future_dates
    )
    collected = train_calendar.select(
        *SNAPSHOT_KEY, _horizon_bitmask(col("later")).alias("collected")
    ).filter(col("collected") > 0)
    listed = history.withColumn("listed", _horizon_bitmask(map_keys("later"))).drop(
        "puuid", "later"
    )
    labels = {}
    for days in _HORIZON_FRACTIONS:
        was_collected, was_listed = (
            bit_get(mask, lit(days)) == 1 for mask in ("collected", "listed")
        )
        labels[f"label_{days}"] = when(was_collected, ~was_listed).cast("double")
    examples = join_groups(
        listed, collected.hint("shuffle_hash"), SNAPSHOT_KEY
    ).withColumns(labels)
    return examples.drop(*SNAPSHOT_KEY, "collected", "listed")


def _horizon_bitmask(dates: Column) -> Column:
    """Return a bitmask where bit n is set if `dates` contains the nth day after `snapshot_date`, for each horizon n."""
    return sum(
        array_contains(dates, date_add("snapshot_date", days)).cast("int") * 2**days
        for days in _HORIZON_FRACTIONS
    )


def _build_points_change_examples(
    history: DataFrame, split: _HoldoutSplit
) -> DataFrame:
    """Add a `label_<days>` for every horizon up to the as-of date: points gained per week, or null if unlisted."""
    labels = {}
    for days, fraction in _HORIZON_FRACTIONS.items():
        label_date = date_add("snapshot_date", days)
        weekly_change = (
            try_element_at("later", label_date) - col("league_points")
        ) / fraction
        labels[f"label_{days}"] = when(label_date <= split.today, weekly_change)
    return (
        history.withColumns(labels)
        .dropna("all", subset=list(labels))
        .drop(*LISTING_KEY, "later")
    )


def _feature_columns() -> list[Column]:
    """Return the model inputs as expressions on the feature history, scaled to roughly [-1, 1] with nulls set to 0."""
    points = greatest("league_points", lit(0))
    idle_days = col("idle_days")
    near_zero_points = exp(-points / 40)
    low_points = exp(-points / 200)
    # Smooth win rates towards 0.5 with pseudo-counts, so that small samples have little influence.
    wins, losses = (
        when(col(column) >= 0, col(column)) for column in ("wins", "losses")
    )
    excess_win_rate = 10 * ((wins + 10) / (wins + losses + 20) - 0.5)
    recent_excess_win_rate = 10 * (
        (col("recent_wins") + 10) / (col("recent_games") + 20) - 0.5
    )
    activity = log1p(col("recent_games") / col("recent_days")) / 2
    win_rate_hinge = greatest(excess_win_rate - 1.5, lit(0.0))
    idle_flags = [(idle_days >= days).cast("double") for days in (1, 2, 4)]
    features = [
        near_zero_points,
        low_points,
        log1p(points) / 5,
        excess_win_rate,
        recent_excess_win_rate,
        activity,
        log1p(wins + losses) / 5,
        win_rate_hinge,
        win_rate_hinge * exp(-points / 800),
        win_rate_hinge * recent_excess_win_rate,
        activity * near_zero_points,
        activity * low_points,
        tanh(col("recent_gain") / 200),
        col("days_elapsed").isNull().cast("double"),
        *idle_flags,
        *(flag * low_points for flag in idle_flags),
    ]
    return [coalesce(feature, lit(0.0)) for feature in features]


def _fit_linear_predictor(
    examples: DataFrame, fit_fn: Callable[..., list[float]], neutral: tuple[int, int]
) -> Column:
    """Fit a model and return its one-week-ahead linear predictor as an expression on the feature history.

    The horizon is a feature that is 0 at one week. `neutral` holds the labels of two pseudo-examples with
    all-zero features. Coefficients are rounded so that forecasts do not depend on task completion order.
    """
    features = _feature_columns()
    observed = examples.select(
        *features, *(f"label_{days}" for days in _HORIZON_FRACTIONS)
    )
    pseudo_examples = examples.sparkSession.range(1, numPartitions=1).select(
        *[lit(0.0)] * len(features),
        *[lit(None)] * (HORIZON_DAYS - 1),
        explode(lit(list(neutral))),
    )
    log_horizons, weights = zip(
        *((math.log(fraction), fraction**2) for fraction in _HORIZON_FRACTIONS.values())
    )
    intercept, *coefs = fit_fn(
        observed.union(pseudo_examples), log_horizons, weights, _PRIOR_EXAMPLES
    )
    return sum(
        (round(coef, 6) * feature for coef, feature in zip(coefs, features)),
        lit(round(intercept, 6)),
    )


def _with_actual_points(
    history: DataFrame, entries: DataFrame, split: _HoldoutSplit
) -> DataFrame:
    """Return the as-of date's feature rows with `actual_points` on the outcome date, null if no longer listed."""
    outcome = listings(entries.filter(col("snapshot_date") == split.outcome_day))
    actual = outcome.select(*MEMBER_KEY, col("league_points").alias("actual_points"))
    return history.filter(col("snapshot_date") == split.today).join(
        actual, list(MEMBER_KEY), "left"
    )


@query
def predict_ladder_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which players will be off their ladder in a week, using the last week as a holdout."""
    return predict_exit_probabilities(read_table(spark, data_dir, "ladder_entries"))


@query
def forecast_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's points a week ahead, using the last week as a holdout."""
    return forecast_points(read_table(spark, data_dir, "ladder_entries"))
