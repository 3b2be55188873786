"""Detect likely second or boosted accounts from an anomalous best week or season record.

A strong player on a second account wins far more than half of their games from the start. A boosted
account has a normal record until somebody else takes over. Both climb fast and tend to play a lot.
Flagged players are candidates for manual review, not confirmed cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from ladderworks.catalog import query
from ladderworks.functions.clock import calendar_window
from ladderworks.operators.listings import MEMBER_KEY, compute_listing_deltas
from ladderworks.operators.ranking import first_row_per_key
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import materialize

# Weight of each signal in the anomaly score. Activity has a low weight because legitimate players also play a lot.
_WEIGHTS = {"climb": 0.3, "winning": 0.2, "activity": 0.1, "record": 0.4}

# Lower bound on the estimated standard deviation. Sampling noise alone gives season records this much spread.
_MIN_SPREAD = {"record": 1.0}

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# An earlier record counts as a normal baseline if it has at least this many games and at most this win rate.
_BASELINE_GAMES = 30
_BASELINE_WIN_RATE = 0.6


def score_climbers(
    entries: DataFrame, window_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Compute an anomaly score for each player's best week on each ladder, relative to all players.

    `climb_z`, `winning_z` and `activity_z` cover that week, and `record_z` covers the season up to its end. They are
    robust z-scores, based on the median and IQR so that outliers do not distort them. `score` is their weighted mean.

    `suspicion` is set if the score reaches `threshold` and either `record_z`, or both `climb_z` and `winning_z`,
    reach two thirds of it. It is `boosted` if the record before that week was normal, or else `second_account` if
    the player was observed with very few games (`fewest_games`). Otherwise it is `second_or_boosted`: a record that
    was already anomalous when first listed may or may not have been so from the start.
    """
    best_weeks = materialize(_find_best_weeks(entries, window_days), "best-weeks")
    # The signals have low cardinality, which bounds the memory used by an exact percentile.
    (quartiles,) = best_weeks.agg(
        struct(*(percentile(s, [0.25, 0.5, 0.75]).alias(s) for s in _WEIGHTS))
    ).first()
    z_scores = {
        f"{signal}_z": _robust_z_score(signal, quartiles[signal] or [0.0, 0.0, 0.0])
        for signal in _WEIGHTS
    }
    score = sum(weight * col(f"{signal}_z") for signal, weight in _WEIGHTS.items())
    performance_z = greatest(col("record_z"), least("climb_z", "winning_z"))
    is_outlier = (col("score") >= threshold) & (performance_z >= threshold * 2 / 3)
    has_normal_baseline = (col("earlier_games") >= _BASELINE_GAMES) & (
        col("earlier_win_rate") <= _BASELINE_WIN_RATE
    )
    category = when(has_normal_baseline, "boosted").when(
        col("fewest_games") < _BASELINE_GAMES, "second_account"
    )
    suspicion = when(is_outlier, category.otherwise("second_or_boosted"))
    return (
        best_weeks.withColumns(z_scores)
        .withColumn("score", score)
        .withColumn("suspicion", suspicion)
        .drop(*_WEIGHTS)
    )


def _find_best_weeks(entries: DataFrame, window_days: int) -> DataFrame:
    """Return the rolling window with the largest points gain for each player with known game counts.

    A delta between two listings belongs to the window in which it ends. If a window's deltas span more
    than `window_days`, their points and games are prorated to that length.
    """
    deltas = compute_listing_deltas(entries.filter(col("league_points").isNotNull()))
    week_window = calendar_window(*MEMBER_KEY).rangeBetween(1 - window_days, 0)
    scale_factor = window_days / greatest(
        F.sum("days_elapsed").over(week_window), lit(window_days)
    )
    totals = {
        column: F.sum(column).over(week_window)
        for column in ("points_gained", "games_won", "games_lost")
    }
    weeks = deltas.filter(col("games_won").isNotNull()).select(
        *MEMBER_KEY,
        col("snapshot_date").alias("week_end"),
        _surplus(col("wins"), col("wins") + col("losses")).alias("record"),
        (col("wins") - totals["games_won"]).alias("earlier_wins"),
        (col("losses") - totals["games_lost"]).alias("earlier_losses"),
        *(
            F.round(total * scale_factor).cast("long").alias(column)
            for column, total in totals.items()
        ),
    )
    wins = col("games_won")
    games = col("games_won") + col("games_lost")
    earlier_games = greatest(col("earlier_wins") + col("earlier_losses"), lit(0))
    weeks = weeks.withColumn(
        "fewest_games", F.min(earlier_games).over(Window.partitionBy(*MEMBER_KEY))
    )
    return first_row_per_key(
        weeks, MEMBER_KEY, [desc("points_gained"), "week_end"]
    ).select(
        *MEMBER_KEY,
        "week_end",
        "points_gained",
        games.alias("games"),
        try_divide(wins, games).alias("win_rate"),
        earlier_games.alias("earlier_games"),
        try_divide("earlier_wins", earlier_games).alias("earlier_win_rate"),
        "fewest_games",
        col("points_gained").alias("climb"),
        _surplus(wins, games).alias("winning"),
        log1p(games).alias("activity"),
        "record",
    )


def _surplus(wins: Column, games: Column) -> Column:
    """Return the binomial z-score of `wins` against a 50% win rate, or 0 if there are no games."""
    return F.round(when(games > 0, (2 * wins - games) / sqrt(games)).otherwise(0.0), 2)


def _robust_z_score(signal: str, quartiles: list[float]) -> Column:
    q1, median, q3 = quartiles
    robust_stddev = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD.get(signal, 0.0))
    return (col(signal) - median) / (robust_stddev or 1.0)


@query
def suspicious_climbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players whose climb, win rate and activity suggest a second or boosted account."""
    return score_climbers(read_table(spark, data_dir, "ladder_entries"))
