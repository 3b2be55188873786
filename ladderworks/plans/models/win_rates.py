"""Estimate true win rates by empirical Bayes, shrinking small-sample rates towards the league mean."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ladderworks.catalog import query
from ladderworks.operators.joins import join_groups, filter_latest_snapshot_date
from ladderworks.operators.listings import MEMBER_KEY, listings
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import materialize


def shrink_win_rates(entries: DataFrame, max_prior_games: float = 100_000) -> DataFrame:
    """Return the league prior and posterior mean win rate for each player on the latest snapshot date.

    The prior is a beta distribution fitted to the league's win-loss records by maximum likelihood.
    `prior_mean` is its mean and `prior_games` is its effective sample size.
    """
    valid_entries = filter_latest_snapshot_date(entries).where(
        (col("wins") >= 0) & (col("losses") >= 0)
    )
    games = col("wins") + col("losses")
    records = materialize(
        listings(valid_entries).select(
            *MEMBER_KEY, "league", "wins", games.alias("games")
        ),
        "records",
    )
    prior_wins = col("prior_mean") * col("prior_games")
    posterior_mean = (col("wins") + prior_wins) / (col("games") + col("prior_games"))
    return join_groups(
        records, fit_priors(records, max_prior_games), ["league"]
    ).withColumn("shrunk_win_rate", posterior_mean)


def fit_priors(records: DataFrame, max_prior_games: float) -> DataFrame:
    """Fit each league's `prior_mean` and `prior_games` from rows of `wins` and `games`.

    The histograms of wins, losses and games are sufficient statistics for the beta-binomial likelihood.
    Spark aggregates them, and each league's few thousand bins are then fitted in a single task.
    """

    def fit_league_prior(bins: pd.DataFrame) -> pd.DataFrame:
        histograms = {
            name: (rows["value"].to_numpy(), rows["count"].to_numpy())
            for name, rows in bins.groupby("of")
        }

        def sum_log_rising(name: str, start: float) -> float:
            values, counts = histograms[name]
            return counts @ (
                np.fromiter(map(math.lgamma, start + values), float)
                - math.lgamma(start)
            )

        def log_likelihood(mean: float, size: float) -> float:
            return (
                sum_log_rising("wins", mean * size)
                + sum_log_rising("losses", (1 - mean) * size)
                - sum_log_rising("games", size)
            )

        def ternary_search_argmax(objective, low: float, high: float) -> float:
            while high - low > 1e-6:
                third = (high - low) / 3
                if objective(low + third) < objective(high - third):
                    low += third
                else:
                    high -= third
            return (low + high) / 2

        def fit_mean(log_size: float) -> float:
            return ternary_search_argmax(
                lambda mean: log_likelihood(mean, math.exp(log_size)), 0.0, 1.0
            )

        def profile_log_likelihood(log_size: float) -> float:
            return log_likelihood(fit_mean(log_size), math.exp(log_size))

        # The likelihood is unimodal in the mean for a fixed size, but can be multimodal in size, so grid search first.
        grid = np.linspace(0, math.log(max_prior_games), 13)
        best = max(
            range(len(grid)), key=lambda index: profile_log_likelihood(grid[index])
        )
        log_size = ternary_search_argmax(
            profile_log_likelihood,
            grid[max(best - 1, 0)],
            grid[min(best + 1, len(grid) - 1)],
        )
        mean = fit_mean(log_size) if histograms["games"][0].any() else 0.5
        return pd.DataFrame(
            {
                "league": bins["league"].iloc[:1],
                "prior_mean": mean,
                "prior_games": math.exp(log_size),
            }
        )

    totals = records.withColumn("losses", col("games") - col("wins"))
    bins = (
        totals.unpivot("league", ["wins", "losses", "games"], "of", "value")
        .groupBy("league", "of", "value")
        .count()
    )
    return bins.groupBy("league").applyInPandas(
        fit_league_prior, "league string, prior_mean double, prior_games double"
    )


@query
def shrunk_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's true win rate from their record and their league's fitted prior."""
    return shrink_win_rates(read_table(spark, data_dir, "ladder_entries"))
