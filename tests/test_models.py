"""Tests for the models against NumPy reference solutions and held-out dates."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_sub, lit, when

from ladderworks.plans.models.anomalies import score_climbers
from ladderworks.plans.models.cutoffs import forecast_cutoffs
from ladderworks.plans.models.difficulty import adjusted_points
from ladderworks.plans.models.league_shares import project_shares
from ladderworks.plans.models.segments import segment_players
from ladderworks.plans.models.week_ahead import (
    predict_exit_probabilities,
    forecast_points,
)
from ladderworks.plans.models.win_rates import shrink_win_rates
from ladderworks.rules import LEAGUES
from ladderworks.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.tables import day, make_entry, make_df

LATEST_DATE_SQL = "(SELECT max(snapshot_date) FROM ladder_entries)"
DEDUPLICATE_ENTRIES_SQL = "QUALIFY row_number() OVER (PARTITION BY ladder_id, puuid, snapshot_date ORDER BY league, entry_pos) = 1"


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ladder_entries")


@pytest.fixture(scope="module")
def season(spark, medium_dir):
    return read_table(spark, medium_dir, "ladder_entries")


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def perturb_last_week(entries):
    """Alter points, wins and player IDs in the last week, leaving earlier entries unchanged."""
    is_recent = (
        col("snapshot_date")
        > entries.select(date_sub(F.max("snapshot_date"), 7)).first()[0]
    )
    overrides = {
        "league_points": col("entry_pos") * 3,
        "wins": lit(1),
        "puuid": concat("puuid", "entry_pos"),
    }
    return entries.withColumns(
        {
            name: when(is_recent, expr).otherwise(col(name))
            for name, expr in overrides.items()
        }
    )


def test_exit_predictions_beat_baseline_without_leakage(season):
    result = (
        table(predict_exit_probabilities(season))
        .set_index(["ladder_id", "puuid"])
        .sort_index()
    )
    exited = result["exited"]
    probability = result["exit_probability"]
    positives = exited.sum()
    negatives = (~exited).sum()
    roc_auc = (probability.rank()[exited].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert roc_auc >= 0.8
    assert ((probability - exited) ** 2).mean() < 0.9 * exited.var(ddof=0)
    perturbed = (
        table(predict_exit_probabilities(perturb_last_week(season)))
        .set_index(["ladder_id", "puuid"])
        .sort_index()
    )
    assert perturbed["exited"].all() and perturbed["exit_probability"].equals(
        probability
    )


def test_points_forecast_beats_baseline_without_leakage(season):
    result = (
        table(forecast_points(season)).set_index(["ladder_id", "puuid"]).sort_index()
    )
    labeled = result.dropna()
    mse, baseline_mse = (
        ((labeled[c] - labeled["actual_points"]) ** 2).mean()
        for c in ("predicted_points", "current_points")
    )
    assert len(labeled) > 1_000 and math.sqrt(mse / baseline_mse) <= 0.95
    perturbed = (
        table(forecast_points(perturb_last_week(season)))
        .set_index(["ladder_id", "puuid"])
        .sort_index()
    )
    assert perturbed["predicted_points"].equals(result["predicted_points"])


def test_week_ahead_models_train_on_history_shorter_than_horizon(season):
    last_two_weeks = season.where(
        col("snapshot_date")
        > season.select(date_sub(F.max("snapshot_date"), 14)).first()[0]
    )
    result = table(predict_exit_probabilities(last_two_weeks))
    exited = result["exited"]
    probability = result["exit_probability"]
    positives = exited.sum()
    negatives = (~exited).sum()
    assert (probability.rank()[exited].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.7
    assert ((probability - exited) ** 2).mean() < exited.var(ddof=0)
    labeled = table(forecast_points(last_two_weeks)).dropna()
    mse, baseline_mse = (
        ((labeled[c] - labeled["actual_points"]) ** 2).mean()
        for c in ("predicted_points", "current_points")
    )
    assert len(labeled) > 1_000 and math.sqrt(mse / baseline_mse) <= 0.98


def test_week_ahead_models_score_exactly_the_players_listed_a_week_ago(
    awkward, awkward_dir
):
    exits = predict_exit_probabilities(awkward).collect()
    sql = f"""
        WITH listed AS (SELECT DISTINCT ladder_id, puuid, snapshot_date FROM ladder_entries WHERE puuid <> ''),
             today AS (SELECT ladder_id, puuid, 1 AS found FROM listed WHERE snapshot_date = {LATEST_DATE_SQL})
        SELECT ladder_id, puuid, found IS NULL FROM listed LEFT JOIN today USING (ladder_id, puuid)
        WHERE snapshot_date = {LATEST_DATE_SQL} - 7 AND ladder_id IN (SELECT ladder_id FROM today)"""
    assert_same_rows([row[:3] for row in exits], run_sql(sql, awkward_dir)[1])
    assert all(0 <= row.exit_probability <= 1 for row in exits)

    forecasts = forecast_points(awkward).collect()
    sql = f"""
        WITH listed AS (SELECT * FROM ladder_entries WHERE puuid <> '' AND league_points IS NOT NULL {DEDUPLICATE_ENTRIES_SQL})
        SELECT a.ladder_id, a.puuid, a.league_points, b.league_points FROM listed a LEFT JOIN listed b
          ON b.ladder_id = a.ladder_id AND b.puuid = a.puuid AND b.snapshot_date = a.snapshot_date + 7
        WHERE a.snapshot_date = {LATEST_DATE_SQL} - 7"""
    assert_same_rows([row[:4] for row in forecasts], run_sql(sql, awkward_dir)[1])
    assert all(row.predicted_points >= 0 for row in forecasts)


def test_week_ahead_models_fall_back_to_baseline_without_history(spark):
    entries = make_df(spark, "ladder_entries", [make_entry("a", 0), make_entry("b", 7)])
    assert predict_exit_probabilities(entries).collect() == [(1, "a", True, 0.5)]
    assert forecast_points(entries).collect() == [(1, "a", 100, None, 100.0)]


def test_cutoff_intervals_cover_most_of_holdout_week(season):
    (train_end,) = season.select(date_sub(F.max("snapshot_date"), 7)).first()
    forecasts = forecast_cutoffs(season.where(col("snapshot_date") <= train_end))
    actual = season.groupBy(
        "ladder_id", "league", col("snapshot_date").alias("forecast_date")
    ).min("league_points")
    result = table(
        forecasts.join(actual.toDF(*actual.columns[:3], "cutoff"), actual.columns[:3])
    ).dropna()
    assert set(result["days_ahead"]) == set(range(1, 8)) and set(
        result["league"]
    ) == set(LEAGUES[:2])
    assert (
        0.7 <= result["cutoff"].between(result["lower"], result["upper"]).mean() <= 0.9
    )
    mse, baseline_mse = (
        ((result[c] - result["cutoff"]) ** 2).mean()
        for c in ("predicted_cutoff", "last_cutoff")
    )
    assert mse < baseline_mse


def test_cutoff_interval_bounds_are_ordered_on_edge_case_data(awkward):
    result = table(forecast_cutoffs(awkward))
    assert (
        result.notna().all(axis=None)
        and (result.groupby(["ladder_id", "league"]).size() == 7).all()
    )
    assert result.eval("0 <= lower <= predicted_cutoff <= upper").all()
    assert set(result["forecast_date"]) == {
        day(16) + timedelta(days=days_ahead) for days_ahead in range(1, 8)
    }


def test_cutoff_forecast_adapts_to_short_history(spark):
    rows = [
        make_entry(
            "a", day_offset, "challenger", league_points=500 + 100 * (day_offset % 2)
        )
        for day_offset in range(8)
    ]
    forecast = (
        forecast_cutoffs(make_df(spark, "ladder_entries", rows))
        .where("days_ahead = 1")
        .first()
    )
    assert forecast.last_cutoff == 600 and 580 < forecast.predicted_cutoff < 600


def test_climb_metrics_are_independent_of_snapshot_frequency(spark):
    def make_climb(puuid, position, days, daily_gain=10):
        return [
            make_entry(
                puuid,
                n,
                entry_pos=position,
                league_points=daily_gain * n,
                wins=2 * n,
                losses=n,
            )
            for n in days
        ]

    rows = (
        make_climb("daily", 0, range(14))
        + make_climb("rarely", 1, (0, 7, 13))
        + make_climb("gap", 2, (0, 8), daily_gain=300)
    )
    weekly_metrics = score_climbers(make_df(spark, "ladder_entries", rows)).select(
        "puuid", "points_gained", "games"
    )
    assert_same_rows(
        weekly_metrics.collect(),
        [("daily", 70, 21), ("rarely", 70, 21), ("gap", 2100, 21)],
    )


def test_detects_and_classifies_injected_anomalies(spark):
    rng, rows = random.Random(5), []
    players = {
        f"honest{n}": (100, 100, 0.5, rng.choice([1, 3, 6, 12])) for n in range(150)
    }
    players |= {
        "second": (18, 4, 0.85, 10),
        "boosted": (100, 100, 0.85, 10),
        "busy": (100, 100, 0.5, 30),
    }
    players |= {"strong_when_first_seen": (160, 40, 0.85, 10)}
    for position, (puuid, (wins, losses, win_probability, games)) in enumerate(
        players.items()
    ):
        points = 500
        for day_offset in range(10):
            rows.append(
                make_entry(
                    puuid,
                    day_offset,
                    entry_pos=position,
                    league_points=points,
                    wins=wins,
                    losses=losses,
                )
            )
            daily_wins = (
                games // 2
                if puuid == "busy"
                else sum(rng.random() < win_probability for _ in range(games))
            )
            wins = wins + daily_wins
            losses = losses + games - daily_wins
            points = points + 20 * (2 * daily_wins - games)
    rows += [
        make_entry("blank", day_offset, entry_pos=999, league_points=p)
        for day_offset, p in enumerate([2000, None, 2000])
    ]
    rows += [
        make_entry(None, 3, entry_pos=998),
        make_entry("newcomer", 9, entry_pos=997),
        rows[0],
    ]
    scored = score_climbers(make_df(spark, "ladder_entries", rows)).collect()
    assert len(scored) == len(players) + 1
    assert {row.puuid: row.suspicion for row in scored if row.suspicion} == {
        "second": "second_account",
        "boosted": "boosted",
        "strong_when_first_seen": "second_or_boosted",
    }


def test_anomaly_flags_agree_with_moderator_verdicts(spark, medium_dir):
    completed_reviews = pd.read_parquet(f"{medium_dir}/account_reviews.parquet").dropna(
        subset="verdict"
    )
    latest_reviews = (
        completed_reviews.sort_values(["reviewed_at", "review_id"])
        .groupby(["ladder_id", "puuid"])
        .tail(1)
    )
    labeled = latest_reviews.merge(
        score_climbers(read_table(spark, medium_dir, "ladder_entries")).toPandas()
    )
    is_positive = labeled["verdict"] != "cleared"
    is_flagged = labeled["suspicion"].notna()
    positive_scores, negative_scores = (
        labeled["score"][mask].to_numpy() for mask in (is_positive, ~is_positive)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9
    assert (
        is_flagged[is_positive].mean() >= 0.65
        and is_positive[is_flagged].mean() >= 0.85
    )


def test_ladder_effects_match_closed_form_ridge_regression(awkward, awkward_dir):
    sql = """SELECT ladder_id, puuid, avg(league_points) FROM (SELECT DISTINCT * FROM ladder_entries)
             WHERE puuid <> '' AND league_points IS NOT NULL GROUP BY ALL"""
    pairs = pd.DataFrame(
        run_sql(sql, awkward_dir)[1], columns=["ladder_id", "puuid", "y"]
    )
    design = np.hstack(
        [
            pd.get_dummies(pairs[column]).to_numpy(float)
            for column in ("ladder_id", "puuid")
        ]
    )
    mean = pairs["y"].mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ (pairs["y"] - mean)
    )
    ladder_stats = pairs.groupby("ladder_id")["y"].agg(["size", "mean"]).reset_index()
    expected = np.column_stack([ladder_stats, mean + effects[: len(ladder_stats)]])
    assert np.array(sorted(adjusted_points(awkward).collect())) == pytest.approx(
        expected, abs=1e-6
    )


def test_projected_shares_match_markov_chain(awkward):
    states, expected = [*LEAGUES, "off"], []
    valid_entries = table(
        awkward.where(col("league").isin(*LEAGUES) & (col("puuid") != ""))
    )
    for ladder_id, rows in valid_entries.groupby("ladder_id"):
        state_history = (
            rows.groupby(["puuid", "snapshot_date"])["league"]
            .min()
            .unstack()
            .fillna("off")
            .map(states.index)
        )
        transition_counts = np.zeros((4, 4))
        np.add.at(
            transition_counts,
            (state_history.to_numpy()[:, :-1], state_history.to_numpy()[:, 1:]),
            1,
        )
        transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
        current = np.bincount(state_history.iloc[:, -1], minlength=4) / len(
            state_history
        )
        projected = current @ np.linalg.matrix_power(
            transition_counts / transition_counts.sum(axis=1, keepdims=True), 30
        )
        expected += [
            (int(ladder_id), *row)
            for row in zip(states, current.tolist(), projected.tolist())
        ]
    assert_same_rows(project_shares(awkward).collect(), expected)


def beta_binomial_log_likelihood(
    pdf: pd.DataFrame, prior_mean: float, prior_games: float
) -> float:
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a = prior_mean * prior_games
    b = (1 - prior_mean) * prior_games
    return np.mean(
        [log_beta(a + w, b + n - w) for w, n in zip(pdf["wins"], pdf["games"])]
    ) - log_beta(a, b)


def test_fitted_prior_is_at_least_as_good_as_grid_search(spark, awkward):
    rng = np.random.default_rng(2)
    records = {
        "spread": [
            (int(rng.binomial(n, rng.beta(33, 27))), n)
            for n in rng.integers(0, 400, 150).tolist()
        ],
        "all alike": [(50, 100)] * 5,
        "all or nothing": [(0, 30), (30, 30), (30, 30)],
        "never won": [(0, 12)],
        "never played": [(0, 0)],
    }
    rows = [
        make_entry(f"{league}{n}", 16, league, n, wins=wins, losses=games - wins)
        for league, pairs in records.items()
        for n, (wins, games) in enumerate(pairs)
    ]
    result = table(
        shrink_win_rates(awkward.union(make_df(spark, "ladder_entries", rows)))
    )
    assert not result.duplicated(["ladder_id", "puuid"]).any() and set(records) < set(
        result["league"]
    )
    for _, league in result.groupby("league"):
        ((prior_mean, prior_games),) = set(
            zip(league["prior_mean"], league["prior_games"])
        )
        grid = [
            (m, s)
            for m in np.linspace(0.001, 0.999, 60)
            for s in np.geomspace(1, 100_000, 12)
        ]
        best_score = max(beta_binomial_log_likelihood(league, *prior) for prior in grid)
        assert (
            1 <= prior_games <= 100_000
            and beta_binomial_log_likelihood(league, prior_mean, prior_games)
            >= best_score - 1e-4
        )
        posterior_mean = (league["wins"] + prior_mean * prior_games) / (
            league["games"] + prior_games
        )
        assert league["shrunk_win_rate"].to_numpy() == pytest.approx(
            posterior_mean.to_numpy()
        )


def test_small_input_gets_one_segment_per_distinct_feature_vector(spark):
    points = {"a": 5, "b": None, "c": 5, "d": 90}
    rows = [
        make_entry(puuid, entry_pos=n, league_points=value)
        for n, (puuid, value) in enumerate(points.items())
    ]
    rows.append(make_entry("idle", entry_pos=9, wins=0, losses=0))
    segments = segment_players(make_df(spark, "ladder_entries", rows)).select(
        "puuid", "segment"
    )
    assert_same_rows(segments.collect(), [("b", 0), ("a", 1), ("c", 1), ("d", 2)])
