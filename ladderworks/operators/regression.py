"""Ridge regression on wide rows that each encode several training examples, such as one listing at several horizons.

Each row contains the features followed by one label per variant, which is null if the variant has no example. Examples
from the same row differ only in one extra feature, the variant's `level`, and in its `weight`. Each pass therefore
accumulates moments batch by batch, without exploding or caching the examples, and collects only the sums to the driver.

The models match Spark's `GeneralizedLinearRegression` with `regParam` set to `prior` divided by the total weight.
Coefficients are ordered as the intercept, one per feature, and then the level coefficient.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.session import configure_python_workers

_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4
_EPSILON = 1e-16

# Maps labels, weights and linear predictors to the working response and working weights of a least squares fit.
_WorkingResponseFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def fit_linear(
    rows: DataFrame, levels: Sequence[float], weights: Sequence[float], prior: float
) -> list[float]:
    """Fit weighted least squares in a single pass and return the coefficients. The labels must not be constant."""
    moments = _compute_moments(rows, levels, weights, _identity_response)
    return _solve_ridge(moments, prior / moments[0, 0], standardize=True).tolist()


def fit_logistic(
    rows: DataFrame, levels: Sequence[float], weights: Sequence[float], prior: float
) -> list[float]:
    """Return logistic coefficients fitted by iteratively reweighted least squares. Both labels, 0 and 1, must occur."""
    moments = _compute_moments(rows, levels, weights, _initial_logistic_response)
    penalty = prior / moments[0, 0]
    model = _solve_ridge(moments, penalty, standardize=True)
    for _ in range(_MAX_ITERATIONS):
        prev_model = model
        model = _solve_ridge(
            _compute_moments(rows, levels, weights, _irls_response, model),
            penalty,
            standardize=False,
        )
        if np.abs(model - prev_model).max() < _TOLERANCE:
            break
    return model.tolist()


def _identity_response(
    labels: np.ndarray, weights: np.ndarray, predictors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return labels, weights


def _initial_logistic_response(
    labels: np.ndarray, weights: np.ndarray, predictors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = (weights * labels + 0.5) / (weights + 1)
    return np.log(probabilities / (1 - probabilities)), weights


def _irls_response(
    labels: np.ndarray, weights: np.ndarray, predictors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = np.clip(1 / (1 + np.exp(-predictors)), _EPSILON, 1 - _EPSILON)
    variances = probabilities * (1 - probabilities)
    return predictors + (labels - probabilities) / variances, weights * variances


def _compute_moments(
    rows: DataFrame,
    levels: Sequence[float],
    weights: Sequence[float],
    working: _WorkingResponseFn,
    model: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the weighted Gram matrix of the intercept term, the features, the level and the target."""
    configure_python_workers(rows.sparkSession)
    dim = len(rows.columns) - len(levels) + 3
    model = np.zeros(dim - 1) if model is None else model
    accumulate_fn = partial(
        _accumulate_moments,
        levels=np.array(levels),
        weights=np.array(weights),
        working=working,
        model=model,
    )
    partial_sums_df = rows.toDF(
        *(f"_{i}" for i in range(len(rows.columns)))
    ).mapInArrow(accumulate_fn, "cell long, total double")
    cells = sorted(partial_sums_df.groupBy("cell").agg(F.sum("total")).collect())
    return np.array([total for _, total in cells]).reshape(dim, dim)


def _accumulate_moments(
    batches: Iterator[pa.RecordBatch],
    levels: np.ndarray,
    weights: np.ndarray,
    working: _WorkingResponseFn,
    model: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((len(model) + 1, len(model) + 1))
    for batch in batches:
        values = np.vstack(
            [
                np.ones(len(batch)),
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns),
            ]
        )
        features = values[: -len(levels)].T
        labels = values[-len(levels) :].T
        predictors = (features @ model[:-1])[:, None] + levels * model[-1]
        targets, working_weights = working(
            np.nan_to_num(labels), ~np.isnan(labels) * weights, predictors
        )
        variant_terms = (levels, targets)
        moments[:-2, :-2] += (features.T * working_weights.sum(axis=1)) @ features
        moments[:-2, -2:] += features.T @ np.column_stack(
            [(working_weights * term).sum(axis=1) for term in variant_terms]
        )
        moments[-2:, -2:] += [
            [(working_weights * x * y).sum() for y in variant_terms]
            for x in variant_terms
        ]
    moments[-2:, :-2] = moments[:-2, -2:].T
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _solve_ridge(moments: np.ndarray, penalty: float, standardize: bool) -> np.ndarray:
    """Solve ridge regression with an unpenalized intercept. `standardize` penalizes on unit-variance features and target."""
    means = moments[0, 1:] / moments[0, 0]
    covariances = moments[1:, 1:] / moments[0, 0] - np.outer(means, means)
    variances = np.diag(covariances)
    scales = (
        np.where(variances > 0, variances, 1) / np.sqrt(variances[-1])
        if standardize
        else np.ones(len(means))
    )
    slopes = np.linalg.solve(
        covariances[:-1, :-1] + np.diag(penalty * scales[:-1]), covariances[:-1, -1]
    )
    return np.array([means[-1] - means[:-1] @ slopes, *slopes])
