"""Test histogram-based top-k selection against a brute-force sort of all scores."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ladderworks.llm import top_k
from ladderworks.llm.top_k import exact_top_k, quantize
from tests.compare import assert_same_rows
from tests.llm.corpus import make_dataframe, with_conflicting_columns


def vectors(spark, rows):
    return make_dataframe(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        other_vectors = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in other_vectors
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread", [2, 2**27])
def test_matches_brute_force_with_multiple_blocks_and_ties(spark, spread):
    rng = random.Random(spread)
    rows = [
        (n - 50, [rng.randint(-spread, spread) for _ in range(6)]) for n in range(200)
    ]
    rows += [(200 + n, rows[0][1]) for n in range(100)] + [(400, [0] * 6)]
    queries = rows[::10]
    result = exact_top_k(
        vectors(spark, queries),
        vectors(spark, rows),
        7,
        query_block=8,
        candidate_block=40,
    )
    assert_same_rows(result.collect(), brute_force_top_k(queries, rows, 7))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (2, [2, 50]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(vectors(spark, rows), "low", "score", "column")
    assert_same_rows(
        exact_top_k(df, df, 20).collect(), brute_force_top_k(valid_rows, valid_rows, 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, [5])]])
def test_returns_no_rows_without_other_candidates(spark, rows):
    assert exact_top_k(vectors(spark, rows), vectors(spark, rows), 3).collect() == []


def test_supports_large_magnitudes_when_top_scores_fit_in_int64(spark):
    rows = [
        (0, [64 * 20_000_000, 0]),
        (1, [32, 5]),
        (2, [-7, 1]),
        (3, [2**32, 2**32]),
        (4, [2**32, 1 - 2**32]),
    ]
    rows += [(5, [-(2**62), 0])]
    result = exact_top_k(vectors(spark, [rows[0], rows[3]]), vectors(spark, rows), 4)
    assert_same_rows(result.collect(), brute_force_top_k([rows[0], rows[3]], rows, 4))


def test_vectors_are_never_shuffled(spark, monkeypatch):
    original_map_batches = top_k.map_batches
    plans = []

    def spy_map_batches(batch_df, *args):
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
        return original_map_batches(batch_df, *args)

    monkeypatch.setattr(top_k, "map_batches", spy_map_batches)
    df = vectors(spark, [(n, [n, 1]) for n in range(20)])
    assert exact_top_k(df, df, 2).count() == 40
    assert len(plans) > 2 and not any(
        "Exchange" in plan or "Join" in plan for plan in plans
    )


def test_raises_when_top_scores_overflow(spark):
    df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        exact_top_k(df, df, 1)


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    rows = [
        ([0.5, -0.01, 0.01],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([1.0, None],),
        (None,),
    ]
    result = make_dataframe(spark, rows, embedding=pa.list_(pa.float32())).select(
        quantize(col("embedding"), 64)
    )
    assert [row[0] for row in result.collect()] == [[32, -1, 0], None, None, None, None]
