"""Exact nearest-neighbour search by inner product, using histogram-based selection instead of sorting.

Queries are broadcast in bounded-size blocks, so scoring does not shuffle the candidates. In each pass, every task
computes its scores and retains only their histogram. The histograms are summed per query, and each query's score
range narrows to the bin containing its k-th best score. Once every range is a single score wide, a final pass
emits the candidates that meet that threshold. The search shuffles only the bin counts and those few rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    row_number,
    sqrt,
    transform,
    when,
)

from ladderworks.llm.arrays import list_offsets, run_indices, positions_within_runs
from ladderworks.llm.frames import map_batches, checkpoint_step
from ladderworks.operators.ranking import add_global_row_number
from ladderworks.sources.tables import read_output
from ladderworks.sources.workspace import new_scratch_path

QUERY_BLOCK_SIZE = 2**14
CANDIDATE_BLOCK_SIZE = 4096

# Maximum vector components per broadcast. High-dimensional queries use smaller blocks, down to a single query.
_BLOCK_COMPONENTS = 2**22
_BIN_BITS = 7
_NUM_BINS = 2**_BIN_BITS
_MAX_SCORES_PER_BATCH = 2**18
# Doubles represent every integer up to _MAX_EXACT_DOUBLE exactly. Scores saturate at +/-_OUT_OF_RANGE.
_MAX_EXACT_DOUBLE = 2**52
_OUT_OF_RANGE = 2**63 - 1

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column, scale: float) -> Column:
    """Multiply each component by `scale` and floor it. Return null for a null vector or any null or non-finite component."""
    all_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK_SIZE,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` candidates, or all if there are fewer.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Self-matches are excluded,
    and ties are broken by the smaller id. Rows with a null id, vector or component are dropped, duplicate ids
    are deduplicated to their greatest vector, and shorter vectors are zero-padded. Scores are exact regardless
    of component magnitude; ValueError is raised only if a score in the result reaches the limits of a long.
    If either input is empty, the result is empty.
    """
    queries = checkpoint_step(
        add_global_row_number(_clean_vectors(queries), ["vec_id"], "number"), "queries"
    )
    candidates = checkpoint_step(_clean_vectors(candidates), "candidates")
    num_queries, max_dimensions = queries.agg(
        count("*"), F.max(array_size("vector"))
    ).first()
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    max_norm = candidates.agg(sqrt(F.max(squared_norm))).first()[0] or 0.0

    scratch_dir = new_scratch_path(queries.sparkSession, "neighbours")
    block_size = max(1, min(query_block, _BLOCK_COMPONENTS // (max_dimensions or 1)))
    for offset in range(0, num_queries, block_size):
        query_table = (
            queries.filter(col("number").between(offset + 1, offset + block_size))
            .toArrow()
            .combine_chunks()
        )
        _search_query_block(
            _Vectors.of(query_table.to_batches()[0]),
            candidates,
            max_norm,
            k,
            candidate_block,
            scratch_dir,
        )
    result = read_output(queries.sparkSession, scratch_dir, _RESULT_SCHEMA)
    if not result.filter(col("score").isin(_OUT_OF_RANGE, -_OUT_OF_RANGE)).isEmpty():
        raise ValueError(
            "Some of the best scores do not fit 64 bits. Quantize the vectors with a smaller scale."
        )
    return result


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Vectors":
        """Convert a record batch to zero-padded vectors sorted by id."""
        batch = batch.sort_by("vec_id")
        lengths = np.diff(list_offsets(batch["vector"]))
        matrix = np.zeros((len(lengths), lengths.max()), np.int64)
        matrix[run_indices(lengths), positions_within_runs(lengths)] = (
            batch["vector"].flatten().to_numpy()
        )
        return cls(batch["vec_id"].to_numpy(), matrix, np.linalg.norm(matrix, axis=1))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_vector = when(forall("vector", lambda x: x.isNotNull()), col("vector"))
    return vectors.groupBy("vec_id").agg(F.max(valid_vector).alias("vector")).dropna()


def _search_query_block(
    queries: _Vectors,
    candidates: DataFrame,
    max_norm: float,
    k: int,
    block: int,
    folder: str,
) -> None:
    """Append one query block's results to `folder`. Each score is bounded by the product of its vectors' norms."""
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(queries)
    score_bounds = [
        min(math.ceil(norm * max_norm * (1 + 1e-9)) + 1, _OUT_OF_RANGE)
        for norm in queries.norms
    ]
    lows = -np.array(score_bounds, np.int64)
    bits = np.array([(2 * bound).bit_length() for bound in score_bounds])
    while bits.any():
        bits = np.maximum(bits - _BIN_BITS, 0)
        bin_counts = map_batches(
            candidates,
            partial(_build_score_histograms, broadcast_queries, k, block, lows, bits),
            "slot long, scores long",
        )
        slots, totals = bin_counts.groupBy("slot").sum("scores").toArrow().columns
        histograms = np.zeros((len(lows), _NUM_BINS + 1), np.int64)
        histograms.flat[slots.to_numpy()] = totals.to_numpy()
        lows = lows + (_top_k_bins(histograms, k).argmax(axis=1) << bits)

    top_candidates = map_batches(
        candidates,
        partial(_filter_top_candidates, broadcast_queries, k, block, lows),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_candidates.withColumn("rank", rank).filter(col("rank") <= k).write.parquet(
        folder, mode="append"
    )
    broadcast_queries.destroy()


def _top_k_bins(histograms: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the bins that contain any of each query's top `k` scores."""
    counts_above = histograms.sum(axis=1, keepdims=True) - histograms.cumsum(axis=1)
    return (histograms > 0) & (counts_above < k)


def _build_score_histograms(
    queries: Broadcast,
    k: int,
    block: int,
    lows: np.ndarray,
    bits: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this task's per-query histograms, each with an overflow bin. Bins below the local top `k` are omitted."""
    histograms = np.zeros((len(lows), _NUM_BINS + 1), np.int64)
    thresholds = lows
    for candidates in _iter_blocks(batches, block):
        for query_indices, _, scores in _scores_above_thresholds(
            thresholds, queries.value, candidates
        ):
            # Treat offsets from the lower bound as unsigned, since a range can span all of int64.
            bins = (scores - lows[query_indices]).view(np.uint64) >> bits[
                query_indices
            ].astype(np.uint64)
            np.add.at(
                histograms.ravel(),
                query_indices * (_NUM_BINS + 1)
                + np.minimum(bins, _NUM_BINS).astype(np.int64),
                1,
            )
        thresholds = lows + (
            _top_k_bins(histograms, k).argmax(axis=1) * (histograms.sum(axis=1) >= k)
            << bits
        )
    slots = np.flatnonzero(_top_k_bins(histograms, k))
    yield pa.record_batch({"slot": slots, "scores": histograms.flat[slots]})


def _filter_top_candidates(
    queries: Broadcast,
    k: int,
    block: int,
    lows: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield candidates above the k-th best score, plus each block's `k` smallest tied ids; no others can win a tie."""
    for candidates in _iter_blocks(batches, block):
        matches = []
        for query_indices, candidate_ids, scores in _scores_above_thresholds(
            lows, queries.value, candidates
        ):
            keep_mask = scores > lows[query_indices]
            keep_mask[~keep_mask] = (
                positions_within_runs(
                    np.unique(query_indices[~keep_mask], return_counts=True)[1]
                )
                < k
            )
            matches.append(
                np.stack([queries.value.ids[query_indices], candidate_ids, scores])[
                    :, keep_mask
                ]
            )
        yield pa.record_batch(
            list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[_Vectors]:
    return (
        _Vectors.of(batch.slice(start, block_size))
        for batch in batches
        for start in range(0, len(batch), block_size)
    )


def _scores_above_thresholds(
    thresholds: np.ndarray, queries: _Vectors, candidates: _Vectors
) -> Iterator[tuple[np.ndarray, ...]]:
    """Score queries in chunks, yielding query indices, candidate ids and scores that meet each query's threshold."""
    common_dimensions = min(queries.matrix.shape[1], candidates.matrix.shape[1])
    right = candidates.matrix[:, :common_dimensions].T
    right_doubles = right.astype(float)
    chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(candidates.ids))
    for start in range(0, len(thresholds), chunk_size):
        left = queries.matrix[start : start + chunk_size, :common_dimensions]
        norms = queries.norms[start : start + chunk_size]
        if norms.max() * candidates.norms.max() < _MAX_EXACT_DOUBLE:
            scores = left.astype(float) @ right_doubles
        else:
            scores = left @ right
            for row, column in np.argwhere(
                np.outer(norms, candidates.norms) > _OUT_OF_RANGE / 2
            ):
                exact_score = (
                    np.dot(left[row].astype(object), right[:, column].astype(object))
                    or 0
                )
                scores[row, column] = max(
                    -_OUT_OF_RANGE, min(exact_score, _OUT_OF_RANGE)
                )
        rows, columns = np.divmod(
            np.flatnonzero(scores >= thresholds[start : start + chunk_size, None]),
            len(candidates.ids),
        )
        is_not_self = queries.ids[start + rows] != candidates.ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        yield start + rows, candidates.ids[columns], scores[rows, columns].astype(
            np.int64
        )
