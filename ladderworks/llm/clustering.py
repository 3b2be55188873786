"""Lloyd's k-means on integer vectors with zone map pruning. Exact arithmetic gives the same result on any cluster.

Vectors are sorted once along a Hilbert curve and stored in blocks, each with its bounding box. Each iteration scans
the blocks in place. Distance bounds prune the centroids that cannot be nearest to any point in a box, and the block
is compared with the remaining centroids in one matrix product. Only centroids and per-task partial sums cross the
network, so neither large clusters nor duplicate vectors cause task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    concat,
    count,
    explode,
    forall,
    lit,
    posexplode,
    sha2,
    stddev_pop,
    try_sum,
    when,
)

from ladderworks.llm.arrays import to_binary_array
from ladderworks.llm.frames import arrow_udf_column, map_batches, checkpoint_step
from ladderworks.llm.hilbert import hilbert_keys

BLOCK_ROWS = 256

# The Hilbert grid has 2**_GRID_BITS cells per axis and spans the mean +/- _GRID_DEVIATIONS standard deviations.
_GRID_BITS = 4
_GRID_DEVIATIONS = 3

# Integers below this limit, and sums of four of them, are exact as doubles. Larger values fall back to Python ints.
_MAX_EXACT_DOUBLE = 2**51
_MAX_LONG = 2**63 - 1

_BLOCK_SCHEMA = "ids array<long>, low array<long>, high array<long>, offsets binary"
_PARTIAL_SUM_SCHEMA = "cluster long, axis long, total decimal(38,0), members long"


class Clustering(NamedTuple):
    """Result of a k-means run.

    `members` has one row per vector: `vec_id`, `cluster` and squared `distance`. `clusters` has one row per
    cluster: `cluster`, `centroid`, `size` and `inertia`, the sum of its members' squared distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    rounds: int,
    seed: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> Clustering:
    """Run k-means on rows of `vec_id` and an integer `vector`; other columns are ignored.

    The initial centroids are the `k` vectors with the smallest SHA-256 of `seed:vec_id`, or all vectors if there
    are fewer. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster ID, and
    updates each centroid to the floor of its members' mean. Empty clusters keep their centroid. Vectors are
    reassigned after the final iteration.

    Vectors that are null, contain a null or do not have length `dimensions` are dropped. Rows with duplicate or
    null IDs are kept, and null IDs are chosen last as initial centroids. Arithmetic is exact at any magnitude, but
    a distance or inertia that overflows a long is returned as null. Empty input returns no rows.
    """
    if k < 1 or dimensions < 1:
        raise ValueError("Clustering needs at least one centroid and one dimension.")
    vectors = _filter_valid_vectors(vectors, dimensions)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seed_rows = vectors.orderBy(sample_key.asc_nulls_last(), "vector").take(k)
    centroids = np.array([row.vector for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )
    return _run_kmeans(vectors, centroids, rounds, block_rows)


def continue_clustering(
    vectors: DataFrame,
    clusters_df: DataFrame,
    rounds: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> Clustering:
    """Like `cluster_vectors`, but warm-start from the `clusters` of a previous result, preserving cluster IDs.

    With `rounds=0` this only assigns vectors, for example those from a new crawl. Invalid rows are handled the same
    way, and empty input keeps all clusters with no members. Raises ValueError unless IDs are contiguous from 0.
    """
    rows = clusters_df.select("cluster", "centroid").orderBy("cluster").collect()
    if not rows or [row.cluster for row in rows] != list(range(len(rows))):
        raise ValueError(
            "Clustering continues only from all clusters of an earlier result."
        )
    centroids = np.array([row.centroid for row in rows], np.int64)
    return _run_kmeans(
        _filter_valid_vectors(vectors, centroids.shape[1]),
        centroids,
        rounds,
        block_rows,
    )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    # The explode blocks predicate pushdown, so a computed vector is not re-evaluated for each filter condition.
    vectors = vectors.select(
        col("vec_id").cast("long"), explode(array(col("vector").cast("array<long>")))
    )
    is_valid = (array_size("vector") == dimensions) & forall(
        "vector", lambda x: x.isNotNull()
    )
    return checkpoint_step(vectors.toDF("vec_id", "vector").filter(is_valid), "vectors")


def _run_kmeans(
    vectors: DataFrame, centroids: np.ndarray, rounds: int, block_rows: int
) -> Clustering:
    zone_map = ZoneMap.build(vectors, block_rows)
    for _ in range(rounds):
        centroids, previous_centroids = zone_map.means(centroids), centroids
        if np.array_equal(centroids, previous_centroids):
            break
    members_df = checkpoint_step(zone_map.assign(centroids), "cluster-members")
    return Clustering(members_df, _summarize_clusters(members_df, centroids))


@dataclass(frozen=True)
class ZoneMap:
    """Hilbert-ordered vector `blocks`, each with `ids`, a bounding box (`low`, `high`) and `offsets` from `low`."""

    blocks: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> "ZoneMap":
        """Pack rows of `vec_id` and `vector` into blocks and checkpoint them to shared storage.

        All vectors must have the same length and no null components.
        """
        component = col("col").cast("double")
        axis_stats_df = (
            vectors.select(posexplode("vector"))
            .groupBy("pos")
            .agg(avg(component), stddev_pop(component))
        )
        _, means, deviations = (
            np.array(sorted(axis_stats_df.collect()), float).reshape(-1, 3).T
        )
        hilbert_key = arrow_udf_column(
            vectors,
            partial(_compute_hilbert_keys, means, deviations),
            "binary",
            "vector",
        )
        # Duplicate vectors share a Hilbert key, so also partition by ID to avoid skew.
        keyed_df = vectors.select("vec_id", "vector", hilbert_key.alias("position"))
        sorted_df = keyed_df.repartitionByRange(
            "position", "vec_id"
        ).sortWithinPartitions("position", "vec_id")
        return cls(
            checkpoint_step(
                map_batches(
                    sorted_df.drop("position"),
                    partial(_pack_blocks, block_rows),
                    _BLOCK_SCHEMA,
                ),
                "zone-map",
            )
        )

    def assign(self, centroids: np.ndarray) -> DataFrame:
        """Return each `vec_id` with its nearest `cluster` and the squared `distance` to that centroid."""
        return map_batches(
            self.blocks,
            partial(_assign_clusters, centroids),
            "vec_id long, cluster int, distance long",
        )

    def means(self, centroids: np.ndarray) -> np.ndarray:
        """Run one k-means iteration and return the updated centroids."""
        partial_sums_df = map_batches(
            self.blocks.drop("ids"),
            partial(_compute_partial_sums, centroids),
            _PARTIAL_SUM_SCHEMA,
        )
        new_centroids = centroids.copy()
        for cluster, axis, total, member_count in (
            partial_sums_df.groupBy("cluster", "axis").sum("total", "members").collect()
        ):
            new_centroids[cluster, axis] = int(total) // member_count
        return new_centroids


def candidate_centroids(extent: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the indices of centroids that may be nearest, including ties, to a point in the box from 0 to `extent`.

    The anchor is the centroid with the smallest maximum distance to the box. Another centroid is pruned if its
    minimum distance to the box exceeds that bound, or if even its most favorable corner is closer to the anchor.
    """
    min_distances = _squared_norms(
        np.maximum(np.maximum(-centroids, centroids - extent), 0)
    )
    max_distances = _squared_norms(np.maximum(centroids, extent - centroids))
    anchor = centroids[max_distances.argmin()]
    corners = np.where(centroids > anchor, extent, 0)
    return np.flatnonzero(
        (min_distances <= max_distances.min())
        & (_squared_norms(corners - centroids) <= _squared_norms(corners - anchor))
    )


class _VectorBlock(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    offsets: np.ndarray

    def nearest(
        self, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest cluster, its squared distance, and its offsets in a dtype that sums exactly."""
        span = np.maximum(self.high, centroids.max(axis=0)).astype(object) - np.minimum(
            self.low, centroids.min(axis=0)
        )
        if span @ span < _MAX_EXACT_DOUBLE:
            extent, shifted_centroids = (
                (values - self.low).astype(float) for values in (self.high, centroids)
            )
        else:
            extent, shifted_centroids = (
                values.astype(object) - self.low for values in (self.high, centroids)
            )
        points = self.offsets.astype(extent.dtype)
        candidates = candidate_centroids(extent, shifted_centroids)
        distances = _squared_norms(shifted_centroids[candidates]) - 2 * (
            points @ shifted_centroids[candidates].T
        )
        return (
            candidates[distances.argmin(axis=1)],
            distances.min(axis=1) + _squared_norms(points),
            points,
        )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return (matrix * matrix).sum(axis=1)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_hilbert_keys(
    means: np.ndarray, deviations: np.ndarray, vectors: pa.Array
) -> pa.Array:
    """Compute Hilbert keys with the highest-variance axes first, so that they dominate the sort order."""
    scaled = (_to_matrix(vectors) - means) / (
        2 * _GRID_DEVIATIONS * np.maximum(deviations, 1)
    ) + 0.5
    cells = np.clip(scaled * 2**_GRID_BITS, 0, 2**_GRID_BITS - 1)
    keys = hilbert_keys(cells[:, np.argsort(-deviations, kind="stable")], _GRID_BITS)
    return to_binary_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())


def _pack_blocks(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack vectors into blocks, storing offsets in the narrowest unsigned dtype that fits (usually one byte)."""
    for batch in batches:
        vectors, starts = _to_matrix(batch["vector"]), np.arange(
            0, len(batch), block_rows
        )
        lows, highs = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(
            vectors, starts
        )
        offsets = (
            (block - low).view(np.uint64)
            for block, low in zip(np.split(vectors, starts[1:]), lows)
        )
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(
                    np.append(starts, len(batch)), batch["vec_id"]
                ),
                "low": list(lows),
                "high": list(highs),
                "offsets": [
                    block.astype(np.min_scalar_type(block.max())).tobytes()
                    for block in offsets
                ],
            }
        )


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[_VectorBlock]:
    for low, high, packed in zip(
        _to_matrix(batch["low"]), _to_matrix(batch["high"]), batch["offsets"]
    ):
        dtype = np.min_scalar_type((high - low).view(np.uint64).max())
        yield _VectorBlock(
            low, high, np.frombuffer(packed.as_buffer(), dtype).reshape(-1, len(low))
        )


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clusters, distances = [], []
        for block in _unpack_blocks(batch):
            assignments, block_distances, _ = block.nearest(centroids)
            is_overflow = block_distances > _MAX_LONG
            clusters.append(assignments.astype(np.int32))
            distances.append(
                pa.array(
                    np.where(is_overflow, 0, block_distances).astype(np.int64),
                    mask=is_overflow,
                )
            )
        columns = [
            batch["ids"].flatten(),
            np.concatenate(clusters),
            pa.concat_arrays(distances),
        ]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def _compute_partial_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate all blocks in a partition into one row per cluster and axis."""
    totals = np.zeros(centroids.shape, object)
    member_counts = np.zeros(len(centroids), np.int64)
    for block in (block for batch in batches for block in _unpack_blocks(batch)):
        assignments, _, points = block.nearest(centroids)
        clusters, counts = np.unique(assignments, return_counts=True)
        sums = (assignments == clusters[:, None]) @ points
        integer_sums = sums if sums.dtype == object else sums.astype(np.int64)
        totals[clusters] += np.outer(counts.astype(object), block.low) + integer_sums
        member_counts[clusters] += counts
    cluster, axis = np.nonzero(np.broadcast_to(member_counts[:, None], totals.shape))
    total = pa.array(map(Decimal, totals[cluster, axis]), pa.decimal128(38))
    yield pa.record_batch(
        {
            "cluster": cluster,
            "axis": axis,
            "total": total,
            "members": member_counts[cluster],
        }
    )


def _summarize_clusters(members_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    inertia = when(count("distance") == count("*"), try_sum("distance"))
    stats_by_cluster = {
        cluster: stats
        for cluster, *stats in members_df.groupBy("cluster")
        .agg(count("*"), inertia)
        .collect()
    }
    sizes, inertias = (
        [stats_by_cluster.get(cluster, (0, 0))[i] for cluster in range(len(centroids))]
        for i in (0, 1)
    )
    columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(centroids.tolist(), pa.list_(pa.int64())),
        "size": pa.array(sizes, pa.int64()),
        "inertia": pa.array(inertias, pa.int64()),
    }
    return members_df.sparkSession.createDataFrame(pa.table(columns))
