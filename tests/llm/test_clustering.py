"""Tests for zone-map k-means against a brute-force Lloyd's algorithm using exact Python integers."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from ladderworks.llm.clustering import (
    ZoneMap,
    candidate_centroids,
    cluster_vectors,
    continue_clustering,
)
from ladderworks.llm.hilbert import hilbert_keys
from ladderworks.session import preferring
from tests.compare import assert_same_rows
from tests.llm.corpus import make_dataframe, with_conflicting_columns


def vectors(spark, rows):
    return make_dataframe(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def nearest(vector, centroids):
    return min(
        (sum((x - c) ** 2 for x, c in zip(vector, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_kmeans(rows, k, iterations):
    def get_sampling_key(row):
        return (
            row[0] is None,
            row[0] is None or sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def try_cast_long(value):
        return value if value < 2**63 else None

    centroids = [vector for _, vector in sorted(rows, key=get_sampling_key)[:k]]
    for _ in range(iterations):
        labels = [nearest(vector, centroids)[1] for _, vector in rows]
        for n in set(labels):
            members = [vector for (_, vector), label in zip(rows, labels) if label == n]
            centroids[n] = [sum(axis) // len(members) for axis in zip(*members)]
    assignments = [(vec_id, *nearest(vector, centroids)) for vec_id, vector in rows]
    distances = [
        [distance for _, distance, label in assignments if label == n]
        for n in range(len(centroids))
    ]
    clusters = [
        (n, centroids[n], len(dists), try_cast_long(sum(dists)))
        for n, dists in enumerate(distances)
    ]
    return [
        (vec_id, label, try_cast_long(distance))
        for vec_id, distance, label in assignments
    ], clusters


def assert_matches_reference_kmeans(result, rows, k, iterations):
    for df, expected in zip(result, reference_kmeans(rows, k, iterations)):
        assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("spread", [2, 1000, 2**29, 2**63 - 1])
def test_matches_reference_with_ties_and_large_components(spark, spread):
    rng = random.Random(spread)
    rows = [
        (n - 9, [rng.randint(-spread, spread) for _ in range(3)]) for n in range(300)
    ]
    rows += [(300 + n, rows[0][1]) for n in range(150)]
    assert_matches_reference_kmeans(
        cluster_vectors(vectors(spark, rows), 7, 3, 3, block_rows=8), rows, 7, 3
    )


def test_handles_edge_cases_and_fewer_vectors_than_centroids(spark):
    valid_rows = [
        (1, [1, -2]),
        (1, [1, -2]),
        (1, [0, 5]),
        (None, [-7, 0]),
        (None, [-8, 0]),
        (2, [1, -3]),
    ]
    rows = [*valid_rows, (3, None), (4, []), (5, [1]), (6, [1, None]), (7, [1, 2, 3])]
    df = with_conflicting_columns(
        vectors(spark, rows), "cluster", "distance", "position", "col"
    )
    for k in 3, 16:
        assert_matches_reference_kmeans(cluster_vectors(df, k, 2, 2), valid_rows, k, 2)


def test_resumes_from_existing_clusters_and_assigns_new_vectors(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-99, 99) for _ in range(2)]) for n in range(200)]
    result = continue_clustering(
        vectors(spark, rows), cluster_vectors(vectors(spark, rows), 5, 2, 1).clusters, 1
    )
    assert_matches_reference_kmeans(result, rows, 5, 2)

    distance, cluster = nearest(
        [500, -3], [row.centroid for row in sorted(result.clusters.collect())]
    )
    assigned = continue_clustering(
        vectors(spark, [(900, [500, -3]), (901, None), (902, [1])]), result.clusters
    )
    assert assigned.members.collect() == [(900, cluster, distance)]
    assert [
        row.size
        for row in continue_clustering(
            vectors(spark, []), result.clusters
        ).clusters.collect()
    ] == [0] * 5
    with pytest.raises(ValueError, match="all clusters"):
        continue_clustering(
            vectors(spark, rows), result.clusters.filter("cluster != 2")
        )


def test_empty_input_returns_no_rows(spark):
    assert [df.collect() for df in cluster_vectors(vectors(spark, []), 4, 2, 3)] == [
        [],
        [],
    ]


def test_hilbert_ordered_zone_maps_prune_most_centroids(spark):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (16, 8))
    points = centroids[rng.integers(16, size=8000)] + rng.integers(-20, 20, (8000, 8))
    blocks = ZoneMap.build(
        vectors(spark, enumerate(points.tolist())), 32
    ).blocks.collect()
    candidate_counts = [
        len(
            candidate_centroids(
                np.subtract(block.high, block.low), centroids - block.low
            )
        )
        for block in blocks
    ]
    assert (
        sum(len(block.ids) for block in blocks) == 8000
        and np.mean(candidate_counts) < 3
    )


def test_identical_vectors_do_not_cause_partition_skew(spark):
    df = spark.range(4000).select(
        col("id").alias("vec_id"), lit([1, 2]).cast("array<long>").alias("vector")
    )
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        blocks = ZoneMap.build(df).blocks
    assert (
        max(
            count
            for _, count in blocks.groupBy("_metadata.file_name")
            .agg(F.sum(size("ids")))
            .collect()
        )
        < 1000
    )


@settings(max_examples=200, deadline=None)
@given(
    st.tuples(*[st.integers(0, 4)] * 2),
    st.lists(st.tuples(*[st.integers(-5, 9)] * 2), min_size=1, max_size=6),
)
def test_nearest_centroid_is_never_pruned(extent, centroids):
    nearest_ids = {
        nearest(point, centroids)[1]
        for point in product(*(range(side + 1) for side in extent))
    }
    assert nearest_ids <= set(
        candidate_centroids(np.array(extent), np.array(centroids))
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 8), (2, 5), (3, 4), (5, 2), (9, 1)]
)
def test_consecutive_hilbert_cells_are_adjacent(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    order = np.lexsort(hilbert_keys(cells, bits).T[::-1])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()
