"""Similarity self-join of a corpus, using the Jaccard similarity of word n-gram sets.

1. Documents with the same set are collapsed into one node, so exact duplicates add no further cost.
2. Nodes are shuffled on their MinHash LSH band hashes. Nodes that share no bucket need no further work.
3. The remaining candidates are partitioned into cells of bounded size, co-locating likely matches. Two cells that
   share a bucket form a tile, so a hot bucket is spread over many tasks and its pairs are never materialized.
4. Each tile is verified on the full sets. A pair of nodes belongs to one tile, however many bands it shares.

A group of near duplicates too large for one cell is first compared with a single pivot. Jaccard distance is a
metric, so the nodes close enough to the pivot (its core) are known to be in the same class and need no tiles
among themselves. Nothing is capped: nodes outside the core are fully verified, across many tasks.

Pages generated from one template fall into the same hot buckets without reaching the threshold. A set in a hot
bucket is isolated (`is_aloof`) if too many of its n-grams occur in no other set of any hot bucket. Two isolated
sets cannot be linked, so they need no tiles either.

There are no false positives. A link exactly at the threshold is found with probability at least `recall`,
and more similar pairs with higher probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ladderworks.llm.arrays import to_list_array, get_offsets_and_bytes
from ladderworks.llm.frames import (
    ROW_KEY_COLUMNS,
    join_lookup,
    arrow_udf_column,
    row_key_exprs,
    map_batches,
    same,
    checkpoint_step,
    split_by_bloom_filter,
)
from ladderworks.llm.minhash import Banding, jaccard_matrix, ngram_sets
from ladderworks.operators.components import connected_components


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity criterion, target recall, average cell size and minimum hot bucket size."""

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    cell_nodes: int = 512
    cell_ngrams: int = 2**18
    crowd_nodes: int = 64


class SimilarPairs(NamedTuple):
    """`pairs` has `doc_a`, `doc_b` and `jaccard` between representatives; `members` has each row's `representative`."""

    pairs: DataFrame
    members: DataFrame


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add `class_id`, `class_size` and `n_links` to every row of `docs`.

    `n_links` counts the other rows whose similarity is at or above the threshold. A class is a connected component
    of these links, identified by its lowest `doc_id`, with null sorting lowest. Null, empty and blank texts are
    duplicates of each other, as are repeated rows. Existing columns with the three output names are replaced.
    Long texts are compared on all their n-grams, and empty input returns no rows.
    """
    # By the triangle inequality, two sets within half the maximum distance of a pivot are linked to each other.
    classes = _compute_classes(
        docs, settings, core_similarity=math.nextafter((1 + settings.threshold) / 2, 2)
    )
    classes = classes.select(
        *ROW_KEY_COLUMNS, col("head.doc_id").alias("class_id"), "class_size", "n_links"
    )
    return join_lookup(docs, row_key_exprs(), classes)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each of the `similarity_classes`, with its columns unchanged."""
    # Link counts are not needed here, so any link to a pivot is enough to put a set in that pivot's core.
    duplicate_groups = _compute_classes(
        docs, settings, core_similarity=settings.threshold
    ).filter(col("class_size") > 1)
    possible_duplicates, unique_docs = split_by_bloom_filter(
        docs, row_key_exprs(), duplicate_groups
    )
    keys_to_drop = duplicate_groups.filter(
        ~struct(*ROW_KEY_COLUMNS).eqNullSafe(col("head"))
    ).select(*ROW_KEY_COLUMNS)
    return unique_docs.unionByName(
        join_lookup(
            possible_duplicates, row_key_exprs(), keys_to_drop, "left_anti"
        ).dropDuplicates(["doc_id", "text"])
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return the similar pairs of representatives (the lowest id per distinct set) and each row's representative.

    Null, blank, long and repeated rows are handled as in `similarity_classes`. An existing `representative` column
    is replaced, and empty input returns two empty DataFrames.
    """
    members, nodes = _build_nodes(docs, settings)
    entries, candidates = _find_candidates(nodes, settings)
    tiles = _tiles(
        entries, _build_cells(docs, candidates, settings, core_similarity=math.inf)
    )
    pairs = map_batches(
        tiles,
        partial(_list_links, settings.threshold),
        "a long, b long, jaccard double",
    )
    for side in "ab":
        pairs = join_lookup(
            pairs,
            {"node": col(side)},
            nodes.select("node", col("doc_id").alias(f"id_{side}")),
        )
    sorted_ids = sort_array(array("id_a", "id_b"))
    representatives = nodes.select("digest", col("doc_id").alias("representative"))
    members = join_lookup(members, same("digest"), representatives).select(
        *ROW_KEY_COLUMNS, "representative"
    )
    return SimilarPairs(
        pairs.select(
            sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
        ),
        join_lookup(docs, row_key_exprs(), members),
    )


def _compute_classes(
    docs: DataFrame, settings: JoinSettings, core_similarity: float
) -> DataFrame:
    """Return each distinct row with its class's lowest row key (`head`), `class_size` and `n_links`.

    `n_links` is only accurate if every core is a clique.
    """
    members, nodes = _build_nodes(docs, settings)
    entries, candidates = _find_candidates(nodes, settings)
    cells = _build_cells(docs, candidates, settings, core_similarity)
    summarize = partial(_summarize_links, settings.threshold)
    link_summaries = map_batches(
        _tiles(entries, cells), summarize, "node long, root long, links long"
    )
    link_summaries = checkpoint_step(
        link_summaries.unionByName(_summarize_core_links(cells)), "links"
    )

    components = connected_components(
        link_summaries.select(col("node").alias("a"), col("root").alias("b"))
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = join_lookup(
        join_lookup(nodes.drop("buckets"), same("node"), link_counts),
        same("node"),
        components,
    )
    nodes = checkpoint_step(
        nodes.withColumn("component", coalesce("component", "node")), "components"
    )
    component_stats = nodes.groupBy("component").agg(
        F.min(struct(*ROW_KEY_COLUMNS)).alias("head"),
        F.sum("copies").alias("class_size"),
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    classes = join_lookup(nodes, same("component"), component_stats).select(
        "digest", "head", "class_size", n_links.alias("n_links")
    )
    return checkpoint_step(
        join_lookup(members, same("digest"), classes).drop("digest"), "classes"
    )


def _build_nodes(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct row's set `digest`, and one node per set with its lowest row and row count (`copies`)."""
    banding = Banding.for_recall(
        settings.threshold, settings.recall, settings.max_hashes
    )
    return_type = "struct<digest binary, size long, buckets array<long>>"
    sketch = arrow_udf_column(
        docs, partial(_compute_sketches, settings.ngram, banding), return_type, "text"
    )
    sketches = docs.select(
        *(expr.alias(name) for name, expr in row_key_exprs().items()),
        sketch.alias("sketch"),
    )
    sketches = checkpoint_step(
        sketches.select(*ROW_KEY_COLUMNS, "sketch.*"), "sketches"
    )
    nodes = sketches.groupBy("digest").agg(
        F.min(struct(*ROW_KEY_COLUMNS, "size", "buckets")).alias("lowest"),
        count("*").alias("copies"),
    )
    # Node ids are arbitrary surrogate keys; the checkpoint makes them stable.
    nodes = nodes.select(
        monotonically_increasing_id().alias("node"), "digest", "copies", "lowest.*"
    )
    return sketches.select(*ROW_KEY_COLUMNS, "digest").distinct(), checkpoint_step(
        nodes, "nodes"
    )


def _find_candidates(
    nodes: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the (`node`, `bucket`) entries of shared buckets, and the candidate nodes in those buckets.

    Each candidate carries its group key (`leader`) and the number of partitions for that group (`parts`).
    """
    nodes = nodes.withColumn("rank", xxhash64("digest"))
    entries = nodes.select("node", "rank", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("nodes"), F.min("rank").alias("leader")
    )
    is_hot_bucket = (col("nodes") >= settings.crowd_nodes).alias("in_crowd")
    buckets = checkpoint_step(
        buckets.filter(col("nodes") > 1).select("bucket", "leader", is_hot_bucket),
        "buckets",
    )
    entries = checkpoint_step(
        entries.drop("rank").join(buckets, "bucket"), "candidates"
    )

    # Ranks are random, so nearly all nodes in a hot bucket or a group of near duplicates get the same leader.
    leaders = entries.groupBy("node").agg(
        F.min("leader").alias("leader"), F.max("in_crowd").alias("in_crowd")
    )
    candidates = checkpoint_step(
        nodes.drop("buckets", "digest").join(leaders, "node"), "followers"
    )
    load_factor = count("*") / settings.cell_nodes
    groups = candidates.groupBy("leader").agg(
        ceil(greatest(load_factor, F.sum("size") / settings.cell_ngrams)).alias(
            "parts"
        ),
        (load_factor > 1).alias("is_crowded"),
    )
    return entries, checkpoint_step(
        join_lookup(candidates, same("leader"), groups), "followers"
    )


def _build_cells(
    docs: DataFrame,
    candidates: DataFrame,
    settings: JoinSettings,
    core_similarity: float,
) -> DataFrame:
    """Group the candidates' `sets` into cells. A core's cells share a `pivot` and `block`; others get a block each."""

    def serialize_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [grams.tobytes() for grams in ngram_sets(texts, settings.ngram)],
            pa.binary(),
        )

    possible_matches, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"), row_key_exprs(), candidates
    )
    texts = join_lookup(
        possible_matches, row_key_exprs(), candidates, "inner"
    ).dropDuplicates(["node"])
    sets = checkpoint_step(
        texts.withColumn(
            "grams", arrow_udf_column(texts, serialize_sets, "binary", "text")
        ).drop("text"),
        "sets",
    )

    isolated_nodes = checkpoint_step(
        _find_isolated_nodes(sets.filter("in_crowd"), settings.threshold), "aloof"
    )
    oversized_groups = (
        candidates.filter("is_crowded").select(col("leader").alias("rank")).distinct()
    )
    pivots = (
        sets.join(oversized_groups, "rank")
        .select("rank", "node", "grams")
        .dropDuplicates(["rank"])
    )
    sets = join_lookup(
        sets,
        same("leader"),
        checkpoint_step(pivots.toDF("leader", "pivot", "pivot_grams"), "pivots"),
    )
    similarity = arrow_udf_column(
        sets, _pivot_similarities, "double", "grams", "pivot_grams"
    )
    sets = sets.withColumn("pivot", when(similarity >= core_similarity, col("pivot")))
    sets = join_lookup(sets.drop("pivot_grams"), same("node"), isolated_nodes)
    sets = sets.withColumn("is_aloof", isnull("pivot") & isnotnull("own"))
    cell_id = xxhash64(
        "leader", isnull("pivot"), "is_aloof", pmod("rank", "parts")
    ).alias("cell")
    members = collect_list(struct("node", "copies", "grams")).alias("sets")
    cells = sets.groupBy(cell_id, "pivot", "is_aloof").agg(members)
    return checkpoint_step(
        cells.select(
            coalesce("pivot", "cell").alias("block"), "pivot", "is_aloof", "sets"
        ),
        "cells",
    )


def _find_isolated_nodes(hot_bucket_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes with too many exclusive n-grams to be linked to each other, with that count as `own`.

    A link requires an overlap of t / (1 + t) times the sum of both set sizes. So at least one of the two sets shares
    2t / (1 + t) of its n-grams, and at most (1 - t) / (1 + t) of them are exclusive to it.
    """

    def deserialize_sets(sets: pa.Array) -> pa.Array:
        offsets, data = get_offsets_and_bytes(sets)
        return to_list_array(offsets // 8, np.frombuffer(data.tobytes(), np.int64))

    grams = hot_bucket_sets.select(
        "node",
        explode(
            arrow_udf_column(
                hot_bucket_sets, deserialize_sets, "array<long>", "grams", once=True
            )
        ),
    )
    gram_frequencies = (
        grams.toDF("node", "gram")
        .groupBy("gram")
        .agg(count("*").alias("sets"), F.min("node").alias("node"))
    )
    exclusive_counts = (
        gram_frequencies.filter(col("sets") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    max_exclusive_ratio = (1 - threshold) / (1 + threshold) + 1e-9
    return (
        exclusive_counts.join(hot_bucket_sets.select("node", "size"), "node")
        .filter(col("own") > max_exclusive_ratio * col("size"))
        .drop("size")
    )


def _tiles(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Pair the sets of cells whose blocks share a bucket as `left` and `right`. `right` is null for a self-pair."""
    node_blocks = cells.select(explode("sets.node").alias("node"), "block", "is_aloof")
    bucket_blocks = checkpoint_step(
        entries.join(node_blocks, "node")
        .select("bucket", "block", "is_aloof")
        .distinct(),
        "visits",
    )
    left_blocks = bucket_blocks.filter(~col("is_aloof")).select(
        "bucket", col("block").alias("first")
    )
    block_pairs = left_blocks.join(
        bucket_blocks.withColumnRenamed("block", "second"), "bucket"
    )
    is_canonical_order = col("is_aloof") | (col("first") <= col("second"))
    block_pairs = (
        block_pairs.filter(is_canonical_order).select("first", "second").distinct()
    )
    cells = cells.drop("is_aloof")

    is_cross_block = col("first") != col("second")
    tiles = join_lookup(
        block_pairs,
        {"block": col("first")},
        cells.withColumnRenamed("sets", "left"),
        "inner",
    )
    tiles = tiles.filter(is_cross_block | isnull("pivot"))
    tiles = join_lookup(tiles, {"block": col("second")}, cells.drop("pivot"), "inner")
    return tiles.select("left", when(is_cross_block, col("sets")).alias("right")).hint(
        "rebalance"
    )


def _summarize_core_links(cells: DataFrame) -> DataFrame:
    """Summarize the links within cores as in `_summarize_links`, without tiles. A pivot may be in another group."""
    members = cells.dropna(subset="pivot").select(
        "pivot", inline(arrays_zip("sets.node", "sets.copies"))
    )
    cores = members.groupBy("pivot").agg(
        least(F.min("node"), "pivot").alias("root"), F.sum("copies").alias("rows")
    )
    links = join_lookup(members, same("pivot"), cores).select(
        "node", "root", col("rows") - col("copies")
    )
    return links.union(cores.select("pivot", "root", lit(0))).toDF(
        "node", "root", "links"
    )


def _pivot_similarities(sets: pa.Array, pivots: pa.Array) -> pa.Array:
    def compute_jaccard(*pair: pa.BinaryScalar) -> float:
        grams, pivot_grams = (
            np.frombuffer(serialized.as_buffer(), np.uint64) for serialized in pair
        )
        intersection_size = len(np.intersect1d(grams, pivot_grams, assume_unique=True))
        return intersection_size / (len(grams) + len(pivot_grams) - intersection_size)

    return pa.array(
        [
            compute_jaccard(*pair) if pair[1].is_valid else None
            for pair in zip(sets, pivots)
        ],
        pa.float64(),
    )


def _compute_sketches(ngram: int, banding: Banding, texts: pa.Array) -> pa.Array:
    sets = list(ngram_sets(texts, ngram))
    fields = {
        "digest": pa.array(
            [blake2b(grams, digest_size=16).digest() for grams in sets], pa.binary()
        ),
        "size": pa.array([len(grams) for grams in sets], pa.int64()),
        "buckets": pa.array(
            [banding.hashes(grams) for grams in sets], pa.list_(pa.int64())
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _Cell(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    sets: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.ListScalar) -> "_Cell":
        nodes, copies, grams = members.values.flatten()
        return cls(
            nodes.to_numpy(),
            copies.to_numpy(),
            [np.frombuffer(serialized.as_buffer(), np.uint64) for serialized in grams],
        )


def _compute_tile_similarities(
    batch: pa.RecordBatch,
) -> Iterator[tuple[_Cell, _Cell, np.ndarray]]:
    """Yield each tile's two cells and their similarity matrix. Within a single cell, each pair appears once."""
    for left_members, right_members in zip(batch["left"], batch["right"]):
        left = _Cell.of(left_members)
        right = _Cell.of(right_members) if right_members.is_valid else left
        similarity = jaccard_matrix(left.sets, right.sets)
        yield left, right, np.triu(similarity, 1) if right is left else similarity


def _list_links(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, similarity in _compute_tile_similarities(batch):
            left_idx, right_idx = np.nonzero(similarity >= threshold)
            yield pa.record_batch(
                {
                    "a": left.nodes[left_idx],
                    "b": right.nodes[right_idx],
                    "jaccard": similarity[left_idx, right_idx],
                }
            )


def _summarize_links(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each tile's links per linked node: its lowest reachable node (`root`) and linked row count (`links`)."""
    for batch in batches:
        summaries = [np.empty((3, 0), np.int64)]
        for left, right, similarity in _compute_tile_similarities(batch):
            adjacency = similarity >= threshold
            nodes = np.concatenate([left.nodes, right.nodes])
            link_counts = np.concatenate(
                [adjacency @ right.copies, left.copies @ adjacency]
            )
            if right is left:
                np.fill_diagonal(adjacency, True)
            summaries.append(
                np.stack(
                    [
                        nodes,
                        _propagate_min_labels(left.nodes, right.nodes, adjacency),
                        link_counts,
                    ]
                )[:, link_counts > 0]
            )
        yield pa.record_batch(
            list(np.concatenate(summaries, axis=1)), ["node", "root", "links"]
        )


def _propagate_min_labels(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    while True:
        new_left = np.where(
            adjacency, np.minimum(left[:, None], right), left[:, None]
        ).min(axis=1)
        new_right = np.where(
            adjacency, np.minimum(new_left[:, None], right), right
        ).min(axis=0)
        if np.array_equal(new_left, left) and np.array_equal(new_right, right):
            return np.concatenate([left, right])
        left, right = new_left, new_right
