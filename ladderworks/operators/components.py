"""Connected components by iterative graph contraction.

In each iteration, every node takes the label of the lowest-hashing node among itself and its neighbours, and
nodes with the same label merge. Reseeding the hash eliminates a constant fraction of the nodes each time, so even
a long chain needs only a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). No step collects a node's neighbours, so high-degree nodes cost no more than
chains. The first iteration compares node IDs directly, which resolves any star centred on its lowest ID at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ladderworks.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node in the undirected edges (`a`, `b`), ignoring self-loops.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = materialize(_normalize_edges(edges), "links")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_merge_with_neighbours(edges, seed=len(mappings)), "merges")
        )
        edges = materialize(
            _normalize_edges(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            ),
            "links",
        )

    components = mappings.pop()
    while mappings:
        components = _relabel(mappings.pop(), "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_with_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {end: xxhash64(lit(seed), end) if seed else lit(0) for end in "ab"}
    min_endpoint = least(
        *(struct(hashes[end].alias("hash"), col(end).alias("id")) for end in "ab")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("candidate")
    )
    return candidates.groupBy("node").agg(F.min("candidate")["id"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(col("node").alias(column), col("component").alias("_label"))
    return (
        df.join(labels, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
