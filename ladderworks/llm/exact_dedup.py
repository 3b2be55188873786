"""Exact deduplication of documents, ignoring ASCII case.

A text's fingerprint is its bytes, read as one integer, modulo a prime. This is a polynomial hash in base 256, so
the fingerprint of a concatenation is that of the first part, shifted by the length of the second, plus that of
the second. The chunks of a large document can therefore be hashed by any task in any order and then summed.

Fingerprints only identify candidate duplicates. Each candidate is verified against its group's canonical text,
chunk by chunk, so a hash collision costs one extra pass over the affected texts and never causes a wrong result.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    posexplode_outer,
    sequence,
    struct,
    substring,
    transform,
)

from ladderworks.llm.frames import (
    ROW_KEY_COLUMNS,
    join_lookup,
    arrow_udf_column,
    row_key_exprs,
    same,
    checkpoint_step,
    split_by_bloom_filter,
    text_or_empty,
)

CHUNK_BYTES = 64 * 1024

# The largest safe prime below 2**62, so that the powers of 256 do not repeat within any text.
MODULUS = 2**62 - 10565


def mark_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Add `keep_id` (the largest `doc_id` among equal texts), `group_size` and `kept` to every row of `docs`.

    Null text is treated as empty. `group_size` counts rows. Rows with the same id and text get the same
    result, and a null id sorts lowest. Existing columns with the three output names are replaced.
    Long texts are compared in full, and empty input returns no rows.
    """
    bodies = docs.select(
        *(expr.alias(name) for name, expr in row_key_exprs().items()),
        text_or_empty().alias("body"),
    )
    bodies = bodies.withColumn("body", col("body").cast("binary"))
    pending = checkpoint_step(
        fingerprints(bodies, chunk_bytes, modulus), "fingerprints"
    )
    verified = []
    while True:
        candidates = checkpoint_step(_find_duplicate_candidates(pending), "claims")
        collisions = checkpoint_step(
            _find_hash_collisions(bodies, candidates, chunk_bytes), "collisions"
        )
        verified.append(
            join_lookup(candidates, same(*ROW_KEY_COLUMNS), collisions, "left_anti")
        )
        if collisions.isEmpty():
            break
        pending = join_lookup(
            candidates, same(*ROW_KEY_COLUMNS), collisions, "left_semi"
        ).drop("keeper", "rivals")

    members = reduce(DataFrame.unionByName, verified)
    group_sizes = members.groupBy("keeper").agg(F.sum("rows").alias("group_size"))
    results = join_lookup(members, same("keeper"), group_sizes).select(
        *ROW_KEY_COLUMNS,
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        col("keeper.doc_id").eqNullSafe(col("doc_id")).alias("kept"),
    )
    return join_lookup(docs, row_key_exprs(), checkpoint_step(results, "verdicts"))


def fingerprints(
    bodies: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Compute the length (`bytes`), `fingerprint` and row count (`rows`) of each binary `body`.

    The result does not depend on the chunk size. Single-chunk bodies are hashed without a shuffle, while the
    chunks of longer ones are rebalanced across the cluster.
    """
    bodies = bodies.withColumn("bytes", length("body").cast("long"))
    is_multi_chunk = col("bytes") > chunk_bytes
    chunks = _split_into_chunks(
        bodies.filter(~is_multi_chunk), chunk_bytes
    ).unionByName(
        _split_into_chunks(bodies.filter(is_multi_chunk), chunk_bytes).hint("rebalance")
    )
    bytes_after = (
        col("bytes") - col("chunk_no").cast("long") * chunk_bytes - length("chunk")
    )
    term = arrow_udf_column(
        chunks, partial(_shifted_hashes, modulus), "long", "chunk", bytes_after
    )
    terms = chunks.select(*ROW_KEY_COLUMNS, "bytes", "chunk_no", term.alias("term"))
    terms = terms.groupBy(terms.columns).agg(count("*").alias("rows"))
    total = F.sum(col("term").cast("decimal(38,0)")) % modulus
    return terms.groupBy(*ROW_KEY_COLUMNS, "bytes").agg(
        total.cast("long").alias("fingerprint"), F.max("rows").alias("rows")
    )


def _split_into_chunks(bodies: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each body into `chunk_no` and `chunk` rows. An empty body produces one empty chunk."""
    starts = sequence(lit(1), greatest(length("body"), lit(1)), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("body", start, lit(chunk_bytes)))
    return bodies.select("*", posexplode_outer(chunks).alias("chunk_no", "chunk")).drop(
        "body"
    )


def _shifted_hashes(modulus: int, chunks: pa.Array, bytes_after: pa.Array) -> pa.Array:
    hashes = (
        int.from_bytes(chunk.lower(), "big") % modulus
        for chunk in chunks.to_numpy(zero_copy_only=False)
    )
    shifts = (
        pow(256, num_bytes, modulus) for num_bytes in bytes_after.to_numpy().tolist()
    )
    return pa.array(
        [chunk_hash * shift % modulus for chunk_hash, shift in zip(hashes, shifts)],
        pa.int64(),
    )


def _find_duplicate_candidates(hashed_docs: DataFrame) -> DataFrame:
    """Group by length and fingerprint, adding `keeper` (the largest row key) and `rivals` (group size minus one)."""
    groups = hashed_docs.groupBy("bytes", "fingerprint").agg(
        F.max(struct(*ROW_KEY_COLUMNS)).alias("keeper"),
        (count("*") - 1).alias("rivals"),
    )
    return join_lookup(hashed_docs, same("bytes", "fingerprint"), groups)


def _find_hash_collisions(
    bodies: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of texts that differ from their `keeper`. Tasks compare only one pair of chunks at a time."""
    to_verify = checkpoint_step(
        candidates.filter(col("rivals") > 0).select(*ROW_KEY_COLUMNS, "keeper"),
        "contested",
    )
    possible_matches, _ = split_by_bloom_filter(
        bodies, same(*ROW_KEY_COLUMNS), to_verify
    )
    chunks = checkpoint_step(
        _split_into_chunks(
            join_lookup(possible_matches, same(*ROW_KEY_COLUMNS), to_verify, "inner"),
            chunk_bytes,
        ),
        "chunks",
    )
    is_canonical = struct(*ROW_KEY_COLUMNS).eqNullSafe(col("keeper"))
    originals = (
        chunks.filter(is_canonical)
        .select("keeper", "chunk_no", col("chunk").alias("original"))
        .distinct()
    )
    pairs = join_lookup(
        chunks.filter(~is_canonical), same("keeper", "chunk_no"), originals, "inner"
    )
    pairs = pairs.filter(col("chunk") != col("original"))
    return (
        pairs.filter(
            arrow_udf_column(pairs, _chunks_differ, "boolean", "chunk", "original")
        )
        .select(*ROW_KEY_COLUMNS)
        .distinct()
    )


def _chunks_differ(chunks: pa.Array, originals: pa.Array) -> pa.Array:
    return pa.array(
        [
            a.lower() != b.lower()
            for a, b in zip(chunks.to_pylist(), originals.to_pylist())
        ],
        pa.bool_(),
    )
