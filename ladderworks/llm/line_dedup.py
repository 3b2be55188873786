"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. A key is a duplicate if it has at
least `min_chars` code points and occurs in at least `min_documents` documents. Its lines are then retained only
in the document with the largest id, the `keeper`. Keys are stored as 128-bit BLAKE2 digests.

The index never modifies the source text, so deleting a document fully reverts its insertion: keys drop back
below the threshold, and the document with the next largest id becomes the keeper.
"""

from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    when,
)

from ladderworks.llm.arrays import to_list_array, lengths_to_offsets, list_offsets
from ladderworks.llm.cuckoo import ShardedCuckooFilter
from ladderworks.llm.frames import (
    join_lookup,
    arrow_udf_column,
    same,
    checkpoint_step,
    unique_column_name,
    expand_struct,
)

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_WHITESPACE = " \t\n\x0b\x0c\r"
_TABLES = ("references", "counts", "filter")


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove duplicate lines from every row of `docs`. See `LineIndex.deduplicate` for the output."""
    index = LineIndex.build(docs, min_chars, min_documents)
    return index._without_repeats(docs, index.references)


@dataclass(frozen=True)
class LineIndex:
    """An immutable index from line keys to documents. Updates return a new index and leave this one usable.

    `references` has one row per (`key`, `doc_id`). `counts` has each key's exact number of `documents` and
    its `keeper`. The cuckoo filter `repeated` contains the keys at or above the threshold, so most lines are
    ruled out without a lookup in `counts`.
    """

    references: DataFrame
    counts: DataFrame
    repeated: ShardedCuckooFilter
    min_chars: int
    min_documents: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = MIN_CHARS,
        min_documents: int = MIN_DOCUMENTS,
    ) -> "LineIndex":
        """Index `doc_id` and `text`. Rows with the same id count as one document; null ids are skipped."""
        references = checkpoint_step(
            _extract_line_references(docs, min_chars), "line-references"
        )
        counts = checkpoint_step(_count_references(references), "line-counts")
        repeated = ShardedCuckooFilter.build(
            counts.filter(col("documents") >= min_documents)
        )
        return cls(references, counts, repeated, min_chars, min_documents)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents by `doc_id`. Inserting the same batch again is idempotent."""
        return self._changed(
            docs,
            checkpoint_step(
                _extract_line_references(docs, self.min_chars), "line-references"
            ),
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove the documents whose `doc_id` appears in `docs`. Unknown ids are ignored."""
        return self._changed(docs, self.references.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from `text` and add the `n_lines` and `n_dropped` counts.

        A null or empty text counts as one empty line and is returned as an empty string, as is a text whose lines
        are all dropped. The keeper retains every occurrence of its line. No lines are dropped from rows with a
        null id. Existing count columns are overwritten and other columns are preserved. Long texts are not
        truncated, and empty input returns no rows.
        """
        return self._without_repeats(
            docs, _extract_line_references(docs, self.min_chars)
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder. Settings are written last, so a partial write cannot be loaded."""
        for name, table in zip(
            _TABLES, (self.references, self.counts, self.repeated.table)
        ):
            table.write.parquet(f"{path}/{name}")
        settings = [(self.repeated.shards, self.min_chars, self.min_documents)]
        schema = "shards long, min_chars int, min_documents int"
        self.counts.sparkSession.createDataFrame(settings, schema).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        shards, *thresholds = spark.read.parquet(f"{path}/settings").first()
        references, counts, filter_table = (
            spark.read.parquet(f"{path}/{name}") for name in _TABLES
        )
        return cls(
            references, counts, ShardedCuckooFilter(filter_table, shards), *thresholds
        )

    def _changed(self, changed_docs: DataFrame, added_refs: DataFrame) -> "LineIndex":
        doc_ids = checkpoint_step(
            changed_docs.select("doc_id").distinct(), "line-documents"
        )
        removed_refs = checkpoint_step(
            join_lookup(self.references, same("doc_id"), doc_ids, "left_semi"),
            "line-removals",
        )
        retained_refs = self.references
        if not removed_refs.isEmpty():
            retained_refs = checkpoint_step(
                join_lookup(retained_refs, same("doc_id"), doc_ids, "left_anti"),
                "line-references",
            )

        added_counts = _count_references(added_refs).toDF("key", "gained", "newcomer")
        removed_counts = _count_references(removed_refs).toDF("key", "lost", "leaver")
        deltas = checkpoint_step(
            added_counts.join(removed_counts, "key", "full"), "line-changes"
        )
        affected = join_lookup(deltas, same("key"), self.counts).fillna(
            0, ["documents", "gained", "lost"]
        )
        affected = checkpoint_step(affected, "line-changes")
        keeper_removed = col("leaver") == col("keeper")
        next_keepers = _count_references(
            join_lookup(
                retained_refs,
                same("key"),
                affected.filter(keeper_removed).select("key"),
                "left_semi",
            )
        )
        affected = join_lookup(
            affected,
            same("key"),
            next_keepers.select("key", col("keeper").alias("heir")),
        )

        doc_count = col("documents") + col("gained") - col("lost")
        keeper = greatest(
            "newcomer", when(keeper_removed, col("heir")).otherwise(col("keeper"))
        )
        updated_counts = affected.filter(doc_count > 0).select(
            "key", doc_count.alias("documents"), keeper.alias("keeper")
        )
        unchanged_counts = join_lookup(
            self.counts, same("key"), deltas.select("key"), "left_anti"
        )
        counts = checkpoint_step(
            unchanged_counts.unionByName(updated_counts), "line-counts"
        )

        was_repeated = col("documents") >= self.min_documents
        is_repeated = doc_count >= self.min_documents
        filter_updates = affected.filter(was_repeated != is_repeated).select(
            "key", is_repeated.alias("present")
        )
        repeated = self.repeated.update(
            filter_updates, counts.filter(col("documents") >= self.min_documents)
        )
        return replace(
            self,
            references=retained_refs.unionByName(added_refs),
            counts=counts,
            repeated=repeated,
        )

    def _without_repeats(self, docs: DataFrame, references: DataFrame) -> DataFrame:
        keepers = self.counts.filter(col("documents") >= self.min_documents).select(
            "key", "keeper"
        )
        duplicate_refs = join_lookup(
            self.repeated.probe(references), same("key"), keepers, "inner"
        )
        drop_keys_col = unique_column_name(docs, "_surplus")
        drops_by_doc = duplicate_refs.filter(col("doc_id") != col("keeper")).groupBy(
            "doc_id"
        )
        docs = join_lookup(
            docs,
            same("doc_id"),
            checkpoint_step(
                drops_by_doc.agg(collect_list("key").alias(drop_keys_col)), "surplus"
            ),
        )
        return_type = "struct<text string, n_lines long, n_dropped long>"
        deduplicated = arrow_udf_column(
            docs,
            partial(_drop_lines, self.min_chars),
            return_type,
            "text",
            drop_keys_col,
        )
        return expand_struct(docs, deduplicated).drop(drop_keys_col)


def _extract_line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    def compute_line_keys(texts: pa.Array) -> pa.Array:
        lines = _split_lines(texts)
        return to_list_array(
            list_offsets(lines),
            pa.array(_keys(lines.flatten(), min_chars), pa.binary()),
        )

    keys = arrow_udf_column(docs, compute_line_keys, "array<binary>", "text")
    # Use explode_outer: a plain explode would filter on the keys first, evaluating the UDF twice.
    references = docs.filter(col("doc_id").isNotNull()).select(
        explode_outer(keys).alias("key"), "doc_id"
    )
    return references.filter(col("key").isNotNull()).distinct()


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )


def _split_lines(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts.fill_null("").cast(pa.string()), "\n")


def _keys(lines: pa.Array, min_chars: int) -> list[bytes | None]:
    """Return the digest of each line's key, or None if the key is shorter than `min_chars`."""
    keys = pc.ascii_lower(pc.ascii_trim(lines, _WHITESPACE))
    long_enough = pc.utf8_length(keys).to_numpy() >= min_chars
    encoded = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [
        blake2b(key, digest_size=16).digest() if is_eligible else None
        for key, is_eligible in zip(encoded, long_enough)
    ]


def _drop_lines(min_chars: int, texts: pa.Array, surplus: pa.Array) -> pa.Array:
    lines = _split_lines(texts)
    offsets = list_offsets(lines)
    flat_lines = lines.flatten()
    keys = _keys(flat_lines, min_chars)
    keep_mask = np.ones(len(flat_lines), bool)
    for start, end, drop_keys in zip(offsets, offsets[1:], surplus.to_pylist()):
        if drop_keys := set(drop_keys or ()):
            keep_mask[start:end] = [key not in drop_keys for key in keys[start:end]]
    output_offsets = lengths_to_offsets(keep_mask)[offsets]
    output_texts = pc.binary_join(
        to_list_array(output_offsets, flat_lines.filter(keep_mask)), "\n"
    )
    n_lines = np.diff(offsets).astype(np.int64)
    return pa.StructArray.from_arrays(
        [output_texts, n_lines, n_lines - np.diff(output_offsets)],
        ["text", "n_lines", "n_dropped"],
    )
