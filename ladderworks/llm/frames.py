"""Shared DataFrame helpers for the operators: reading tables, Arrow UDFs, checkpoints, row keys and joins."""

import os
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from ladderworks.session import (
    SETTINGS,
    apply_default_settings,
    preferring,
    configure_python_workers,
)
from ladderworks.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum number of 64-bit words in the filter of `split_by_bloom_filter`, which also caps the rows it broadcasts.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 4

# Composite key that identifies a corpus row even when ids are duplicated or null. See `row_key_exprs`.
ROW_KEY_COLUMNS = ("doc_id", "version")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` with all of its columns."""
    return apply_default_settings(spark, SETTINGS).read.parquet(
        f"{data_dir}/{name}.parquet"
    )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def row_key_exprs() -> dict[str, Column]:
    """Return the row key expressions: id and text hash. Only rows with the same id and text share a key."""
    return {"doc_id": col("doc_id"), "version": xxhash64(text_or_empty())}


def arrow_udf_column(
    rows: DataFrame,
    function: Callable[..., pa.Array],
    returns: str,
    *columns: Column | str,
    once: bool = False,
) -> Column:
    """Return a column that applies `function` to `columns` as an Arrow UDF, one batch of `rows` at a time.

    `once` marks the UDF as nondeterministic so the optimizer does not duplicate the call in downstream filters.
    """
    configure_python_workers(rows.sparkSession)

    def compute(*arrays: pa.Array) -> pa.Array:
        result = function(*arrays)
        _release_memory()
        return result

    udf = arrow_udf(compute, returns)
    return (udf.asNondeterministic() if once else udf)(*columns)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    returns: StructType | str,
) -> DataFrame:
    """Apply `function` to each partition's Arrow batches and return the resulting rows."""
    configure_python_workers(rows.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batches):
            yield batch
            _release_memory()

    return rows.mapInArrow(compute, returns)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()


def checkpoint_step(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and read it back, cleaning up its shuffle files."""
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until no column of `rows` equals or starts with it."""
    while any(column.lower().startswith(name) for column in rows.columns):
        name = f"_{name}"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(rows, "_fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(
    rows: DataFrame,
    join_keys: Mapping[str, Column],
    lookup: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join `rows` to `lookup` and add the lookup table's non-key columns.

    `join_keys` maps each key column of `lookup` to an expression over `rows`. The join is null-safe and avoids
    name collisions with the columns of `rows`. Spark broadcasts `lookup` if its measured size is small, and
    otherwise shuffles both sides, splitting any skewed key.
    """
    left_prefix = unique_column_name(rows, "_key_")
    right_prefix = unique_column_name(rows, "_fact_")
    # Project the join keys first so that the columns they are derived from need not be shuffled.
    keyed = rows.withColumns(
        {left_prefix + name: key for name, key in join_keys.items()}
    )
    conditions = [
        col(left_prefix + name).eqNullSafe(col(right_prefix + name))
        for name in join_keys
    ]
    joined = keyed.join(
        lookup.toDF(*(right_prefix + name for name in lookup.columns)), conditions, how
    )
    if how not in ("left_semi", "left_anti"):
        joined = joined.withColumns(
            {
                name: col(right_prefix + name)
                for name in lookup.columns
                if name not in join_keys
            }
        )
    return joined.drop(
        *(left_prefix + name for name in join_keys),
        *(right_prefix + name for name in lookup.columns),
    )


def split_by_bloom_filter(
    rows: DataFrame, join_keys: Mapping[str, Column], lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches of `lookup`.

    Keys match as in `join_lookup`. This keeps most texts out of the shuffle when the lookup table has few rows.
    The Bloom filter is a table of bounded size, so it becomes less selective beyond roughly ten million keys,
    but it never produces false negatives.
    """

    def compute_index_and_mask(*columns: Column | str) -> tuple[Column, Column]:
        key_hash = xxhash64(*columns)
        shifts = (
            shiftright(key_hash, 32 + 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(_BLOOM_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
        )
        return pmod(key_hash, lit(_BLOOM_FILTER_WORDS)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    index_col = unique_column_name(rows, "_word_number")
    bits_col = unique_column_name(rows, "_word_bits")
    lookup_index, lookup_mask = compute_index_and_mask(*join_keys)
    bloom_filter = lookup.groupBy(lookup_index.alias(index_col)).agg(
        bit_or(lookup_mask).alias(bits_col)
    )
    row_index, row_mask = compute_index_and_mask(*join_keys.values())
    might_match = (row_index == col(index_col)) & (
        col(bits_col).bitwiseAND(row_mask) == row_mask
    )
    return tuple(
        rows.join(broadcast(bloom_filter), might_match, how)
        for how in ("left_semi", "left_anti")
    )


def same(*names: str) -> dict[str, Column]:
    """Build `join_lookup` keys for columns that have the same name on both sides."""
    return {name: col(name) for name in names}
