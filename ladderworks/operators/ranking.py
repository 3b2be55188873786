"""Top-N, deduplication and row numbering operators that scale to large or skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from ladderworks.functions.clock import floor_to_multiple
from ladderworks.operators.running import add_cumulative_columns, cumulative_sum
from ladderworks.sources.workspace import materialize

BLOCK_ROWS = 10_000

_NUM_SALTS = 256


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    distinct: bool = False,
) -> DataFrame:
    """Return the first `limit` rows per key, sorted by `order_by`, with a 1-based `place` column.

    With `distinct`, duplicate rows count once; `order_by` must then have no ties between distinct rows.
    """
    top_df = top_ranked_per_key(
        df, keys, order_by, limit, dense_rank if distinct else row_number
    )
    return top_df.distinct() if distinct else top_df


def top_ranked_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_fn: Callable[[], Column],
) -> DataFrame:
    """Rank each key's rows with `rank_fn` over `order_by`, and keep those whose rank (`place`) is at most `limit`.

    Spark applies the limit to each input partition before the shuffle, which mitigates skew from hot keys. This
    optimization only covers limits up to a threshold; above it, rows are first pre-filtered per salted key.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
        df = _filter_by_rank(
            salted_df, [*keys, "_salt"], order_by, limit, rank_fn
        ).drop("_salt", "place")
    return _filter_by_rank(df, keys, order_by, limit, rank_fn)


def deduplicate_sorted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate rows within small key groups. Output is sorted by `order_by`, so a later window can skip its sort."""
    window = Window.partitionBy(*keys).orderBy(
        *order_by, *df.drop(*keys, *order_by).columns
    )
    is_first = row_number().over(window) == F.rank().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted ascending by the `order_by` columns."""
    return first_row_per_key(df, keys, [desc(column) for column in order_by])


def get_superseding_rows(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key, if the key is new or the row is strictly newer than its stored rows."""
    latest_stored_df = stored_df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_held")
    )
    candidates_df = last_row_per_key(incoming_df, keys, order_by).join(
        latest_stored_df, list(keys), "left"
    )
    return candidates_df.filter(
        col("_held").isNull() | (struct(*order_by) > col("_held"))
    ).drop("_held")


def add_row_number_by_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number per key.

    The last `order_by` column must be an integer position that is unique among rows tied on the other columns,
    so that each range of positions forms a block of bounded size.
    """
    *prefix_cols, position_col = order_by
    block = struct(
        *prefix_cols, floor_to_multiple(col(position_col), BLOCK_ROWS).alias("start")
    )
    return add_cumulative_columns(
        df, keys, order_by, block, **{output_col: cumulative_sum(lit(1))}
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in ascending `order_by` order, for any distribution of values.

    Range partitions serve as the blocks. Their boundaries are sampled and can change between evaluations,
    so the partitioned data is materialized before it is counted.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    return add_cumulative_columns(
        partitioned_df,
        [],
        order_by,
        col("_range"),
        **{output_col: cumulative_sum(lit(1))},
    ).drop("_range")


def _filter_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_fn: Callable[[], Column],
) -> DataFrame:
    rank = rank_fn().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)
