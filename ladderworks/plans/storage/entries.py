"""Tables built from raw ladder entries: a compacted history and current player standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    unix_date,
)

from ladderworks.catalog import query
from ladderworks.functions.clock import epoch_micros, from_epoch_micros, seconds
from ladderworks.operators.entries import with_default_points, filter_with_player_id
from ladderworks.operators.joins import join_groups
from ladderworks.operators.listings import LISTING_ORDER, MEMBER_KEY
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.sinks import overwrite_daily_partitions
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import resolve_output_dir

_STANDINGS_SCHEMA = (
    "ladder_id bigint, puuid string, league string, league_points bigint, wins bigint, losses bigint, "
    "first_seen date, last_seen date, entry_pos bigint"
)
_ALLOWED_LATENESS_SECONDS = 24 * 3600


def compact_entries(entries: DataFrame, path: str) -> DataFrame:
    """Deduplicate `entries`, overwrite their daily partitions, and reconcile input and stored row counts per day."""
    stored = overwrite_daily_partitions(entries.distinct(), path)
    input_counts = entries.groupBy("snapshot_date").agg(count("*").alias("rows_before"))
    stored_counts = stored.groupBy("snapshot_date").agg(
        count("*").alias("rows_after"),
        count_distinct("ladder_id").alias("ladders"),
        count_if(
            col("landed_at") > col("fetched_at") + seconds(_ALLOWED_LATENESS_SECONDS)
        ).alias("late_rows"),
    )
    return input_counts.join(stored_counts, "snapshot_date", "left")


def standings_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/standings", _STANDINGS_SCHEMA, MEMBER_KEY)


def get_high_watermark(table: KeyedTable) -> int | None:
    """Return the upper bound of the last completed load, in epoch microseconds."""
    return _watermark_table(table).version()


def _watermark_table(table: KeyedTable) -> KeyedTable:
    return KeyedTable(
        table.spark, f"{table.path}_loads", "until_micros bigint", ["until_micros"]
    )


def load_standings(table: KeyedTable, entries: DataFrame, until_micros: int) -> None:
    """Upsert entries that landed between the high watermark and `until_micros` (epoch microseconds), inclusive.

    The merge is idempotent, so the watermark timestamp is reread in case more rows landed at that instant.
    The watermark advances only after the merge, so an incomplete load is reprocessed on the next run.
    """
    batch = entries.filter(col("landed_at") <= from_epoch_micros(lit(until_micros)))
    if (watermark := get_high_watermark(table)) is not None:
        if until_micros < watermark:
            return
        batch = batch.filter(col("landed_at") >= from_epoch_micros(lit(watermark)))
    day = col("snapshot_date")
    incoming = with_default_points(filter_with_player_id(batch)).withColumns(
        {"first_seen": day, "last_seen": day}
    )
    existing = table.read_keys(incoming)
    latest_listing = min_by(
        struct("league", "league_points", "wins", "losses", "last_seen", "entry_pos"),
        struct(-unix_date("last_seen"), *LISTING_ORDER),
    )
    merged = (
        existing.unionByName(incoming.select(existing.columns))
        .groupBy(*MEMBER_KEY)
        .agg(F.min("first_seen").alias("first_seen"), latest_listing.alias("listing"))
    )
    table.replace(merged.select("*", "listing.*"))
    new_watermark = table.spark.range(1, numPartitions=1).select(
        lit(until_micros).alias("until_micros")
    )
    _watermark_table(table).replace(new_watermark, until_micros)


def read_current_standings(table: KeyedTable) -> DataFrame:
    """Read the standings. `on_ladder` is derived at read time so that loads need not update every row."""
    standings = table.read().drop("entry_pos")
    latest_dates = standings.groupBy("ladder_id").agg(
        F.max("last_seen").alias("ladder_seen")
    )
    joined = join_groups(standings, latest_dates, ["ladder_id"])
    return joined.withColumn("on_ladder", col("last_seen") == col("ladder_seen")).drop(
        "ladder_seen"
    )


def compute_load_boundaries(entries: DataFrame, loads: int) -> list[int]:
    """Split the `landed_at` range into `loads` equal intervals and return their upper bounds in epoch microseconds."""
    start, end = entries.agg(
        F.min(epoch_micros("landed_at")), F.max(epoch_micros("landed_at"))
    ).first()
    return (
        []
        if start is None
        else [start + (end - start) * i // loads for i in range(1, loads + 1)]
    )


@query
def compact_entry_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the raw entries as a deduplicated table partitioned by day."""
    entries = read_table(spark, data_dir, "ladder_entries")
    return compact_entries(
        entries, f"{resolve_output_dir(spark, output, 'compact')}/entries"
    )


@query
def upsert_current_standings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert each player's latest standing per ladder, handling late and duplicate rows."""
    entries = read_table(spark, data_dir, "ladder_entries")
    table = standings_table(spark, resolve_output_dir(spark, output, "standings"))
    for until_micros in compute_load_boundaries(entries, loads=2):
        load_standings(table, entries, until_micros)
    return read_current_standings(table)
