"""Streaming jobs over snapshots: the quality gate on incoming files, and the season leaderboard.

Both jobs merge each batch into their stored table and need no other state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, desc, lit, struct, when

from ladderworks.catalog import query
from ladderworks.operators.gate import UPLOAD_ORDER, inspect_files
from ladderworks.operators.joins import join_groups
from ladderworks.operators.listings import MEMBER_KEY
from ladderworks.operators.ranking import first_row_per_key, top_n_per_key
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.tables import read_output, stream_table
from ladderworks.sources.workspace import resolve_output_dir
from ladderworks.streaming.runner import await_all, start_foreach_batch, write_batch

_HEALTH_SCHEMA = (
    "ladder_id bigint, files_seen bigint, files_passed bigint, "
    "last_good struct<written_at: timestamp_ntz, object_key: string, records: bigint>, failures_since bigint"
)
_QUARANTINE_SCHEMA = "ladder_id bigint, written_at timestamp_ntz, object_key string"
_LEADERBOARD_SCHEMA = "ladder_id bigint, place int, puuid string, summonerName string, peak_points bigint, peak_date date"


def validate_incoming_files(files: DataFrame, output: str) -> DataFrame:
    """Write valid files to `output/accepted`, quarantine the rest, and update each ladder's health metrics.

    Files are ordered by write time, not arrival time. A late-arriving valid file may therefore clear only some
    of a ladder's failures, so each batch recounts them from the keys in the quarantine table. The health table
    holds one small row per ladder, regardless of how many files fail.
    """
    health = KeyedTable(
        files.sparkSession, f"{output}/health", _HEALTH_SCHEMA, ["ladder_id"]
    )
    is_valid = col("first_failure").isNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.filter(is_valid).select(files.columns), f"{output}/accepted", batch_id
        )
        write_batch(
            batch.filter(~is_valid).select(*files.columns, "first_failure"),
            f"{output}/quarantine",
            batch_id,
        )
        batch_metrics = batch.select(
            "ladder_id",
            lit(1).alias("files_seen"),
            is_valid.cast("long").alias("files_passed"),
            when(is_valid, struct(*UPLOAD_ORDER, "records")).alias("last_good"),
        )
        sums = (F.sum(name).alias(name) for name in ("files_seen", "files_passed"))
        combined = (
            health.read_keys(batch_metrics)
            .drop("failures_since")
            .unionByName(batch_metrics)
        )
        totals = combined.groupBy("ladder_id").agg(
            *sums, F.max("last_good").alias("last_good")
        )
        quarantined = read_output(
            batch.sparkSession, f"{output}/quarantine", _QUARANTINE_SCHEMA
        )
        health.replace(_with_failures_since(totals, quarantined), batch_id)

    inspected = (
        inspect_files(files)
        .withColumn("records", array_size("elements").cast("long"))
        .drop("elements")
    )
    await_all(start_foreach_batch(inspected, output, "gate", process_batch))
    return health.read().select(
        "ladder_id",
        "files_seen",
        "files_passed",
        col("last_good.object_key").alias("last_good_key"),
        col("last_good.records").alias("last_good_records"),
        "failures_since",
    )


def _with_failures_since(ladders: DataFrame, quarantined: DataFrame) -> DataFrame:
    last_good = col("last_good")
    failures = join_groups(
        quarantined, ladders.select("ladder_id", last_good), ["ladder_id"]
    )
    recent_failures = failures.filter(
        last_good.isNull() | (struct(*UPLOAD_ORDER) > last_good.dropFields("records"))
    )
    counts = recent_failures.groupBy("ladder_id").agg(
        count("*").alias("failures_since")
    )
    return join_groups(ladders, counts, ["ladder_id"], "left").fillna(
        0, ["failures_since"]
    )


def maintain_leaderboard(
    snapshots: DataFrame, output: str, top_n: int = 5
) -> DataFrame:
    """Maintain each ladder's `top_n` players by peak season points in `output/leaderboard`.

    Peaks never decrease, so a player who drops off the leaderboard can only re-enter with a new row. The
    leaderboard itself is therefore the only state needed.
    """
    table = KeyedTable(
        snapshots.sparkSession,
        f"{output}/leaderboard",
        _LEADERBOARD_SCHEMA,
        ["ladder_id"],
    )
    peak_order = [desc("peak_points"), "peak_date"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = table.read_keys(batch).drop("place").unionByName(batch)
        peaks = first_row_per_key(candidates, MEMBER_KEY, [*peak_order, "summonerName"])
        table.replace(
            top_n_per_key(peaks, ["ladder_id"], [*peak_order, "puuid"], top_n), batch_id
        )

    scores = snapshots.filter(col("league_points").isNotNull()).select(
        *MEMBER_KEY,
        col("summoner_name").alias("summonerName"),
        col("league_points").alias("peak_points"),
        col("snapshot_date").alias("peak_date"),
    )
    await_all(start_foreach_batch(scores, output, "leaderboard", process_batch))
    return table.read()


@query
def stream_gated_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the quality gate on files as they arrive, and track each ladder's health and latest valid file."""
    return validate_incoming_files(
        stream_table(spark, data_dir, "snapshot_files"),
        resolve_output_dir(spark, output, "gate"),
    )


@query
def stream_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live season leaderboard of each ladder's top five players by peak points."""
    snapshots = stream_table(spark, data_dir, "player_snapshots")
    return maintain_leaderboard(
        snapshots, resolve_output_dir(spark, output, "leaderboard")
    )
