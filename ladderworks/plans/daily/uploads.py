"""Publish uploads incrementally, so that an invalid file never overwrites a ladder's players."""

from pyspark.sql import DataFrame, SparkSession

from ladderworks.catalog import query
from ladderworks.operators.gate import (
    validate_files,
    get_rejected_files,
    get_superseding_records,
)
from ladderworks.operators.summaries import process_players
from ladderworks.schemas import PROCESSED_PLAYER_SCHEMA
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.sinks import write_problems
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import resolve_output_dir, materialize

_PLAYERS_SCHEMA = f"ladder_id bigint, object_key string, written_at timestamp_ntz, {PROCESSED_PLAYER_SCHEMA}"


def publish_uploads(files_df: DataFrame, output: str) -> DataFrame:
    """Replace each ladder's players in `output/players` with those from its latest valid file, and return the table.

    Each row records its source upload, so stale or duplicate deliveries have no effect.
    Files that fail validation are listed in `output/rejected`.
    """
    table = KeyedTable(
        files_df.sparkSession, f"{output}/players", _PLAYERS_SCHEMA, ["ladder_id"]
    )
    validation_df = materialize(validate_files(files_df), "verdicts")
    write_problems(
        get_rejected_files(validation_df),
        f"{output}/rejected",
        "first_failure",
        "Rejected uploads",
    )
    records_df = get_superseding_records(
        files_df, validation_df, table.read(), ["ladder_id"]
    )
    table.replace(process_players(records_df, "ladder_id", "object_key", "written_at"))
    return table.read().drop("written_at")


@query
def publish_last_good_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the processed players from each ladder's latest upload that passed validation."""
    return publish_uploads(
        read_table(spark, data_dir, "snapshot_files"),
        resolve_output_dir(spark, output, "uploads"),
    )
