"""Import and export snapshots between JSON files and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract

from ladderworks.catalog import query
from ladderworks.operators.gate import (
    UPLOAD_ORDER,
    validate_files,
    select_record_rows,
    get_rejected_files,
    get_superseding_records,
    explode_files,
    get_unreadable_files,
)
from ladderworks.schemas import API_NAMES, COLUMN_NAMES, PLAYER_SCHEMA, SNAPSHOT_KEY
from ladderworks.sources import filesystem
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.sinks import (
    overwrite_json_lines,
    overwrite_parquet,
    write_problems,
)
from ladderworks.sources.tables import empty_dataframe, read_table
from ladderworks.sources.workspace import resolve_output_dir, materialize

_ARCHIVE_SCHEMA = (
    "ladder_id bigint, snapshot_date date, origin string, tier string, summoner_name string, puuid string, "
    "league_points bigint, rank string, wins bigint, losses bigint, written_at timestamp_ntz, object_key string"
)

# Each exported line contains the ladder ID followed by the record's fields.
_EXPORTED_LINE_PATTERN = r'(?s)^\{"ladder_id":(-?\d+),(.*)$'


def load_records(files: DataFrame, output: str) -> DataFrame:
    """Overwrite `output/records` with the records of all JSON array files; report other files as `unreadable`."""
    exploded = materialize(explode_files(files), "unpacked-files")
    write_problems(
        get_unreadable_files(exploded),
        f"{output}/unreadable",
        "first_failure",
        "Unreadable snapshot files",
    )
    records = select_record_rows(exploded).select(
        "object_key", "record_pos", *SNAPSHOT_KEY, *PLAYER_SCHEMA.names
    )
    return overwrite_parquet(records, f"{output}/records")


def merge_files(snapshots: DataFrame, files: DataFrame, output: str) -> DataFrame:
    """Merge uploaded files into `output/archive`, seeded from `snapshots`, and return the archive.

    For each ladder and day, the latest file that passes validation replaces all stored rows. Only the
    affected days are written. Invalid files are reported in `output/rejected`.
    """
    validation_results = materialize(validate_files(files), "verdicts")
    write_problems(
        get_rejected_files(validation_results),
        f"{output}/rejected",
        "first_failure",
        "Rejected uploads",
    )

    archive = KeyedTable(
        files.sparkSession,
        f"{output}/archive",
        _ARCHIVE_SCHEMA,
        SNAPSHOT_KEY,
        coarse_keys=True,
    )
    archive.seed(snapshots.withColumn("origin", lit("archive")))
    stored_file_records = archive.read().filter(col("origin") == "file")
    records = get_superseding_records(
        files, validation_results, stored_file_records, SNAPSHOT_KEY
    )
    archive.replace(
        records.withColumnsRenamed(COLUMN_NAMES).withColumn("origin", lit("file"))
    )
    return archive.read().drop(*UPLOAD_ORDER)


def export_lines(snapshots: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines export partitioned by day, then read back and return its `record`s.

    Empty input leaves the previous export in place. Each line starts with its `ladder_id`, because
    partitioning by ladder would create too many small files.
    """
    spark = snapshots.sparkSession
    records = snapshots.withColumnsRenamed(API_NAMES).select(
        *SNAPSHOT_KEY, *PLAYER_SCHEMA.names
    )
    overwrite_json_lines(records, path, "snapshot_date")

    schema = "value string, snapshot_date date"
    lines = (
        spark.read.schema(schema).text(path)
        if filesystem.exists(spark, path)
        else empty_dataframe(spark, schema)
    )
    return lines.select(
        regexp_extract("value", _EXPORTED_LINE_PATTERN, 1)
        .cast("long")
        .alias("ladder_id"),
        "snapshot_date",
        concat(lit("{"), regexp_extract("value", _EXPORTED_LINE_PATTERN, 2)).alias(
            "record"
        ),
    )


@query
def load_snapshot_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON array snapshots into one typed table, retaining records with malformed fields."""
    return load_records(
        read_table(spark, data_dir, "snapshot_files"),
        resolve_output_dir(spark, output, "load"),
    )


@query
def merge_files_into_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge valid snapshot uploads into the archive, replacing the rows for the same ladder and day."""
    return merge_files(
        read_table(spark, data_dir, "player_snapshots"),
        read_table(spark, data_dir, "snapshot_files"),
        resolve_output_dir(spark, output, "merge"),
    )


@query
def export_snapshot_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as JSON Lines, preserving nulls and non-ASCII names."""
    snapshots = read_table(spark, data_dir, "player_snapshots")
    return export_lines(
        snapshots, f"{resolve_output_dir(spark, output, 'export')}/lines"
    )
