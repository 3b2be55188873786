"""Standalone quality gate checks. The gate reports only a file's first failure; these expose all failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ladderworks.catalog import query
from ladderworks.operators.gate import (
    file_size,
    inspect_parts,
    aggregate_part_results,
    finalize_validation,
)
from ladderworks.rules import MIN_SNAPSHOT_BYTES
from ladderworks.sources.folders import get_expected_file_sizes
from ladderworks.sources.tables import read_table
from ladderworks.sources.uploads import read_uploads, uploaded_parts, uploads_folder


def _validate_uploads(
    spark: SparkSession, data_dir: str, *failure_reasons: str
) -> DataFrame:
    """Validate every upload regardless of size. Only `failure_reasons` set `passed` to false."""
    results = aggregate_part_results(
        inspect_parts(read_uploads(spark, data_dir)), min_bytes=0
    )
    return results.withColumn(
        "passed", ~col("first_failure").isin(*failure_reasons).eqNullSafe(True)
    )


def _get_upload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload sizes. For a folder source, look up only the expected files, without opening them."""
    if folder := uploads_folder(spark, data_dir):
        return get_expected_file_sizes(
            read_table(spark, data_dir, "expected_snapshots"), folder
        )
    return read_table(spark, data_dir, "snapshot_files").select(
        "object_key", file_size().alias("size_bytes")
    )


@query
def check_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each expected snapshot file exists, without reading its contents."""
    uploaded = _get_upload_sizes(spark, data_dir).select(
        "object_key", lit(True).alias("passed")
    )
    expected = read_table(spark, data_dir, "expected_snapshots").select("object_key")
    return expected.join(uploaded, "object_key", "left").fillna(False)


@query
def check_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file in the table, or each expected file in a folder, is at least 10 bytes."""
    return _get_upload_sizes(spark, data_dir).withColumn(
        "passed", col("size_bytes") >= MIN_SNAPSHOT_BYTES
    )


@query
def check_json_parses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored file is valid UTF-8 JSON."""
    return _validate_uploads(spark, data_dir, "not_json").select("object_key", "passed")


@query
def check_nonempty_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored file is a non-empty array, and report its element count."""
    is_empty_list = (col("first_failure") == "not_a_list") & (col("records") == 0)
    record_count = when(col("passed") | is_empty_list, col("records")).alias("records")
    return _validate_uploads(spark, data_dir, "not_json", "not_a_list").select(
        "object_key", record_count, "passed"
    )


@query
def check_first_record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored file's first element is an object containing the player ID."""
    return _validate_uploads(
        spark, data_dir, "not_json", "not_a_list", "no_puuid"
    ).select("object_key", "passed")


@query
def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result for every stored file, including unexpected files."""
    results = finalize_validation(
        aggregate_part_results(inspect_parts(uploaded_parts(spark, data_dir)))
    )
    return results.select("object_key", "passed", "first_failure", "records")
