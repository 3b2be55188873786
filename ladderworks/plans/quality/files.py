"""Content checks on snapshot files: JSON Lines validation and schema drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StringType

from ladderworks.catalog import query
from ladderworks.functions.documents import json_type
from ladderworks.operators.gate import classify_lines, decode_files
from ladderworks.operators.joins import join_groups
from ladderworks.schemas import PLAYER_SCHEMA
from ladderworks.sources.sinks import overwrite_parquet, write_problems
from ladderworks.sources.tables import read_table
from ladderworks.sources.workspace import resolve_output_dir, materialize

_LINE_CLASSES = ("blank", "not_json", "no_puuid", "valid")
_INVALID_LINE_CLASSES = ("not_json", "no_puuid")


def validate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write valid lines to `output/records` and invalid lines to `output/quarantine`; return per-file results.

    A file passes if it has at least one valid line and no invalid lines. Lines are validated independently,
    so a file of any size is distributed across the cluster.
    """
    is_invalid = col("line_class").isin(*_INVALID_LINE_CLASSES)
    pruned_lines = classify_lines(lines).withColumn(
        "line_text", when(is_invalid, col("line_text"))
    )
    classified = materialize(pruned_lines, "classified-lines")
    valid_lines = classified.filter(col("line_class") == "valid")
    overwrite_parquet(valid_lines.drop("line_class", "line_text"), f"{output}/records")
    invalid_lines = (
        classified.filter(is_invalid)
        .drop(*PLAYER_SCHEMA.names)
        .withColumnRenamed("line_class", "reason")
    )
    write_problems(
        invalid_lines, f"{output}/quarantine", "reason", "Bad snapshot lines"
    )

    file_results = classified.groupBy("object_key").agg(
        count("*").alias("lines"),
        *(count_if(col("line_class") == name).alias(name) for name in _LINE_CLASSES),
        F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
    )
    return file_results.withColumn(
        "passed", col("first_bad_line").isNull() & (col("valid") > 0)
    )


def observed_fields(files: DataFrame) -> DataFrame:
    """Return the daily frequency of each observed field and JSON type, and whether it matches the schema."""
    as_maps = col("elements").try_cast("array<map<string,variant>>")
    objects = decode_files(files).select(
        "snapshot_date", "object_key", explode(as_maps).alias("record")
    )
    fields = objects.filter(col("record").isNotNull()).select(
        "snapshot_date",
        "object_key",
        posexplode_outer("record").alias("field_pos", "field", "value"),
    )
    keys = ["snapshot_date", "field", "json_type"]
    # Count each object once: at its first key, or at the null row emitted for an empty object.
    file_counts = (
        fields.withColumn("json_type", json_type(col("value")))
        .groupBy(*keys, "object_key")
        .agg(
            count("*").alias("records"),
            count_if(coalesce("field_pos", lit(0)) == 0).alias("objects"),
        )
    )
    daily_counts = file_counts.groupBy(keys).agg(
        F.sum("records").alias("records"),
        count("*").alias("files"),
        F.sum("objects").alias("objects"),
    )
    daily_counts = materialize(daily_counts, "observed-fields")
    totals = daily_counts.groupBy("snapshot_date").agg(
        F.sum("objects").alias("objects")
    )

    declared_types = [
        "string" if field.dataType == StringType() else "number"
        for field in PLAYER_SCHEMA
    ]
    type_map = map_from_arrays(lit(PLAYER_SCHEMA.names), lit(declared_types))
    is_expected = col("field").isin(PLAYER_SCHEMA.names) & col("json_type").isin(
        "null", type_map[col("field")]
    )
    observed = join_groups(
        daily_counts.filter(col("field").isNotNull()).drop("objects"),
        totals,
        ["snapshot_date"],
    )
    return observed.withColumns(
        {"share": col("records") / col("objects"), "expected": is_expected}
    ).drop("objects")


@query
def validate_snapshot_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every line of the JSON Lines snapshots and quarantine invalid lines."""
    return validate_lines(
        read_table(spark, data_dir, "snapshot_lines"),
        resolve_output_dir(spark, output, "lines"),
    )


@query
def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in each day's snapshot files and flag those not declared in the schema."""
    return observed_fields(read_table(spark, data_dir, "snapshot_files"))
