"""Readers for landed tables, each stored under the data directory as a `<table>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ladderworks.schemas import TABLES
from ladderworks.session import SETTINGS, apply_default_settings
from ladderworks.sources import filesystem
from ladderworks.sources.layouts import COLLECTION_DAY, get_directory_path

BATCH_BYTES_SETTING = "spark.ladderworks.stream.maxBytesPerTrigger"

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landed table with its declared schema. Also applies the default `SETTINGS`, as every job starts here."""
    path = (
        get_directory_path(spark, data_dir)
        if table_name == "accounts"
        else f"{data_dir}/{table_name}.parquet"
    )
    return (
        apply_default_settings(spark, SETTINGS)
        .read.schema(TABLES[table_name])
        .parquet(path)
        .drop(COLLECTION_DAY.name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landed table as a file stream, limiting the micro-batch size regardless of the backlog."""
    path = f"{data_dir}/{table_name}.parquet"
    if filesystem.is_file(spark, path):
        # The file stream source requires a directory or glob, so pass a single file as a glob.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    reader = apply_default_settings(spark, SETTINGS).readStream.schema(
        TABLES[table_name]
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
        .drop(COLLECTION_DAY.name)
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)
