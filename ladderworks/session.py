"""Spark settings required by the jobs, and a session builder for the CLI."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single value can be a multi-megabyte document, and each batch is held entirely in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Keep the last value of a duplicate JSON key. Otherwise Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Text takes many times its original size in memory during processing, so keep Arrow batches small.
_WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def build_session(app_name: str = "ladderworks") -> SparkSession:
    """Return the active session, or a new one with the Spark UI disabled, with `SETTINGS` applied as defaults."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return apply_default_settings(
        SparkSession.getActiveSession() or builder.getOrCreate(), SETTINGS
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Override Spark's defaults, preserving any value set by the cluster, spark-submit or the user."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like `apply_default_settings`, but only for jobs started inside the `with` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def configure_python_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers and extend PYTHONPATH so local workers can import this package."""
    environment = apply_default_settings(
        spark, SETTINGS | _WORKER_SETTINGS
    ).sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
