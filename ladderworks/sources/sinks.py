"""Writers that overwrite published outputs. The Parquet and CSV writers return the data read back from storage."""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import collect_set, count

from ladderworks.functions.documents import KEEP_NULLS
from ladderworks.sources.metrics import observe_metrics

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

# Escape quotes by doubling them, as other tools expect. Null is written as an empty field, an empty string as "".
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_daily_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the `snapshot_date` partitions present in `df`, leaving all others unchanged.

    Rebalancing evens out file sizes by coalescing small partitions into one task and splitting large ones.
    """
    writer = df.hint("rebalance", "snapshot_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="snapshot_date")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_csv(
    report_df: DataFrame, path: str, is_materialized: bool = False
) -> DataFrame:
    """Write a single CSV file with a header. The write runs in one task, so use this only for aggregates.

    A shuffle keeps upstream computation out of that task. It is skipped when `is_materialized` is true.
    """
    (
        report_df.coalesce(1) if is_materialized else report_df.repartition(1)
    ).write.options(**_CSV_OPTIONS).csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    # The reader parses "" as null unless `nullValue` is set to something else.
    reader = report_df.sparkSession.read.schema(report_df.schema).options(
        **_CSV_OPTIONS
    )
    return reader.csv(path, multiLine=True, nullValue="\0null", mode="FAILFAST")


def overwrite_json_lines(df: DataFrame, path: str, *partition_cols: str) -> bool:
    """Write UTF-8 JSON Lines, preserving nulls. If `df` is empty, keep the existing files and return False."""
    if df.isEmpty():
        log.warning("Nothing to write; %s stays as it is.", path)
        return False
    writer = df.hint("rebalance", *partition_cols).write.options(
        **KEEP_NULLS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_cols).json(path, mode="overwrite")
    return True


def write_problems(
    problems_df: DataFrame, path: str, category_col: str, log_prefix: str
) -> DataFrame:
    """Overwrite a table of problems and, if there are any, log their count and the distinct `category_col` values."""
    problems_df, observation = observe_metrics(
        problems_df, count=count("*"), kinds=collect_set(category_col)
    )
    written_df = overwrite_parquet(problems_df, path)
    if observation.get["count"]:
        log.warning(
            "%s: %d (%s). See %s",
            log_prefix,
            observation.get["count"],
            ", ".join(sorted(observation.get["kinds"])),
            path,
        )
    return written_df


def print_preview(
    title: str,
    report_df: DataFrame,
    preview_rows: Sequence[Row],
    with_schema: bool = False,
) -> None:
    """Print `preview_rows` as a table of the report's columns. Uses stderr to keep stdout free for the caller."""
    cells = [
        report_df.columns,
        *([str(row[name]) for name in report_df.columns] for row in preview_rows),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in cells]
    print(
        title,
        *([report_df.schema.treeString()] if with_schema else []),
        *lines,
        sep="\n",
        file=sys.stderr
    )
