"""Upserts on plain files.

Plain Parquet and JSON do not support MERGE, and an in-place overwrite loses the table if the job fails midway.
Each upsert is therefore written as a delta: a new versioned directory containing only the keys it replaces.
A delta is committed once Spark writes its `_SUCCESS` marker, so writes are atomic for readers, and their
cost scales with the size of the delta rather than the size of the table.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from ladderworks.functions.documents import KEEP_NULLS
from ladderworks.operators.joins import join_groups
from ladderworks.sources import filesystem
from ladderworks.sources.tables import empty_dataframe
from ladderworks.sources.workspace import materialize

_WRITE_OPTIONS = {
    **KEEP_NULLS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class _Version(NamedTuple):
    number: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.number:020d}-{self.kind}"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table where each write replaces all rows for the incoming keys. Supports one writer at a time.

    After `max_changes` deltas, the next write compacts the table into a full version to keep reads fast.
    Directories older than the latest full version are never read again and may be expired.

    Set `coarse_keys` for low-cardinality keys, such as ladder and day. Reads then materialize the changed keys
    first, so Spark knows their size and broadcasts them instead of shuffling the whole table.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    file_format: str = "parquet"
    max_changes: int = 16
    coarse_keys: bool = False

    def version(self) -> int | None:
        """Return the latest committed version number, or None for a new table."""
        versions = self._live_versions()
        return versions[-1].number if versions else None

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        return self._overlay([self._load(version) for version in self._live_versions()])

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in `df`."""
        return join_groups(
            self.read(), df.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from `df`, filling missing columns with null. No-op if it has already been written."""
        self.replace(
            empty_dataframe(self.spark, self.schema).unionByName(
                df, allowMissingColumns=True
            ),
            number=0,
        )

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert `df`, replacing all existing rows with matching keys.

        `number` is the version number, such as a streaming batch ID, and must increase with each write.
        A write at or below the current version is treated as a replay and skipped.
        """
        versions = self._live_versions()
        if number is None:
            number = versions[-1].number + 1 if versions else 0
        elif number < 0:
            raise ValueError(f"Writes are numbered from 0, not {number}.")
        elif versions and number <= versions[-1].number:
            return
        df = df.select(empty_dataframe(self.spark, self.schema).columns)
        if 0 < len(versions) <= self.max_changes:
            new_version = _Version(number, "change")
        else:
            new_version = _Version(number, "full")
            df = self._overlay([*map(self._load, versions), df])
        writer = df.write.format(self.file_format).options(**_WRITE_OPTIONS)
        writer.save(f"{self.path}/{new_version.name}", mode="overwrite")

    def _live_versions(self) -> list[_Version]:
        """Return the latest committed full version and the committed deltas after it, oldest first."""
        versions = []
        for name in sorted(
            filesystem.list_child_names(self.spark, self.path), reverse=True
        ):
            match = re.fullmatch(r"(\d{20})-(full|change)", name)
            if match and filesystem.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                versions.append(_Version(int(match[1]), match[2]))
                if versions[-1].kind == "full":
                    break
        return versions[::-1]

    def _load(self, version: _Version) -> DataFrame:
        return self.spark.read.load(
            f"{self.path}/{version.name}", self.file_format, self.schema
        )

    def _overlay(self, version_dfs: list[DataFrame]) -> DataFrame:
        """Merge versions, taking each key's rows from the latest version that contains the key."""
        if len(version_dfs) <= 1:
            return (
                version_dfs[0]
                if version_dfs
                else empty_dataframe(self.spark, self.schema)
            )
        base_df, *delta_dfs = [
            df.withColumn("_layer", lit(index)) for index, df in enumerate(version_dfs)
        ]
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        latest_version_df = changes_df.groupBy(*self.keys).agg(
            F.max("_layer").alias("_newest")
        )
        if self.coarse_keys:
            latest_version_df = materialize(latest_version_df, "changed-keys")
        joined_df = join_groups(
            base_df.unionByName(changes_df), latest_version_df, self.keys, "left"
        )
        return joined_df.filter(col("_layer") == coalesce("_newest", lit(0))).drop(
            "_layer", "_newest"
        )
