"""Tables partitioned by day or ID range, where reads and writes touch only the partitions they need.

Writes use Spark's dynamic partition overwrite, so any tool can read the table and no stale versions accumulate.
The overwrite deletes a partition before moving in its replacement, so a failure in between would lose the
unchanged rows. Each write therefore stages all rows of the affected partitions and records a start marker first.
Until it commits, those partitions are read from staging, and the next write completes it before proceeding.

A full partition rewrite stages files in their final layout. One file per partition goes through the overwrite,
which deletes the old contents, and the remaining files are moved in without being read.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, expr, lit
from pyspark.sql.types import StructType

from ladderworks.functions.documents import KEEP_NULLS
from ladderworks.operators.joins import join_groups
from ladderworks.session import preferring
from ladderworks.sources import filesystem
from ladderworks.sources.metrics import observe_metrics

# Spark's partition directory value for null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Concurrent writers keep one file open per partition, avoiding a sort. Small row groups limit their buffer memory.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_SMALL_BLOCK_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}

# Staging tasks also compute the rows, so limit their combined write buffers to that of a single default writer.
_STAGING_WRITE_OPTIONS = {"parquet.block.size": str(4 * 1024 * 1024)}


class Partitioning(NamedTuple):
    """A partition spec for `name=value` directories. `sql` derives the value, a date or integer, from the keys."""

    name: str
    sql: str

    @classmethod
    def by_range(cls, column: str, width: int) -> "Partitioning":
        return cls(f"first_{column}", f"{column} - pmod({column}, {width})")

    def label(self) -> Column:
        """Return each row's partition value as it appears in the directory name."""
        return coalesce(expr(self.sql).cast("string"), lit(_NULL_PARTITION))


BY_DAY = Partitioning("snapshot_date", "snapshot_date")


class _WritePlan(NamedTuple):
    """A plan to overwrite `partitions` with the rows at the `staged` paths, then move in the `ready` files."""

    number: int = 0
    partitions: Sequence[str] = ()
    staged: Sequence[str] = ()
    ready: Sequence[str] = ()


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table where each write replaces all rows for the incoming keys. Supports one writer at a time.

    Disabling `rebalance` avoids the shuffle and sort in bulk writes, at the cost of one file per task and
    partition. `compression` sets the codec for output files.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    partitioning: Partitioning
    file_format: str = "parquet"
    rebalance: bool = True
    compression: str | None = None

    def writes(self) -> int:
        """Return the number of writes, including any pending one, or 0 for a new table."""
        return max(self._note("begun").number, self._note("done").number)

    def partitions(self) -> list[str]:
        """List all partition values, including those of a pending write, without reading any data files."""
        return sorted({*self._folders(), *self._unfinished().partitions})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are not listed or opened."""
        existing_partitions = self._folders()
        pending_write = self._unfinished()
        requested = (
            {*existing_partitions, *pending_write.partitions}
            if partitions is None
            else set(partitions)
        )
        df = self._load(
            [
                *map(
                    self._folder,
                    sorted(
                        requested.intersection(existing_partitions)
                        - set(pending_write.partitions)
                    ),
                )
            ]
        )
        if pending_partitions := requested.intersection(pending_write.partitions):
            return df.union(
                self._rows_of(pending_write).filter(
                    self.partitioning.label().isin(pending_partitions)
                )
            )
        return df

    def replace(self, df: DataFrame) -> list[str]:
        """Upsert `df`, replacing all existing rows with matching keys, and return the affected partitions."""
        write_number = self.finish() + 1
        if write_number == 1 and not self._folders():
            partitions = self._overwrite(df)
            self._take_note("done", _WritePlan(write_number))
            return partitions
        partitions = self._stage(df, "incoming")
        staged_paths = ["incoming"]
        if existing_partitions := set(partitions).intersection(self._folders()):
            incoming_keys_df = self._staged(staged_paths).select(*self.keys).distinct()
            self._stage(
                join_groups(
                    self.read(existing_partitions),
                    incoming_keys_df,
                    self.keys,
                    "left_anti",
                ),
                "carried",
            )
            staged_paths.append("carried")
        if partitions:
            self._take_note("begun", _WritePlan(write_number, partitions, staged_paths))
            self.finish()
        return partitions

    def rewrite(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite `partitions` with `df`, leaving no staged copy of their previous contents.

        Rows are written without a shuffle. If `df` is derived from this table, call `finish` to complete any
        interrupted write before reading it.
        """
        write_number = self.finish() + 1
        staged_paths, files_to_move = [], []
        for partition in self._stage(df, "incoming", in_folders=True):
            partition_dir = f"{self.partitioning.name}={partition}"
            file_sizes = filesystem.get_file_sizes(
                self.spark, f"{self.path}/_staged/incoming/{partition_dir}", "part-*"
            )
            smallest_file, *other_files = sorted(file_sizes, key=file_sizes.get)
            staged_paths.append(f"incoming/{partition_dir}/{smallest_file}")
            files_to_move += [f"{partition_dir}/{name}" for name in other_files]
        if filesystem.exists(self.spark, f"{self.path}/_staged/carried"):
            self._stage(df.limit(0), "carried")
        self._take_note(
            "begun", _WritePlan(write_number, partitions, staged_paths, files_to_move)
        )
        self.finish()

    def finish(self) -> int:
        """Commit the pending write, if any, and return the total number of writes."""
        plan = self._unfinished()
        if plan.number:
            moved_files, pending_files = self._progress(plan)
            # A moved file means the overwrite already completed; rerunning it would delete that file.
            if not moved_files:
                staged_df = self._staged(plan.staged)
                for empty_partition in set(plan.partitions) - set(
                    self._overwrite(staged_df)
                ):
                    self._save(
                        staged_df.drop(self.partitioning.name).limit(0),
                        self._folder(empty_partition),
                    )
            for file in pending_files:
                filesystem.move(
                    self.spark,
                    f"{self.path}/_staged/incoming/{file}",
                    f"{self.path}/{file}",
                )
            self._take_note("done", _WritePlan(plan.number))
        return self.writes()

    def _progress(self, plan: _WritePlan) -> tuple[list[str], list[str]]:
        """Split the plan's `ready` files into those already moved into the table and those still pending."""
        partition_dirs = {file.partition("/")[0] for file in plan.ready}
        existing_files = {
            f"{partition_dir}/{name}"
            for partition_dir in partition_dirs
            for name in filesystem.list_child_names(
                self.spark, f"{self.path}/{partition_dir}"
            )
        }
        return sorted(existing_files.intersection(plan.ready)), sorted(
            set(plan.ready) - existing_files
        )

    def _rows_of(self, plan: _WritePlan) -> DataFrame:
        """Read all rows of a pending write, from both staged and already moved files."""
        moved_files, pending_files = self._progress(plan)
        staged_df = self._staged(
            [*plan.staged, *(f"incoming/{file}" for file in pending_files)]
        )
        return staged_df.union(
            self._load([f"{self.path}/{file}" for file in moved_files])
        )

    def _stage(self, df: DataFrame, name: str, in_folders: bool = False) -> list[str]:
        path = f"{self.path}/_staged/{name}"
        df, observation = observe_metrics(
            df.select(self._columns()),
            partitions=collect_set(self.partitioning.label()),
        )
        if in_folders:
            partition_col, partition_expr = self.partitioning
            df = df.withColumn(partition_col, expr(partition_expr))
            with preferring(self.spark, _CONCURRENT_WRITER_SETTINGS):
                self._save(
                    df,
                    path,
                    partition_col,
                    partitionOverwriteMode="static",
                    **_STAGING_WRITE_OPTIONS,
                )
        else:
            self._save(df, path)
        return sorted(observation.get["partitions"])

    def _overwrite(self, df: DataFrame) -> list[str]:
        """Overwrite the partitions present in `df` and return their values.

        Rebalancing evens out file sizes by coalescing small partitions into one task and splitting large ones.
        """
        partition_col, partition_expr = self.partitioning
        df = df.select(self._columns()).withColumn(partition_col, expr(partition_expr))
        if self.rebalance:
            df = df.hint("rebalance", partition_col)
            spark_conf = {}
            options = {}
        else:
            spark_conf = _CONCURRENT_WRITER_SETTINGS
            options = _SMALL_BLOCK_OPTIONS
        df, observation = observe_metrics(
            df, partitions=collect_set(self.partitioning.label())
        )
        with preferring(self.spark, spark_conf):
            self._save(
                df,
                self.path,
                partitionBy=partition_col,
                partitionOverwriteMode="dynamic",
                **options,
            )
        return sorted(observation.get["partitions"])

    def _save(
        self, df: DataFrame, path: str, *partition_cols: str, **options: str
    ) -> None:
        codec_options = {"compression": self.compression} if self.compression else {}
        df.write.partitionBy(*partition_cols).save(
            path,
            self.file_format,
            "overwrite",
            **KEEP_NULLS,
            **codec_options,
            **options,
        )

    def _load(self, paths: list[str], base_path: str | None = None) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=base_path or self.path
        )
        return df.select(self._columns())

    def _staged(self, names: Sequence[str]) -> DataFrame:
        return self._load(
            [f"{self.path}/_staged/{name}" for name in names], f"{self.path}/_staged"
        )

    def _columns(self) -> list[str]:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        ).names

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"

    def _folders(self) -> list[str]:
        prefix = f"{self.partitioning.name}="
        return [
            name.removeprefix(prefix)
            for name in filesystem.list_child_names(self.spark, self.path, f"{prefix}*")
        ]

    def _unfinished(self) -> _WritePlan:
        plan = self._note("begun")
        return plan if plan.number > self._note("done").number else _WritePlan()

    def _note(self, marker: str) -> _WritePlan:
        """Read a marker file. A truncated marker is treated as missing, which is safe for both `_begun` and `_done`."""
        try:
            return _WritePlan(
                *json.loads(filesystem.read_bytes(self.spark, f"{self.path}/_{marker}"))
            )
        except ValueError:
            return _WritePlan()

    def _take_note(self, marker: str, plan: _WritePlan) -> None:
        filesystem.write_bytes(
            self.spark, f"{self.path}/_{marker}", json.dumps(plan).encode()
        )
