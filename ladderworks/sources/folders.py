"""Read directories of JSON snapshot files into the parts format defined in `json_parts`.

A file's `object_key` is its path relative to the directory. Each file is parsed as a single JSON document, or as
JSON Lines if its name indicates that or its first line is a complete non-array value. A compressed file is
decompressed by one task and parsed in parallel.

File discovery (`file_search`) and reads run on the executors. If `can_look_up_files` is false, Spark lists and
scans the entire directory instead. This yields the same parts, but a corrupt compressed file fails the job.
"""

import logging
import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_replace,
    replace,
    sequence,
    substr,
    transform,
    url_decode,
    when,
)

from ladderworks.sources import filesystem
from ladderworks.sources.file_search import Location, look_up_files, walk_files
from ladderworks.sources.json_parts import (
    PARTS,
    RANGE_BYTES,
    cut_ranges,
    save_ranges,
    scan_ranges,
    whole_files,
)
from ladderworks.sources.json_scan import LINES, Split
from ladderworks.sources.metrics import observe_metrics
from ladderworks.sources.tables import empty_dataframe
from ladderworks.sources.workspace import materialize

log = logging.getLogger(__name__)

FILE_LOOKUP_SETTING = "spark.ladderworks.lookUpFiles"
SPLIT_BYTES = 2**26

# Matches the names of Spark's output part files.
_PART_FILE_PATTERN = r"(^|/)part-\d{5,}-[0-9a-f-]{36}[^/]*$"

# File name patterns for JSON Lines (including Spark's JSON output) and for compressed files.
_JSON_LINES_PATTERN = (
    r"(\.jsonl|\.ndjson|part-\d{5,}-[0-9a-f-]{36}[^/]*\.json)(\.gz|\.bz2|\.zst)?$"
)
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst)$"

# Hadoop URI schemes that have an Arrow filesystem implementation.
_ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")
_READ_BYTES = 2**22

# Arrow's messages for truncated or corrupt compressed data. I/O failures raise the same exception type.
_CORRUPTION_ERROR_PATTERN = re.compile(
    "Truncated compressed stream|inflate failed|decompress failed"
)


def read_snapshot_folder(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read a single file, or all files under a directory, as parts. A missing path yields an empty DataFrame.

    Part files, such as those from `write_array_files`, use their directory as the key and form a single snapshot.
    Part files directly under `folder` get the key ".".
    """
    if not filesystem.exists(spark, folder):
        return empty_dataframe(spark, PARTS)
    if not can_look_up_files(spark, folder):
        return _scan_folder(spark, folder, None, range_bytes)
    location = _get_base_location(spark, folder)
    if filesystem.is_file(spark, folder):
        file_name = filesystem.absolute_path(spark, folder).rpartition("/")[2]
        files_df = look_up_files(
            spark.range(1).select(lit(file_name).alias("object_key")), location
        )
    else:
        files_df = walk_files(spark, location)
    return _read_files(
        _with_object_keys(files_df), location, 0, range_bytes, SPLIT_BYTES
    )


def read_expected_files(
    expected_df: DataFrame,
    folder: str,
    min_bytes: int = 0,
    range_bytes: int = RANGE_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the files and directories in `expected_df.object_key` as parts, without listing or opening any others.

    Snapshots smaller than `min_bytes` are not opened either: each of their files yields one part with no content.
    If `can_look_up_files` is false, the entire directory is scanned and then filtered to the expected snapshots.
    """
    spark = expected_df.sparkSession
    if can_look_up_files(spark, folder):
        location = _get_base_location(spark, folder)
        return _read_files(
            look_up_files(expected_df, location),
            location,
            min_bytes,
            range_bytes,
            split_bytes,
        )
    if filesystem.exists(spark, folder):
        return _scan_folder(spark, folder, expected_df, range_bytes)
    return empty_dataframe(spark, PARTS)


def get_expected_file_sizes(expected_df: DataFrame, folder: str) -> DataFrame:
    """Return `object_key` and `size_bytes` for each expected snapshot that exists, without opening any files."""
    spark = expected_df.sparkSession
    if can_look_up_files(spark, folder):
        files_df = look_up_files(expected_df, _get_base_location(spark, folder))
    elif filesystem.exists(spark, folder):
        scan_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        listed_df = filesystem.list_input_files(scan_df).select("uri", lit(0))
        sizes_df = scan_df.select("_metadata.file_path", "length").union(listed_df)
        files_df = _with_object_keys(
            _with_relative_paths(sizes_df.toDF("path", "size_bytes"), folder),
            expected_df,
        )
    else:
        files_df = empty_dataframe(spark, PARTS)
    return files_df.groupBy("object_key").agg(F.sum("size_bytes").alias("size_bytes"))


def can_look_up_files(spark: SparkSession, folder: str) -> bool:
    """Return whether file lookup is enabled for the session and Arrow can access the directory."""
    is_enabled = spark.conf.get(FILE_LOOKUP_SETTING, "true").lower() == "true"
    if (
        not is_enabled
        or filesystem.qualified_uri(spark, folder).partition(":")[0]
        not in _ARROW_SCHEMES
    ):
        return False
    try:
        fs, root = _get_base_location(spark, folder).open()
        fs.get_file_info(root)
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Spark lists and reads all of %s, as Arrow cannot reach it: %s",
            folder,
            error,
        )
        return False
    return True


def _read_files(
    files_df: DataFrame,
    location: Location,
    min_bytes: int,
    range_bytes: int,
    split_bytes: int,
) -> DataFrame:
    size = col("size_bytes")
    is_compressed = col("path").rlike(_COMPRESSED_FILE_PATTERN)
    snapshot_size = F.sum(when(is_compressed, min_bytes).otherwise(size)).over(
        Window.partitionBy("object_key")
    )
    files_df = files_df.withColumn(
        "is_read", (size > 0) & (snapshot_size >= min_bytes) if min_bytes else size > 0
    )
    files_df, observation = observe_metrics(
        files_df, files=count("*"), size=F.sum(size)
    )
    files_df = materialize(files_df, "found-files")

    offsets = sequence(
        lit(0), when(is_compressed, 0).otherwise(size - 1), lit(split_bytes)
    )
    splits_df = files_df.filter("is_read").select(
        "object_key", "path", size, explode(offsets).alias("start")
    )
    min_partitions = (
        min(
            observation.get["files"],
            files_df.sparkSession.sparkContext.defaultParallelism,
        )
        or 1
    )
    splits_df = splits_df.repartition(
        max(min_partitions, math.ceil((observation.get["size"] or 0) / SPLIT_BYTES))
    )
    ranges_df = scan_ranges(
        splits_df, partial(_read_splits, location, split_bytes), range_bytes
    )
    skipped_df = files_df.filter(~col("is_read")).withColumn(
        "content", when(size == 0, lit(b""))
    )
    return cut_ranges(save_ranges(ranges_df)).union(
        whole_files(skipped_df, col("path"), size)
    )


def _scan_folder(
    spark: SparkSession, folder: str, expected_df: DataFrame | None, range_bytes: int
) -> DataFrame:
    """Read a directory with Spark's text reader. The scan skips empty files, so they are added from the listing."""
    has_jsonl_name = col("_metadata.file_name").rlike(_JSON_LINES_PATTERN)
    # Spark's text reader splits a file across tasks at a separator, and every record has a closing brace.
    documents_df, lines_df = (
        spark.read.text(folder, lineSep=separator, recursiveFileLookup=True)
        for separator in "}\n"
    )
    fragments_df = _select_fragments(documents_df.filter(~has_jsonl_name), b"}").union(
        _select_fragments(lines_df.filter(has_jsonl_name), b"\n")
    )
    listed_df = _with_object_keys(
        _with_relative_paths(
            filesystem.list_input_files(documents_df).toDF("path"), folder
        ),
        expected_df,
    )
    ranges_df = _with_relative_paths(
        scan_ranges(fragments_df, _group_fragments_by_split, range_bytes), folder
    ).drop("object_key")
    ranges_df = (
        _with_object_keys(ranges_df)
        if expected_df is None
        else ranges_df.join(materialize(listed_df, "expected-files"), "path")
    )
    ranges_df = save_ranges(ranges_df)

    empty_files_df = listed_df.join(
        ranges_df.filter("is_start").select("path"), "path", "left_anti"
    ).withColumn("content", lit(b""))
    return cut_ranges(ranges_df).union(whole_files(empty_files_df, col("path"), lit(0)))


def _get_base_dir(spark: SparkSession, folder: str) -> str:
    """Return the base directory for object keys: `folder` itself, or its parent if it is a file."""
    return f"{folder}/.." if filesystem.is_file(spark, folder) else folder


def _get_base_location(spark: SparkSession, folder: str) -> Location:
    return Location.of(
        spark, filesystem.qualified_uri(spark, _get_base_dir(spark, folder))
    )


def _infer_layout(path: str) -> str | None:
    return LINES if re.search(_JSON_LINES_PATTERN, path) else None


def _with_relative_paths(files_df: DataFrame, folder: str) -> DataFrame:
    """Convert the URI in the `path` column to a path relative to `folder`."""
    root = filesystem.absolute_path(
        files_df.sparkSession, _get_base_dir(files_df.sparkSession, folder)
    )
    encoded_path = regexp_replace("path", r"^[^:/]+:(//[^/]*)?", "")
    relative_path = substr(
        url_decode(replace(encoded_path, lit("+"), lit("%2B"))),
        lit(len(root.rstrip("/")) + 2),
    )
    return files_df.withColumn("path", relative_path)


def _with_object_keys(
    files_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Derive `object_key` from the path, or emit a row per `expected_df` key matching the file or an ancestor."""
    if expected_df is None:
        object_key = regexp_replace("path", _PART_FILE_PATTERN, "")
        return files_df.withColumn(
            "object_key", when(object_key == "", ".").otherwise(object_key)
        )
    depths = sequence(lit(1), array_size(F.split("path", "/")))
    prefixes = transform(
        depths, lambda depth: call_function("substring_index", "path", lit("/"), depth)
    )
    return files_df.withColumn("object_key", explode(prefixes)).join(
        expected_df, "object_key", "left_semi"
    )


def _select_fragments(scan_df: DataFrame, separator: bytes) -> DataFrame:
    metadata_cols = (
        f"_metadata.{name}"
        for name in ("file_path", "file_block_start", "file_block_length", "file_size")
    )
    return scan_df.select(
        concat(lit(separator), col("value").cast("binary")).alias("fragment"),
        *metadata_cols,
    )


def _group_fragments_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterable[bytes]]]:
    """Group fragments by input split. Relies on each task reading its splits sequentially, with fragments in order."""

    def iter_split_chunks() -> Iterator[tuple[tuple, bytes]]:
        for fragments, *metadata_cols in (
            batch.columns for batch in batches if len(batch)
        ):
            is_boundary = pc.or_(
                *(pc.not_equal(column[1:], column[:-1]) for column in metadata_cols[:2])
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(fragments)]
            ):
                split_fragments = pa.ListArray.from_arrays([start, end], fragments)
                yield tuple(
                    column[start].as_py() for column in metadata_cols
                ), pc.binary_join(split_fragments, b"")[0].as_py()

    for (uri, start, length, size), group in groupby(
        iter_split_chunks(), itemgetter(0)
    ):
        chunks = map(itemgetter(1), group)
        first_chunk = next(chunks) if start else next(chunks)[1:]
        known_size = None if re.search(_COMPRESSED_FILE_PATTERN, uri) else size
        yield Split(
            None, uri, start, start + length >= size, known_size, _infer_layout(uri)
        ), chain([first_chunk], chunks)


def _read_splits(
    location: Location, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Split, Iterable[bytes]]]:
    fs, root = location.open()

    def read_decompressed(path: str, size: int) -> Iterator[bytes]:
        try:
            with fs.open_input_stream(f"{root}/{path}") as stream:
                yield from iter(partial(stream.read, _READ_BYTES), b"")
        except OSError as error:
            if not _CORRUPTION_ERROR_PATTERN.search(str(error)):
                raise
            # Replace the unreadable remainder with invalid UTF-8 so a readable prefix is not accepted as valid.
            yield b"\xff" * min(size, RANGE_BYTES)

    def read_byte_range(path: str, *bounds: int) -> Iterator[bytes]:
        with fs.open_input_file(f"{root}/{path}") as file:
            start, end = (_find_split_boundary(file, bound) for bound in bounds)
            for offset in range(start, end, _READ_BYTES):
                yield file.read_at(min(_READ_BYTES, end - offset), offset)

    for key, path, size, start in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        is_compressed = bool(re.search(_COMPRESSED_FILE_PATTERN, path))
        split = Split(
            key,
            path,
            start,
            is_compressed or start + length >= size,
            None,
            _infer_layout(path),
        )
        yield split, (
            read_decompressed(path, size)
            if is_compressed
            else read_byte_range(path, start, min(start + length, size))
        )


def _find_split_boundary(file: pa.NativeFile, offset: int) -> int:
    """Return the split boundary: the first position at or after `offset` that is not preceded by a backslash."""
    while 0 < offset < file.size() and file.read_at(1, offset - 1) == b"\\":
        offset += 1
    return offset
