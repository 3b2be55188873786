"""Read and write Zstandard-compressed WARC archives.

Archives are written through Spark's text sink, one per file, so any file system is supported and task retries
leave no duplicates. The sink appends a newline to each file, which the archive wraps in a skippable frame.
File names affect neither an archive's validity nor how it is read.

Crawl archives can be several gigabytes, too large for one task to hold in memory. For these, the reader can scan
frame boundaries without decompressing, then decode the resulting splits in parallel, one record at a time.
"""

import io
import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    substring,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderworks.llm import warc_format
from ladderworks.llm.frames import join_lookup, map_batches, checkpoint_step

ARCHIVE_BYTES = 16 * 2**20
DICTIONARY_BYTES = 64 * 2**10
DICTIONARY_PAGES = 1000

# The WARC 1.1 profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

_SAMPLE_BYTES = 8 * 2**10
_BATCH_BYTES = 4 * 2**20
_READ_BUFFER_BYTES = 4 * 2**20
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_ID_PATTERN = r"^<urn:page:(-?\d+):"
_RECORD_SCHEMA = (
    "archive string, offset long, headers map<string,string>, payload binary, payload_bytes long, part int, "
    "error string"
)
_SPLIT_SCHEMA = "path string, uri string, start long, stop long"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new directory. Other columns are ignored.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest id gets the response record
    and the other ids get revisit records, with null ids ordered last. Duplicate rows each get a record. Null
    html is treated as empty, a null URL becomes `about:blank`, and unsafe URL characters are percent-encoded.
    All archives share a compression dictionary trained on up to `DICTIONARY_PAGES` pages, omitted if there are
    too few. Pages are never split, even if larger than `archive_bytes`, and empty input produces no records.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    payload_hash = unhex(sha2("payload", 256))
    payload_groups = pages.where(length("payload") >= min_revisit_bytes).groupBy(
        payload_hash.alias("key")
    )
    duplicates = payload_groups.agg(
        F.min("page_id").alias("original"), count("*").alias("rows")
    ).where(col("rows") > 1)
    records = join_lookup(
        pages,
        {"key": payload_hash},
        checkpoint_step(duplicates.drop("rows"), "repeated-payloads"),
    )

    pack = partial(_pack_archives, _train_dictionary(pages, date), date, archive_bytes)
    archives = map_batches(records, pack, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )


def read_archives(
    spark: SparkSession,
    path: str,
    task_bytes: int | None = None,
    part_bytes: int = warc_format.PART_BYTES,
) -> DataFrame:
    """Read the records of the Zstandard WARC archives at `path`.

    Each record has `archive`, `offset`, `record_type`, `url`, all `headers`, `payload`, and the `payload_bytes`
    and unprefixed `payload_digest` of the full payload. Records written by `write_archives` also have `page_id`
    and, for revisits, `refers_to`. A corrupt record produces a row with only its location and an `error`.
    Records are validated in full regardless of size. Because a single value cannot hold gigabytes, each record
    produces one row with `part` 0, followed by another row for every additional `part_bytes` of payload.

    All archives in a call use the same read mode. By default, one task reads each whole archive through the
    session's file systems, subject to Spark's 2 GB limit. With `task_bytes`, archives are read in parallel in
    splits of about that size. Spark cannot read part of a binary file, so this mode uses Arrow's file systems,
    which are configured separately: a shared mount, HDFS, S3, GCS or Azure.
    """
    files = spark.read.format("binaryFile").load(path)
    if task_bytes is None:
        splits = files.select("path", "content")
        read = _read_whole_archives
    else:
        num_partitions = math.ceil(
            (files.agg(F.sum("length")).first()[0] or 1) / task_bytes
        )
        splits = map_batches(
            files.select("path", "_metadata.file_path"),
            partial(_plan_splits, task_bytes),
            _SPLIT_SCHEMA,
        )
        splits = splits.repartition(num_partitions, "path", "start")
        read = _read_splits
    unpack = partial(
        _unpack_records,
        to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA)),
        partial(read, part_bytes),
    )
    records = map_batches(splits, unpack, _RECORD_SCHEMA)
    headers = col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "payload_digest": substring_index(headers["warc-payload-digest"], ":", -1),
            "page_id": regexp_extract(
                headers["warc-record-id"], _RECORD_ID_PATTERN, 1
            ).try_cast("long"),
            "refers_to": regexp_extract(
                headers["warc-refers-to"], _RECORD_ID_PATTERN, 1
            ).try_cast("long"),
        }
    )


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None = None,
) -> bytes:
    digest = warc_format.sha1_base32(payload)
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original_id}:{digest}>",
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return warc_format.format_record(
        headers, http_headers if is_revisit else http_headers + payload
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    truncated_pages = pages.select(
        "page_id",
        substring("url", 1, _SAMPLE_BYTES),
        substring("payload", 1, _SAMPLE_BYTES),
    )
    samples = [
        _record(date, page_id, url, bytes(prefix))
        for page_id, url, prefix in truncated_pages.take(DICTIONARY_PAGES)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _pack_archives(
    dictionary: bytes, date: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    dictionary_frame = warc_format.dictionary_frame(dictionary) if dictionary else b""

    def build_archive(frames: bytearray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "archive": [
                    b"".join(
                        [
                            dictionary_frame,
                            frames,
                            warc_format.padding_header(len("\n")),
                        ]
                    )
                ]
            }
        )

    frames = bytearray()
    for batch in batches:
        for page in zip(*(column.to_pylist() for column in batch.columns)):
            frames += compressor.compress(_record(date, *page))
            if len(frames) >= size:
                yield build_archive(frames)
                frames = bytearray()
    if frames:
        yield build_archive(frames)


@contextmanager
def _open_archive(uri: str) -> Iterator[warc_format.FileView]:
    # Hadoop and Arrow use different URI schemes for S3.
    filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    with io.BufferedReader(
        filesystem.open_input_file(path), _READ_BUFFER_BYTES
    ) as file:
        yield warc_format.FileView(file)


def _plan_splits(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, uri in zip(*(column.to_pylist() for column in batch.columns)):
            with _open_archive(uri) as archive:
                for start, stop in warc_format.compute_splits(archive, size):
                    yield pa.record_batch(
                        {"path": [path], "uri": [uri], "start": [start], "stop": [stop]}
                    )


def _read_whole_archives(
    part_bytes: int, batch: pa.RecordBatch
) -> Iterator[tuple[str, Iterator]]:
    for path, content in zip(batch["path"].to_pylist(), batch["content"]):
        yield path, warc_format.read_archive(
            memoryview(content.as_buffer()).cast("B"), part_bytes=part_bytes
        )


def _read_splits(
    part_bytes: int, batch: pa.RecordBatch
) -> Iterator[tuple[str, Iterator]]:
    for path, uri, start, stop in zip(
        *(column.to_pylist() for column in batch.columns)
    ):
        with _open_archive(uri) as archive:
            yield path, warc_format.read_archive(archive, start, stop, part_bytes)


def _unpack_records(
    schema: pa.Schema, read: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, records in read(batch):
            for offset, record, error in records:
                fields = record._asdict() if record else {"part": 0, "error": error}
                rows.append({"archive": path, "offset": offset, **fields})
                buffered_bytes += 1024 + (len(record.payload) if record else 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
