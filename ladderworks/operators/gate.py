"""Data quality validation and record decoding for snapshots.

Checks run in this order, and a file is reported under the first one it fails:

- `missing`: the file must exist;
- `too_small`: it must meet the minimum size;
- `not_json`: it must be valid UTF-8 and JSON;
- `not_a_list`: it must be a non-empty array;
- `no_puuid`: its first element must be an object containing the player key, with any value.

A multi-part snapshot is validated as a single concatenated array, regardless of how it was split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    when,
)

from ladderworks.functions.documents import (
    parse_json_array,
    has_key,
    is_blank,
    extract_typed_fields,
    to_variant_schema,
    decode_utf8,
    parse_json_document,
)
from ladderworks.operators.decoding import evaluate_once, explode_records
from ladderworks.operators.joins import join_groups
from ladderworks.operators.ranking import get_superseding_rows
from ladderworks.rules import MIN_SNAPSHOT_BYTES, PLAYER_KEY
from ladderworks.schemas import PLAYER_SCHEMA
from ladderworks.sources.json_parts import as_parts
from ladderworks.sources.json_scan import BARE_LINES
from ladderworks.sources.workspace import materialize

# Sort columns that define the delivery order of uploads.
UPLOAD_ORDER = ("written_at", "object_key")


def decode_files(files: DataFrame) -> DataFrame:
    """Add `elements`, which is null unless `content` is a UTF-8 JSON array."""
    return evaluate_once(
        files, "elements", parse_json_array(decode_utf8(col("content")))
    )


def file_size() -> Column:
    return octet_length("content").cast("long")


def file_checks(
    min_bytes: int = MIN_SNAPSHOT_BYTES, key: str = PLAYER_KEY
) -> dict[str, Column]:
    """Map each failure name to the condition a decoded file must satisfy, in validation order."""
    elements = col("elements")
    return {
        "too_small": file_size() >= min_bytes,
        "not_json": elements.isNotNull()
        | parse_json_document(decode_utf8(col("content"))).isNotNull(),
        "not_a_list": elements.isNotNull() & (array_size(elements) > 0),
        "no_puuid": has_key(get(elements, 0), key),
    }


def inspect_files(
    files: DataFrame, min_bytes: int = MIN_SNAPSHOT_BYTES, key: str = PLAYER_KEY
) -> DataFrame:
    """Add `elements`, `size_bytes` and `first_failure`."""
    first_failure = coalesce(
        *(
            when(~passed, failure)
            for failure, passed in file_checks(min_bytes, key).items()
        )
    )
    return evaluate_once(
        decode_files(files).withColumn("size_bytes", file_size()),
        "first_failure",
        first_failure,
    )


def validate_files(
    files: DataFrame, min_bytes: int = MIN_SNAPSHOT_BYTES, key: str = PLAYER_KEY
) -> DataFrame:
    """Replace each file's content with its validation result. `records` is the element count of a valid file."""
    passed = col("first_failure").isNull()
    record_count = when(passed, array_size("elements")).cast("long")
    results = inspect_files(files, min_bytes, key).withColumns(
        {"passed": passed, "records": record_count}
    )
    return results.drop("content", "elements")


def validate_snapshots(
    expected: DataFrame,
    files: DataFrame,
    keys: Sequence[str] = ("object_key",),
    min_bytes: int = MIN_SNAPSHOT_BYTES,
) -> DataFrame:
    """Add `passed`, `first_failure`, `size_bytes` and `records` to every expected snapshot.

    Files with the same keys are parts of one snapshot. They are validated before the join to avoid
    shuffling file contents.
    """
    return join_validation_results(
        expected, aggregate_part_results(inspect_parts(files), keys, min_bytes), keys
    ).drop("failed_path")


def inspect_parts(parts: DataFrame, key: str = PLAYER_KEY) -> DataFrame:
    """Add `elements`, their count as `records`, and `flaw`: `blank` or the first check the part fails on its own."""
    failures = (
        when(~passed, failure) for failure, passed in file_checks(0, key).items()
    )
    blank = when(
        col("elements").isNull() & is_blank(col("content").cast("string")), "blank"
    )
    decoded = decode_files(as_parts(parts)).withColumn(
        "records", array_size("elements").cast("long")
    )
    return evaluate_once(decoded, "flaw", coalesce(blank, *failures))


def explode_parts(parts: DataFrame) -> DataFrame:
    """Explode parts into one row per element, with a file-level `record_pos`. A part without elements yields one row.

    The first row of each part also carries the `inspect_parts` results. A job that needs both validation results
    and records can materialize this once, then apply `aggregate_part_results` and `select_record_rows` to it.
    """
    df = explode_records(
        inspect_parts(parts).drop("content"),
        "elements",
        PLAYER_SCHEMA,
        "record_pos",
        keep_empty=True,
    )
    is_first = coalesce("record_pos", lit(0)) == 0
    first_row_cols = {
        name: when(is_first, col(name)) for name in ("size_bytes", "records", "flaw")
    }
    return df.withColumns(
        first_row_cols | {"record_pos": col("part.first_pos") + col("record_pos")}
    )


def aggregate_part_results(
    inspected: DataFrame,
    keys: Sequence[str] = ("object_key",),
    min_bytes: int = MIN_SNAPSHOT_BYTES,
    **measures: Column
) -> DataFrame:
    """Aggregate parts into each snapshot's `first_failure`, `failed_path`, `size_bytes`, `records` and `measures`.

    Every part must be a JSON array or blank. Combined into one array, the parts must meet the minimum size and
    contain at least one element. Only the first element, by path and position, needs the player key. A single
    top-level object is not a list unless its file is named as JSON Lines. The checks use only sums and minima,
    so parts can be aggregated map-side.
    """
    part_failure = col("flaw")
    record_count = col("records")

    def first_part(condition: Column, *fields: Column) -> Column:
        return F.min(
            when(
                condition, struct(_natural_sort_key(col("part.path")), "part", *fields)
            )
        )

    # Concatenation replaces a part's two brackets with a comma, or just removes them if the part is empty.
    saved_bytes = when(record_count == 0, 2).when(
        col("size_bytes").isNotNull() & ~part_failure.eqNullSafe("blank"), 1
    )
    total_bytes = F.sum("size_bytes") - coalesce(
        F.sum(saved_bytes) - F.min(saved_bytes), lit(0)
    )
    non_json_part = first_part(part_failure == "not_json")
    non_array_part = first_part((part_failure == "not_a_list") & record_count.isNull())
    first_nonempty = first_part(
        record_count > 0,
        part_failure.isNull().alias("has_key"),
        (col("origin") == BARE_LINES).alias("is_bare"),
    )
    is_single_object = (F.sum(record_count) == 1) & first_nonempty["is_bare"]

    def build_failure(check: str, failed_part: Column) -> Column:
        return struct(
            lit(check).alias("first_failure"),
            failed_part["part"]["path"].alias("failed_path"),
        )

    failure = (
        when(total_bytes < min_bytes, build_failure("too_small", first_part(lit(True))))
        .when(
            non_json_part.isNotNull() | F.min(saved_bytes).isNull(),
            build_failure("not_json", non_json_part),
        )
        .when(
            non_array_part.isNotNull() | first_nonempty.isNull() | is_single_object,
            build_failure("not_a_list", non_array_part),
        )
        .when(~first_nonempty["has_key"], build_failure("no_puuid", first_nonempty))
    )
    agg_exprs = {
        "verdict": failure,
        "size_bytes": total_bytes,
        "records": F.sum(record_count),
        **measures,
    }
    aggregated = inspected.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return aggregated.select(*keys, "verdict.*", "size_bytes", "records", *measures)


def join_validation_results(
    expected: DataFrame,
    aggregated: DataFrame,
    keys: Sequence[str] = ("object_key",),
    how: str = "left",
) -> DataFrame:
    """Join expected snapshots to their finalized validation results. A `full` join also keeps unexpected snapshots."""
    results = finalize_validation(expected.join(aggregated, list(keys), how))
    return results.select(*expected.columns, "passed", *aggregated.drop(*keys).columns)


def finalize_validation(results: DataFrame) -> DataFrame:
    """Add `passed`, mark snapshots with a null size as `missing`, and set `records` to null for failed snapshots."""
    failure = when(col("size_bytes").isNull(), "missing").otherwise(
        col("first_failure")
    )
    record_count = when(failure.isNull(), col("records"))
    return results.withColumns(
        {"passed": failure.isNull(), "first_failure": failure, "records": record_count}
    )


def filter_valid_files(
    files: DataFrame, results: DataFrame, keys: Sequence[str] = ("object_key",)
) -> DataFrame:
    """Keep the files that were expected and passed validation."""
    return join_groups(files, results.filter("passed").select(*keys), keys, "left_semi")


def explode_files(files: DataFrame) -> DataFrame:
    """Explode files into one row per element, with the validation result. A file without elements yields one row.

    A job that needs both validation results and records can materialize this once, then apply `select_file_rows`
    and `select_record_rows` to it instead of parsing every file twice.
    """
    inspected = inspect_files(files).withColumn("readable", col("elements").isNotNull())
    return explode_records(
        inspected.drop("content"),
        "elements",
        PLAYER_SCHEMA,
        "record_pos",
        keep_empty=True,
    )


def select_file_rows(exploded: DataFrame) -> DataFrame:
    """Return one row per exploded file."""
    first_rows = exploded.filter(coalesce("record_pos", lit(0)) == 0)
    return first_rows.drop("record_pos", "is_record", *PLAYER_SCHEMA.names)


def select_record_rows(exploded: DataFrame) -> DataFrame:
    """Return one row per element that is a JSON object, whether or not its file passed validation."""
    return exploded.filter("is_record").drop("is_record", "readable", "size_bytes")


def get_superseding_records(
    files: DataFrame, results: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the records of each key's latest valid file, unless the stored rows come from that file or a later one.

    Files are selected using the `validate_files` results, and only the selected files are exploded.
    """
    valid_files = results.filter("passed").select(*keys, *UPLOAD_ORDER)
    latest_files = materialize(
        get_superseding_rows(valid_files, stored, keys, UPLOAD_ORDER).select(
            "object_key"
        ),
        "winners",
    )
    return select_record_rows(
        explode_files(join_groups(files, latest_files, ["object_key"], "left_semi"))
    )


def get_rejected_files(results: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their `first_failure`."""
    return results.filter(~col("passed")).drop("passed", "records")


def get_unreadable_files(exploded: DataFrame) -> DataFrame:
    """Return the exploded files that are not JSON arrays and therefore produced no records."""
    return select_file_rows(exploded).filter(~col("readable"))


def classify_lines(lines: DataFrame, key: str = PLAYER_KEY) -> DataFrame:
    """Validate JSON Lines input, adding each line's typed fields and its `line_class`.

    The class is `blank`, `not_json`, `no_puuid` or `valid`.
    """
    parsed = evaluate_once(lines, "_document", parse_json_document(col("line_text")))
    document = col("_document")
    line_class = (
        when(btrim("line_text", lit(" \t")) == "", "blank")
        .when(document.isNull(), "not_json")
        .when(~has_key(document, key), "no_puuid")
        .otherwise("valid")
    )
    records = parsed.withColumns(
        {
            "line_class": line_class,
            "_record": document.try_cast(to_variant_schema(PLAYER_SCHEMA)),
        }
    )
    return records.withColumns(
        extract_typed_fields(col("_record"), PLAYER_SCHEMA)
    ).drop("_document", "_record")


def _natural_sort_key(path: Column) -> Column:
    """Zero-pad the numbers in a path so that `part-2` sorts before `part-10`."""
    return regexp_replace(
        regexp_replace(path, r"\d+", "0" * 12 + "$0"), r"0*(\d{12,})", "$1"
    )
