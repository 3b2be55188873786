"""Normalize chat records with different layouts into a common list of turns.

A record's schema fingerprint is a hash of all its field paths, such as `messages[].role`. The fingerprint alone
determines the layout: the one declared for it, or else the first that matches its paths. Layouts are declarative,
so adding a source requires no code. Use `profile_layouts` to list the fingerprints in a table.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    octet_length,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)

from ladderworks.llm.frames import (
    join_lookup,
    arrow_udf_column,
    same,
    checkpoint_step,
    expand_struct,
)

SEGMENT_BYTES = 2**20

# Estimated size of a turn excluding its role and text, so that empty turns also count toward the segment size.
_TURN_OVERHEAD_BYTES = 32

# Valid path suffixes for a text field: a scalar, a list of scalars, or a list of typed content parts.
_TEXT_PATH_SUFFIXES = ("", "[]", "[].text", "[].type")
_NAME_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\.["})


@dataclass(frozen=True)
class Field:
    """Maps the text at `path` to one turn of `role`, appending any text at `extra` after a blank line.

    An `optional` field may be missing, and produces no turn when empty.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def fits(self, paths: Sequence[str]) -> bool:
        return _is_text_field(paths, self.path, self.optional) and (
            not self.extra or _is_text_field(paths, self.extra, True)
        )

    def turns(self, record: object) -> list[tuple[str, str]]:
        text = "\n\n".join(
            filter(
                None,
                (_get_text(record, path) for path in (self.path, self.extra) if path),
            )
        )
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class Messages:
    """Maps each object in the list at `path` to a turn. `roles` renames speakers; unmapped names pass through."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def fits(self, paths: Sequence[str]) -> bool:
        is_object_list = all(
            suffix.startswith("[].") for suffix in _path_suffixes(paths, self.path)
        )
        return is_object_list and all(
            _is_text_field(paths, f"{self.path}[].{name}")
            for name in (self.role, self.text)
        )

    def turns(self, record: object) -> list[tuple[str, str]]:
        messages = _get_value(record, self.path) or []
        if not isinstance(messages, list):
            raise _LayoutMismatchError
        raw_turns = (
            (_get_text(message, self.role), _get_text(message, self.text))
            for message in messages
        )
        return [(self.roles.get(speaker, speaker), text) for speaker, text in raw_turns]


Layouts = Mapping[str, Sequence[Field | Messages]]

_SYSTEM = Field("system", "system", optional=True)

# Common chat dataset layouts. Order matters: the first layout that matches a record's paths is used.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "conversations": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "dialogue": (
        Messages(
            "dialogue.turns", "speaker.name", "utterance.text", {"bot": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM,
        Field("user", "instruction", extra="input"),
        Field("assistant", "output"),
    ),
    "prompt": (_SYSTEM, Field("user", "prompt"), Field("assistant", "completion")),
    "question": (
        _SYSTEM,
        Field("user", "question", extra="context"),
        Field("assistant", "answer"),
    ),
}


def normalize_turns(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    declared: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the JSON `record` column, adding `fingerprint`, `layout` and `turns` (structs of `role` and `text`).

    `declared` maps fingerprints to layout names, overriding detection. A null role or text becomes an empty
    string, multipart text is concatenated, and fields not referenced by the layout are ignored. Non-text parts,
    such as images, are dropped only under a declared layout.

    Records that match no layout, or have an object where text is expected, get null `layout` and `turns`. Null
    records and invalid JSON also get a null `fingerprint`. Existing columns with the three output names are
    overwritten. Duplicate rows are kept, text is never truncated, and empty input returns no rows.
    """
    declared = dict(declared or {})
    if unknown_layouts := set(declared.values()) - set(layouts):
        raise ValueError(f"There is no layout called {min(unknown_layouts)!r}.")
    return_type = "struct<fingerprint string, layout string, turns array<struct<role string, text string>>>"
    return expand_struct(
        records,
        arrow_udf_column(
            records,
            partial(_convert_records, dict(layouts), declared),
            return_type,
            "record",
        ),
    )


def profile_layouts(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return one row per `fingerprint` with its `paths`, matching `layout` (if any) and count of `records`.

    Null records and invalid JSON are counted under a null fingerprint. Empty input returns no rows.
    """
    return_type = "struct<fingerprint string, paths array<string>, layout string>"
    schemas_df = records.select(
        arrow_udf_column(
            records, partial(_profile_records, dict(layouts)), return_type, "record"
        ).alias("of")
    )
    return (
        schemas_df.select("of.*")
        .groupBy("fingerprint", "paths", "layout")
        .agg(count("*").alias("records"))
    )


def schema_fingerprint(record: object) -> str:
    """Return the fingerprint of a parsed JSON value, shared by all records with the same fields."""
    return _hash_paths(sorted(set(field_paths(record))))


def collect_turns(df: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Group rows of `turn`, `role` and `text` into an ordered `turns` array per `conv_id`.

    A conversation of up to `segment_bytes` becomes one row with `is_whole` set. Longer ones are split at turn
    boundaries into rows of roughly that size, built in parallel and ordered by `segment`. Concatenating the
    formatted segments in that order yields the formatted conversation.

    A null role or text becomes an empty string. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept. Rows with a null `conv_id` form one conversation. Text is never truncated, and
    empty input returns no rows.
    """
    sortable_turn = struct(
        isnull("turn").alias("is_last"),
        "turn",
        _turn_struct(col("role"), col("text")).alias("said"),
    )
    df = df.select("conv_id", sortable_turn.alias("numbered"))
    turn_bytes = (
        octet_length("numbered.said.role")
        + octet_length("numbered.said.text").cast("long")
        + _TURN_OVERHEAD_BYTES
    )
    sizes_df = df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("bytes"))
    oversized_ids_df = checkpoint_step(
        sizes_df.filter(col("bytes") > segment_bytes).select("conv_id"),
        "long-conversations",
    )
    whole_df, split_df = (
        join_lookup(df, same("conv_id"), oversized_ids_df, how)
        for how in ("left_anti", "left_semi")
    )

    # Range boundaries are sampled and can differ between evaluations, so checkpoint the partition IDs.
    partitioned_df = split_df.repartitionByRange(
        "conv_id", "numbered.is_last", "numbered.turn"
    )
    partitioned_df = checkpoint_step(
        partitioned_df.withColumn("range", spark_partition_id().cast("long")),
        "long-turns",
    )
    running_window = (
        Window.partitionBy("conv_id", "range")
        .orderBy("numbered")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    split_df = partitioned_df.withColumn(
        "segment",
        shiftleft("range", 32)
        + floor(F.sum(turn_bytes).over(running_window) / segment_bytes),
    )

    turns = sort_array(collect_list("numbered"))["said"].alias("turns")
    whole_df = whole_df.groupBy("conv_id").agg(
        lit(0).alias("segment"), turns, lit(True).alias("is_whole")
    )
    return (
        split_df.groupBy("conv_id", "segment")
        .agg(turns, lit(False).alias("is_whole"))
        .unionByName(whole_df)
    )


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Yield the path to every leaf of a parsed JSON value. All list elements share the path component `[]`."""
    if isinstance(value, dict):
        for name, child in value.items() or [("", None)]:
            yield from field_paths(
                child, f"{path}{'.' if path else ''}{name.translate(_NAME_ESCAPES)}"
            )
    elif isinstance(value, list):
        for child in value or [None]:
            yield from field_paths(child, f"{path}[]")
    else:
        yield path


class _LayoutMismatchError(Exception):
    """Raised when a record has a different type where its layout expects text or a list."""


def _hash_paths(paths: list[str]) -> str:
    return xxhash.xxh3_128_hexdigest(json.dumps(paths))


def _detect_layouts(
    layouts: Layouts, declared: Mapping[str, str], records: pa.Array
) -> Iterator[tuple]:
    """Yield each parsed record with its fingerprint, paths and layout name. Numbers keep their original text."""
    layout_by_fingerprint = dict(declared)
    for text in records.to_pylist():
        try:
            record = json.loads(
                text or "", parse_int=str, parse_float=str, parse_constant=str
            )
            paths = sorted(set(field_paths(record)))
        except (ValueError, RecursionError):
            yield None, None, None, None
            continue
        fingerprint = _hash_paths(paths)
        if fingerprint not in layout_by_fingerprint:
            matching_layouts = (
                name
                for name, parts in layouts.items()
                if all(part.fits(paths) for part in parts)
            )
            layout_by_fingerprint[fingerprint] = next(matching_layouts, None)
        yield record, fingerprint, paths, layout_by_fingerprint[fingerprint]


def _convert_records(
    layouts: Layouts, declared: Mapping[str, str], records: pa.Array
) -> pa.Array:
    def convert_record(record: object, layout: str) -> tuple:
        try:
            return layout, [
                tuple(map(_encode_utf8, turn))
                for part in layouts[layout]
                for turn in part.turns(record)
            ]
        except _LayoutMismatchError:
            return None, None

    detected = _detect_layouts(layouts, declared, records)
    rows = [
        (fingerprint, *(convert_record(record, name) if name else (None, None)))
        for record, fingerprint, _, name in detected
    ]
    turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    return pa.array(
        rows,
        pa.struct(
            {"fingerprint": pa.string(), "layout": pa.string(), "turns": turns_type}
        ),
    )


def _profile_records(layouts: Layouts, records: pa.Array) -> pa.Array:
    detected = _detect_layouts(layouts, {}, records)
    rows = [
        (fingerprint, paths and list(map(_encode_utf8, paths)), name)
        for _, fingerprint, paths, name in detected
    ]
    fields = {
        "fingerprint": pa.string(),
        "paths": pa.list_(pa.string()),
        "layout": pa.string(),
    }
    return pa.array(rows, pa.struct(fields))


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing lone surrogates (allowed in JSON but not in UTF-8) with a question mark."""
    return text.encode(errors="replace")


def _path_suffixes(paths: Sequence[str], prefix: str) -> set[str]:
    """Return the suffixes of all paths at or below the field `prefix`."""
    return {
        path[len(prefix) :]
        for path in paths
        if path == prefix or path.startswith((f"{prefix}.", f"{prefix}["))
    }


def _is_text_field(paths: Sequence[str], path: str, optional: bool = False) -> bool:
    suffixes = _path_suffixes(paths, path)
    return suffixes.issubset(_TEXT_PATH_SUFFIXES) and (optional or bool(suffixes))


def _get_value(record: object, path: str) -> object:
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def _get_text(record: object, path: str) -> str:
    def scalar_to_string(value: object) -> str:
        if isinstance(value, dict | list):
            raise _LayoutMismatchError
        return json.dumps(value) if isinstance(value, bool) else value or ""

    content = _get_value(record, path)
    if isinstance(content, list):
        return "".join(
            scalar_to_string(part.get("text") if isinstance(part, dict) else part)
            for part in content
        )
    return scalar_to_string(content)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
