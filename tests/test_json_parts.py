"""Compare JSON read across byte ranges, splits and files with a whole-document Python parse. Malformed data is synthetic."""

import bz2
import gzip
import json
import random
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ladderworks.operators.gate import (
    validate_snapshots,
    select_record_rows,
    explode_parts,
)
from ladderworks.session import preferring
from ladderworks.sources.folders import (
    FILE_LOOKUP_SETTING,
    read_expected_files,
    read_snapshot_folder,
)
from ladderworks.sources.workspace import materialize
from tests.compare import assert_same_rows
from tests.tables import keys, record, write_files

# String contents that could be mistaken for JSON syntax.
EDGE_CASE_FRAGMENTS = [
    "a",
    '"',
    "\\",
    '\\"',
    "\\\\",
    "},{",
    "],[",
    ",",
    '"},',
    "\n",
    "가😀",
    "]",
]

INVALID_DOCUMENTS = [
    b"",
    b"[]",
    b"}",
    b"            ",
    b"[          ]",
    b'[{"puuid":"a"},,{"puuid":"b"}]',
    b'[{"puuid":"a"},            ,{"puuid":"b"}]',
    b'[{"puuid":"a"},{"puuid":"b"},          ]',
    b'[          ,{"puuid":"a"}]',
    b'[{"puuid":"a"},1],[{"puuid":"b"},2]',
    b'[{"puuid":"a"},1][{"puuid":"b"},2]',
    b'[{"puuid":"a"},{"puuid":"b"}]}',
    b'[{"puuid":"a"},{"puuid":"b"}',
    b'[{"puuid":"a"},{"puuid":"b},{"puuid":"c"}]',
    b'[{"puuid":"a"},{"puuid":"\xff"},{"puuid":"c"}]',
    b'\xef\xbb\xbf[{"puuid":"a"},{"puuid":"b"}]',
    b'{"puuid":"a","wins":[1,2,3]}',
    b'{\n  "players": [{"puuid":"a"},{"puuid":"b"}],\n  "count": 2\n}',
    b'"a string, with commas, in it"',
]


def generate_elements(rng, count):
    def generate_value(depth):
        kind = rng.randrange(5 if depth < 3 else 3)
        if kind < 3:
            return [
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5))),
                rng.randrange(99),
                None,
            ][kind]
        children = [generate_value(depth + 1) for _ in range(rng.randrange(3))]
        return children if kind == 3 else dict(zip(EDGE_CASE_FRAGMENTS[1:], children))

    def generate_player():
        return {
            "puuid": "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=3)),
            "more": generate_value(1),
            "wins": rng.randrange(99),
        }

    return [
        generate_player() if rng.random() < 0.75 else generate_value(0)
        for _ in range(count)
    ]


def try_parse_json(content):
    try:
        return [json.loads(content.decode())]
    except ValueError:
        return []


def validate_document(content):
    """Return the first failed check and the record count for one document."""
    if len(content) < 10:
        return "too_small", None
    for document in try_parse_json(content):
        if not isinstance(document, list) or not document:
            return "not_a_list", None
        return (
            (None, len(document))
            if isinstance(document[0], dict) and "puuid" in document[0]
            else ("no_puuid", None)
        )
    return "not_json", None


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(1)
    dump_options = ({"indent": 2}, {"separators": ",:"}, {"ensure_ascii": False})
    well_formed = [
        json.dumps(generate_elements(rng, n % 12), **dump_options[n % 3]).encode()
        for n in range(36)
    ]
    well_formed += [b" \n\t" * 9 + well_formed[5] + b"\r\n" * 9]
    targets = ((content, rng.randrange(len(content))) for content in well_formed * 2)
    corrupted = [
        content[:pos] + rng.choice([b"", b",", b"]", b"}", b'"']) + content[pos + 1 :]
        for content, pos in targets
    ]
    return {
        f"{n}.json": content
        for n, content in enumerate(well_formed + corrupted + INVALID_DOCUMENTS)
    }


def test_multipart_validation_matches_whole_document(spark, tmp_path):
    rng, files, expected = random.Random(2), {}, []

    def to_compact_json(value):
        return json.dumps(value, separators=",:")

    for key in map(str, range(120)):
        elements = generate_elements(rng, rng.randrange(5))
        expected.append((key, *validate_document(to_compact_json(elements).encode())))
        split_points = sorted(rng.choices(range(len(elements) + 1), k=rng.randrange(7)))
        for part_index, (start, end) in enumerate(
            zip([0, *split_points], [*split_points, len(elements)])
        ):
            chunk = elements[start:end]
            name = f"{key}/part-{part_index + 8}"
            lines = "\n".join(map(to_compact_json, chunk)) + rng.choice(["", "\n"]) * (
                len(to_compact_json(elements)) > 20
            )
            variants = [
                (f"{name}.json", to_compact_json(chunk)),
                *[(f"{name}.json", "")] * (not chunk),
            ]
            variants += [(f"{name}.jsonl", lines)] * (
                len(to_compact_json(elements)) > 20
            )
            variants += [(f"{name}.json", lines)] * (
                len(elements) > 2 and not lines.startswith("[")
            )
            files.update([rng.choice(variants)])
    keys_df = keys(spark, [key for key, *_ in expected])
    results = validate_snapshots(
        keys_df,
        read_expected_files(keys_df, write_files(tmp_path, files), range_bytes=40),
    )
    assert_same_rows(
        results.select("object_key", "first_failure", "records").collect(), expected
    )


@pytest.mark.parametrize("source", ["listed", "walked", "looked up"])
def test_compressed_and_jsonl_files_preserve_record_positions(spark, tmp_path, source):
    players = [record(str(n)) for n in range(40)]
    array = json.dumps(players).encode()
    lines = "\n".join(map(json.dumps, players)).encode()
    files = {
        "a.json.gz": gzip.compress(array),
        "b.jsonl.gz": gzip.compress(lines),
        "c": lines,
    }
    files |= {
        "d.json.bz2": bz2.compress(array),
        "e.json.zst": pa.compress(array, "zstd", asbytes=True),
    }
    folder = write_files(tmp_path, files)
    if source == "looked up":
        parts = read_expected_files(
            keys(spark, files), folder, range_bytes=300, split_bytes=700
        )
    else:
        with preferring(spark, {FILE_LOOKUP_SETTING: str(source == "walked")}):
            parts = read_snapshot_folder(spark, folder, 300)
    records = select_record_rows(explode_parts(parts)).select(
        "object_key", "record_pos", col("puuid").cast("long")
    )
    assert_same_rows(
        records.collect(), [(key, n, n) for key in files for n in range(40)]
    )
