"""Tests for exact deduplication against a dict-based reference, including frequent fingerprint collisions."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from ladderworks.llm.exact_dedup import MODULUS, fingerprints, mark_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


def test_edge_cases_match_reference(spark):
    long_text = make_text(60_000, 1)
    rows = [
        (1, "Same Text"),
        (7, "sAME tEXT"),
        (7, "sAME tEXT"),
        (None, "same text"),
        (7, "other"),
        (None, "alone"),
    ]
    rows += [
        (2, "É"),
        (3, "é"),
        (4, long_text),
        (5, long_text.replace("k", "K")),
        (6, long_text[:-1] + "!"),
        (8, "\0x"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 20)
    result = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept", "body", "bytes")
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(), reference_exact_dedup(rows)
    )
    assert_conflicting_columns_preserved(result)


def test_chunk_comparison_resolves_fingerprint_collisions(spark):
    texts = ["abcdefgh" + suffix for suffix in ("0é", "3é", "6é", "1é", "0É")]
    rows = list(enumerate(texts + [text.upper() for text in texts[:2]] + texts[:3]))
    result = mark_exact_duplicates(documents(spark, rows), chunk_bytes=5, modulus=3)
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(), reference_exact_dedup(rows)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 10_000])
def test_chunked_fingerprint_matches_full_text_fingerprint(spark, chunk_bytes):
    texts = ["", "A", make_text(200, 2).upper()]
    bodies = documents(spark, enumerate(texts)).select(
        "doc_id", lit(0).alias("version"), col("text").alias("body")
    )
    result = fingerprints(
        bodies.withColumn("body", col("body").cast("binary")), chunk_bytes
    )
    expected = [
        (n, int.from_bytes(text.encode().lower(), "big") % MODULUS)
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result.select("doc_id", "fingerprint").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
