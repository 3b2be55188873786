"""Tests for rank-based fill-in-the-middle splits against a list-based reference, and for lossless round trips."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ladderworks.llm import fill_in_middle
from ladderworks.llm.fill_in_middle import FillInMiddle
from ladderworks.llm.wavelet import WaveletMatrix
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    with_conflicting_columns,
)

PATTERNS = {
    "word": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def split(text, unit, *split_hashes):
    units = re.findall(PATTERNS[unit], text)
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def reference_fill_in_middle(doc_id, text, rules):
    digest = sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    n_units, prefix, middle, suffix = split(text, rules.unit, *split_hashes)
    p = rules.prefix_marker
    s = rules.suffix_marker
    m = rules.middle_marker
    if (
        not text
        or p in text
        or s in text
        or m in text
        or sample_hash % 100 >= rules.percent
    ):
        return n_units, "plain", None, None, text
    if order_hash % 100 < rules.spm_percent:
        return (
            n_units,
            "spm",
            len(prefix),
            len(middle),
            s + suffix + p + prefix + m + middle,
        )
    return (
        n_units,
        "psm",
        len(prefix),
        len(middle),
        p + prefix + s + suffix + m + middle,
    )


@pytest.mark.parametrize(
    "rules",
    [
        FillInMiddle(),
        FillInMiddle(7, 100, 50, "character"),
        FillInMiddle(1, 100, 50, "line", "«前»", "«後»", "«中»"),
    ],
)
def test_edge_cases_match_reference_and_round_trip(spark, rules):
    texts = [
        *EDGE_CASE_TEXTS,
        "has <M> inside",
        "<P <S> >",
        "<P <S <M P> S> M> <",
        "a\vb\fc\x1cd\x08e\x0e",
    ] * 12
    rows = [
        *enumerate(texts, -20),
        (None, make_text(30, 1)),
        *[(900, make_text(30, 2))] * 2,
        (2**63 - 1, "far away"),
    ]
    rows += zip(range(1000, 1003), [make_text(200_000, 3).replace("a t", "a\nt")] * 3)
    result = rules.transform(
        with_conflicting_columns(documents(spark, rows), *RESULT_COLUMNS)
    )
    actual = result.select(
        "doc_id", *RESULT_COLUMNS, rules.restore(col("output"), col("form"))
    ).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, *reference_fill_in_middle(doc_id, text or "", rules), text or "")
            for doc_id, text in rows
        ],
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert_conflicting_columns_preserved(result)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(" \n\r\tab\xa0語😀", max_size=40),
            st.integers(0, 99),
            st.integers(0, 99),
        ),
        min_size=1,
    ),
    st.sampled_from(list(PATTERNS)),
)
def test_batched_texts_are_split_independently(rows, unit):
    splits = fill_in_middle._choose_split_points(
        unit, *map(pa.array, zip(*rows))
    ).to_pylist()
    expected = (split(text, unit, *split_hashes) for text, *split_hashes in rows)
    assert [tuple(row.values()) for row in splits] == [
        (n, len(prefix), len(middle)) for n, prefix, middle, _ in expected
    ]


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 1000])
def test_wavelet_rank_and_select_match_linear_scan(length):
    symbols = np.random.default_rng(length).integers(0, 6, length, np.uint8)
    matrix = WaveletMatrix(symbols, 6)
    for targets in [0], [5], [1, 2, 4]:
        (positions,) = np.nonzero(np.isin(symbols, targets))
        ends = np.arange(length + 1)
        ranks = np.arange(len(positions) + 1)
        assert (
            matrix.rank(targets, ends).tolist()
            == np.searchsorted(positions, ends).tolist()
        )
        assert matrix.select(
            targets, ranks, ranks * 0, ranks * 0 + length
        ).tolist() == [0, *(positions + 1)]


def test_empty_input_returns_no_rows(spark):
    assert FillInMiddle().transform(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "rule",
    [
        {"unit": "page"},
        *({"middle_marker": m} for m in ("", "<P>", "<P>>", "##", ">x")),
    ],
)
def test_rejects_unknown_units_and_ambiguous_markers(rule):
    with pytest.raises(ValueError):
        FillInMiddle(**rule)
