"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

import base64
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ladderworks.llm import byte_bpe
from ladderworks.llm.frames import tokenizer_path
from ladderworks.llm.queries import BYTE_RANKS_FILE, byte_tokens
from ladderworks.llm.word_cache import WordCache
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_dataframe,
    make_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe.from_file(tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(bpe):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, bpe.ranks.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, bpe, expected_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a" * 30_000),
        (50, make_text(200_000, 1)),
        (51, "twice "),
        (51, "twice "),
    ]
    result = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, rows), "ids", "decoded"))
    )
    expected = [(doc_id, expected_ids(text or ""), text or "") for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "ids", "decoded_text").collect(), expected)
    assert_conflicting_columns_preserved(result)
    round_tripped = bpe.round_trip(documents(spark, rows[:-3])).select(
        "doc_id", "ids", col("decoded").cast("string")
    )
    assert_same_rows(round_tripped.collect(), expected[:-3])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\r\u00a0\u2003\u3000\x85\x1c'stAé語😀1.,", max_size=24),
        min_size=1,
        max_size=6,
    )
)
def test_word_splitting_preserves_ids_and_offsets(bpe, expected_ids, texts):
    codec = byte_bpe._get_codec(bpe.ranks)
    for text, encoded in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        assert encoded["ids"] == expected_ids(text)
        assert (
            list(zip(encoded["starts"], encoded["ends"]))
            == codec._tokenizer.encode(text).offsets
        )


def test_decode_joins_multibyte_characters_and_replaces_invalid_sequences(
    spark, bpe, expected_ids
):
    ids = expected_ids("a𓀀b")
    assert len(ids) > 3
    df = make_dataframe(
        spark,
        [(ids,), (ids[:2],), (None,), ([ids[0], None, -1, 10**6],)],
        ids=pa.list_(pa.int32()),
    )
    complete, truncated, missing, unknown = bpe.spell(bpe.decode(df)).collect()
    assert complete.tokens == ["a", *[""] * (len(ids) - 3), "𓀀", "b"]
    assert (
        "a𓀀".encode().startswith(truncated.decoded)
        and truncated.decoded_text == "".join(truncated.tokens) == "a\ufffd"
    )
    assert (missing.decoded_text, missing.tokens) == (
        "",
        [],
    ) and unknown.decoded_text == "a" + "\ufffd" * 3


def test_byte_tokens_returns_expected_counts_and_digests(
    spark, small_dir, expected_ids
):
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(byte_tokens(spark, small_dir).collect(), expected)


def test_empty_input_returns_no_rows(spark, bpe):
    assert bpe.spell(bpe.decode(bpe.encode(documents(spark, [])))).collect() == []


@pytest.mark.parametrize(
    ("capacity", "asked"), [(1000, "a bb c"), (40, "a bb c bb"), (0, "a bb c a bb a")]
)
def test_cache_eviction_retains_reused_words(capacity, asked):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode, capacity)
    assert cache.encode([0, 2, 2, 3], pa.array(["a", "bb", "a"])).to_pylist() == [
        [97, 98, 98],
        [],
        [97],
    ]
    assert cache.encode([0, 2], pa.array(["c", "a"])).to_pylist() == [[99, 97]]
    assert (
        cache.encode([0, 2], pa.array(["bb", "a"])).to_pylist() == [[98, 98, 97]]
        and cache_misses == asked.split()
    )
