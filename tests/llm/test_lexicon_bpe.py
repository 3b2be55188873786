"""Tests for the BPE lexicon and merges against the tokenizers library, and for the transducer against a dict."""

import json
import random
from hashlib import sha256
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from ladderworks.llm.bpe_rules import BpeRules
from ladderworks.llm.frames import tokenizer_path
from ladderworks.llm.lexicon_bpe import Encoder, LexiconBpe
from ladderworks.llm.queries import (
    LEXICON_TOKENIZER_FILE,
    PACKING_TOKENIZER_FILE,
    lexicon_tokens,
)
from ladderworks.llm.transducer import Transducer, compile_transducer
from ladderworks.sources import filesystem
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_dataframe,
    make_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 ''strevmldS1²!<",
    "ll",
    " the",
    "語",
    "😀",
    "<|endoftext|>",
    "<|endof",
]
WORDS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=5).map(bytes)


@pytest.fixture(scope="module")
def file():
    return tokenizer_path(LEXICON_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def mapped(tmp_path_factory):
    def compile_and_map(entries):
        compiled = compile_transducer(entries)
        path = tmp_path_factory.getbasetemp() / sha256(compiled).hexdigest()
        if not path.exists():
            path.write_bytes(compiled)
        return Transducer(str(path))

    return compile_and_map


@pytest.fixture(scope="module")
def encoder(file, mapped):
    rules = BpeRules(Path(file).read_text(encoding="utf-8"))
    return Encoder(
        rules,
        mapped(
            (word, rules.merge(word))
            for word in {fragment.encode() for fragment in EDGE_CASE_FRAGMENTS[:-1]}
        ),
    )


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("words", [0, 50, 10_000])
def test_edge_cases_match_reference_for_any_lexicon_size(spark, file, library, words):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "no id"),
        (50, make_text(200_000, 1)),
        *[(51, "ab" * 30_000)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "decoded", "word", "count"
    )
    bpe = LexiconBpe.compile(docs, file, words)
    result = bpe.decode(bpe.encode(docs))
    expected = [
        (doc_id, encode_ids(library, text), text or "") for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "ids", "decoded").collect(), expected)
    assert_conflicting_columns_preserved(result)


def test_lexicon_contains_most_frequent_words_across_documents(spark, file, library):
    long_word = " " + "x" * 60
    docs = documents(
        spark,
        enumerate([" rare twice twice", *[f" spread{long_word}"] * 3, " local" * 4]),
    ).repartition(4)
    lexicon = Transducer(
        SparkFiles.get(LexiconBpe.compile(docs, file, words=2).lexicon)
    )
    is_known, ids = lexicon.look_up(
        pa.array([" local", " spread", " twice", " rare", long_word])
    )
    assert is_known.tolist() == [True, True, False, False, False]
    assert ids.to_pylist() == [
        encode_ids(library, " local"),
        encode_ids(library, " spread"),
        [],
        [],
        [],
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_arbitrary_texts_matches_reference(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_ids(library, text) for text in texts
    ]


def test_supports_added_tokens_and_string_format_merges(file, mapped):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.add_special_tokens(["new york", "new", "語 "])
    config = json.loads(tokenizer.to_str())
    config["model"]["merges"] = [" ".join(pair) for pair in config["model"]["merges"]]
    rules = BpeRules(json.dumps(config))
    text = "renew  new york's 語 語<|endoftext|>"
    ids = Encoder(rules, mapped([])).encode(pa.array([text]))
    assert ids.to_pylist() == [encode_ids(tokenizer, text)] and rules.decode(
        ids
    ).to_pylist() == [text]


@pytest.mark.parametrize("prefix_space", [False, True])
@pytest.mark.parametrize(
    "steps", [[], [normalizers.NFC()], [normalizers.NFKC(), normalizers.Lowercase()]]
)
def test_supports_normalizers_prefix_spaces_and_whitespace_stripping_tokens(
    file, mapped, steps, prefix_space
):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=prefix_space)
    tokenizer.add_special_tokens(
        [AddedToken("<mask>", lstrip=True), AddedToken("<r>", rstrip=True), "qq", " zz"]
    )
    tokenizer.add_tokens(
        [AddedToken("E\u0301x", normalized=True), AddedToken("   ", normalized=True)]
    )
    encoder = Encoder(BpeRules(tokenizer.to_str()), mapped([]))
    rng = random.Random(1)
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        "<mask>",
        "<r>",
        "qq",
        "QQ",
        "zz",
        "E\u0301",
        "É",
        "é",
        "x",
        "ﬁ",
        "  ",
        "\u3000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_ids(tokenizer, text) for text in texts
    ]


def test_ignore_merges_encodes_vocabulary_words_directly(file, mapped):
    config = json.loads(Path(file).read_text(encoding="utf-8"))
    config["model"] |= {
        "ignore_merges": True,
        "merges": config["model"]["merges"][:300],
    }
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "unheardofness between friends<|endoftext|>"
    ids = Encoder(BpeRules(json.dumps(config)), mapped([])).encode(pa.array([text]))
    assert (
        ids.to_pylist() == [encode_ids(tokenizer, text)]
        and tokenizer.token_to_id("Ġfriends") in ids[0].as_py()
    )


def test_saved_lexicon_encodes_new_texts_unless_corrupted(spark, file, library, output):
    bpe = LexiconBpe.compile(documents(spark, [(1, " often often")]), file)
    bpe.save(spark, output)
    with pytest.raises(FileExistsError):
        bpe.save(spark, output)
    loaded = LexiconBpe.load(spark, output)
    assert loaded == bpe
    assert loaded.encode(
        documents(spark, [(2, "not often")])
    ).first().ids == encode_ids(library, "not often")
    filesystem.write_bytes(spark, f"{output}/{bpe.lexicon}", b"Made-up damage.")
    with pytest.raises(FileNotFoundError):
        LexiconBpe.load(spark, output)


def test_decoding_arbitrary_ids_matches_reference(spark, file, library):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(rng.choice([256, 256, 50_300])) for _ in range(rng.randrange(9))]
        for _ in range(2000)
    ]
    df = make_dataframe(
        spark, zip([*sequences, None, [None, -1, 50256]]), ids=pa.list_(pa.int32())
    )
    decoded = [
        row.decoded
        for row in LexiconBpe.compile(documents(spark, []), file).decode(df).collect()
    ]
    assert decoded == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "<|endoftext|>",
    ]


def test_sample_dataset_matches_reference_and_round_trips(spark, medium_dir, library):
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    encoded = (
        (doc_id, np.array(encode_ids(library, text), "<u4"), text.encode())
        for doc_id, text in rows
    )
    expected = [
        (doc_id, len(ids), sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(lexicon_tokens(spark, medium_dir).collect(), expected)


def test_empty_input_returns_no_rows(spark, file):
    docs = documents(spark, [])
    assert LexiconBpe.compile(docs, file).round_trip(docs).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(
        ValueError, match="a plain BPE model.*the byte-level split pattern"
    ):
        LexiconBpe.compile(documents(spark, []), tokenizer_path(PACKING_TOKENIZER_FILE))


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_matches_dict_and_is_minimal(mapped, entries, extra_words):
    transducer = mapped(entries.items())
    query_words = [*entries, *extra_words]
    is_known, ids = transducer.look_up(pa.array(query_words, pa.binary()))
    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries.get(word, []) for word in query_words]

    def get_residual(prefix):
        suffix_outputs = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        common_length = len(commonprefix(list(suffix_outputs.values())))
        return frozenset(
            (suffix, tuple(ids[common_length:]))
            for suffix, ids in suffix_outputs.items()
        )

    # Add 2 for the dedicated root and final states.
    assert transducer.states == 2 + len(
        {get_residual(word[: n + 1]) for word in entries for n in range(len(word))}
    )
