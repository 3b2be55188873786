"""Tests for chat layout normalization and lossless template round trips. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    repeat,
    size,
    struct,
    to_json,
    transform,
    when,
)

from ladderworks.llm.chat_layouts import (
    LAYOUTS,
    Field,
    normalize_turns,
    schema_fingerprint,
    collect_turns,
    profile_layouts,
)
from ladderworks.llm.chat_template import ChatTemplate
from ladderworks.llm.queries import conversation_digests
from ladderworks.session import preferring
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_dataframe,
    make_text,
    with_conflicting_columns,
)

TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    return make_dataframe(
        spark,
        [(json.dumps(v) if isinstance(v, dict | list) else v,) for v in values],
        record=pa.string(),
    )


def test_normalizes_turns_for_each_layout(spark):
    dialogue = [
        {"speaker": {"name": name}, "utterance": {"text": text}}
        for name, text in [("user", "Q"), ("bot", "A")]
    ]
    sharegpt = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        ({"prompt": "Q", "completion": "A"}, "prompt", EXCHANGE),
        (
            {"completion": None, "prompt": ""},
            "prompt",
            [("user", ""), ("assistant", "")],
        ),
        (
            {"system": "S", "question": "Q", "answer": "A", "meta": {"x": [1]}},
            "question",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"instruction": "Q", "input": "I", "output": 7},
            "instruction",
            [("user", "Q\n\nI"), ("assistant", "7")],
        ),
        ({"conversations": sharegpt}, "conversations", EXCHANGE),
        (
            {"prompt": "x", "messages": [{"role": "tool", "content": "T"}, {}]},
            "messages",
            [("tool", "T"), ("", "")],
        ),
        ({"dialogue": {"turns": dialogue}}, "dialogue", EXCHANGE),
        *(
            (invalid, None, None)
            for invalid in (
                {"messages": []},
                {"title": "no chat"},
                [1],
                "{cut off",
                "",
                None,
            )
        ),
    ]
    result = normalize_turns(
        with_conflicting_columns(
            records(spark, [case[0] for case in cases]), "layout", "turns", "_parsed"
        )
    )
    rows = result.collect()
    assert [(row.layout, row.turns) for row in rows] == [case[1:] for case in cases]
    assert (
        rows[0].fingerprint == rows[1].fingerprint
        and len({row.fingerprint for row in rows}) == len(cases) - 3
    )
    assert_conflicting_columns_preserved(result)


def test_supports_custom_layouts(spark):
    layouts = {"ticket": [Field("user", "ticket.body"), Field("assistant", "reply")]}
    assert (
        normalize_turns(
            records(spark, [{"ticket": {"body": "Q"}, "reply": "A"}]), layouts
        )
        .first()
        .turns
        == EXCHANGE
    )


def test_schema_fingerprint_selects_declared_layout(spark):
    ambiguous = {
        "prompt": "draft",
        "completion": "draft",
        "final": {"in": "Q", "out": "A"},
    }
    df = records(
        spark,
        [
            ambiguous,
            ambiguous | {"rating": 5},
            ambiguous | {"final": {"in": {"x": 1}, "out": "A"}},
        ],
    )
    layouts = {
        **LAYOUTS,
        "final": [Field("user", "final.in"), Field("assistant", "final.out")],
    }
    declared = {
        schema_fingerprint(json.loads(row.record)): "final" for row in df.collect()[::2]
    }
    actual = normalize_turns(df, layouts, declared).select("layout", "turns").collect()
    assert actual == [
        ("final", EXCHANGE),
        ("prompt", [("user", "draft"), ("assistant", "draft")]),
        (None, None),
    ]
    with pytest.raises(ValueError, match="final"):
        normalize_turns(df, LAYOUTS, declared)


def test_layout_profile_reports_unmatched_schemas(spark):
    df = records(
        spark,
        [{"prompt": "Q", "completion": "A"}] * 2 + [{"a.b": [{"c": 1}, {}]}, None, "{"],
    )
    assert {
        row.records: row[1:3]
        for row in profile_layouts(df).dropna(subset="fingerprint").collect()
    } == {
        2: (["completion", "prompt"], "prompt"),
        1: ([r"a\.b[].", r"a\.b[].c"], None),
    }
    assert profile_layouts(df.limit(0)).collect() == []


def test_concatenates_multipart_content_without_emitting_raw_json(spark):
    def make_chat(content):
        return {
            "messages": [
                {"role": "user", "content": content},
                {"role": "assistant", "content": "A"},
            ]
        }

    text = {"type": "text", "text": "Q"}
    image = {"type": "image_url", "image_url": {"url": "about:blank"}}
    chats = [
        make_chat([text]),
        make_chat(["", text]),
        make_chat([text, image]),
        make_chat({"text": "Q"}),
        make_chat([["Q"]]),
        make_chat("\ud800"),
    ]
    actual = [row.turns for row in normalize_turns(records(spark, chats)).collect()]
    assert actual == [
        EXCHANGE,
        EXCHANGE,
        None,
        None,
        None,
        [("user", "?"), EXCHANGE[1]],
    ]
    declared = {schema_fingerprint(chats[2]): "messages"}
    assert (
        normalize_turns(records(spark, chats[2:3]), declared=declared).first().turns
        == EXCHANGE
    )


def test_turn_over_twenty_million_characters_is_not_truncated(spark):
    answer = repeat(lit("abc"), col("id") + 7_000_000).alias("completion")
    record = when(
        col("id") == 0, to_json(struct(lit("Q").alias("prompt"), answer))
    ).otherwise("{}")
    columns = {
        "conv_id": col("id"),
        "segment": lit(0),
        "is_whole": lit(True),
        "record": record,
    }
    valid_row, invalid_row = conversation_digests(
        spark.range(2, numPartitions=1).withColumns(columns)
    ).collect()
    assert (valid_row.n_turns, valid_row.loss_chars) == (2, 21_000_000)
    assert valid_row.loss_sha256 == sha256(b"abc" * 7_000_000).hexdigest() and set(
        invalid_row
    ) == {1, None}


def test_collects_turns_in_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, 0, "user", "b"),
        (None, 0, "x", "y"),
    ]
    rows += [(1, 0, "user", "a")] * 2
    df = make_dataframe(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    assert dict(
        collect_turns(with_conflicting_columns(df, "turns", "segment"))
        .select("conv_id", "turns")
        .collect()
    ) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("x", "y")],
    }


def test_segmenting_long_conversations_preserves_digests(spark):
    rng = random.Random(3)
    roles = ("user", "assistant")
    rows = [
        (1, turn // 2, rng.choice(roles), f"{rng.random()} </turn> \\ 語")
        for turn in range(3000)
    ]
    rows += [
        (1, None, "assistant", None),
        *[(1, 7, "user", "again")] * 200,
        (2, 0, "assistant", "short"),
    ]
    rows += [(None, turn, "user", "x" * 3000) for turn in range(3)]
    rng.shuffle(rows)
    df = make_dataframe(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments = collect_turns(df, segment_bytes=2000)
    assert segments.agg(F.max(size("turns"))).first()[0] < 60
    assert segments.filter("is_whole").select("conv_id").collect() == [(2,)]

    messages = transform(
        "turns",
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("content")),
    )
    serialized_df = segments.withColumn(
        "record", to_json(struct(messages.alias("messages")))
    ).drop("turns")
    digests = conversation_digests(serialized_df).collect()
    assert len(digests) == 3
    for digest in digests:
        conv_rows = [
            (turn is None, turn, role, text or "")
            for conv_id, turn, role, text in rows
            if conv_id == digest[0]
        ]
        turns = [turn[2:] for turn in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        assert digest[1:5] == (
            len(turns),
            transcript_digest,
            len(loss_text),
            loss_digest,
        )
    assert (
        conversation_digests(serialized_df.limit(0)).collect()
        == collect_turns(df.limit(0)).collect()
        == []
    )


def test_renders_expected_text_and_loss_spans(spark):
    turns = [("user", "😀 ###"), ("assistant", r"\ </turn>")]
    row = (
        ChatTemplate()
        .render(make_dataframe(spark, [(turns,)], turns=TURNS_TYPE))
        .first()
    )
    assert (
        row.formatted
        == "### user: 😀 #\\##</turn>\n### assistant: \\\\ <\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"\\ <\/turn>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "|>\n", "<|end|>")]
)
def test_escaping_prevents_turn_injection_from_text_or_role(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "#",
        "\n",
        ":",
        " ",
        "<",
        "$1",
        "😀",
        template.opening,
        template.separator,
        template.closing,
    ]

    def make_noise():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["assistant", make_noise()]), make_noise())
            for _ in range(rng.randint(0, 5))
        ]
        for _ in range(400)
    ]
    chats += [
        [("assistant", text) for text in EDGE_CASE_TEXTS],
        [(None, make_text(200_000, 1))],
        [("assistant", "again")] * 3000,
    ]
    result = template.render(
        with_conflicting_columns(
            make_dataframe(spark, zip([*chats, None]), turns=TURNS_TYPE), "formatted"
        )
    )
    formatted = col("formatted")
    *parsed_rows, null_row = result.select(
        formatted,
        template.parse(formatted),
        template.text_under_loss(formatted, col("loss_spans")),
    ).collect()
    assert null_row == (None, None, None)
    for chat, (text, turns, loss_text) in zip(chats, parsed_rows, strict=True):
        assert turns == [(role or "", content or "") for role, content in chat]
        assert loss_text == "".join(
            content or "" for role, content in chat if role == "assistant"
        )
        assert text.count(template.closing) == len(chat)
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert ChatTemplate().render(normalize_turns(records(spark, []))).collect() == []


@pytest.mark.parametrize("closing", ["$", "\\end", "##"])
def test_rejects_markers_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
