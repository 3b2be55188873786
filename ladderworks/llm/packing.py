"""Pack tokenized documents into training sequences, splitting only documents that exceed the capacity.

The packing plan is computed from the length histogram alone, which has at most `capacity` entries regardless of
corpus size. Each piece is then assigned a position from its length and its rank among pieces of that length.
"""

import json
import math
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from ladderworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    run_indices,
    positions_within_runs,
)
from ladderworks.llm.frames import (
    arrow_udf_column,
    map_batches,
    checkpoint_step,
    expand_struct,
)
from ladderworks.llm.packing_plan import GROUPS, plan_packing
from ladderworks.llm.word_cache import WordCache
from ladderworks.operators.running import add_cumulative_columns, cumulative_sum

CAPACITY = 4096

_ID_TYPE = np.dtype("<u4")

# Tokenizer pipeline steps known to split on whitespace and discard it, or to operate only within a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_REFINERS = ("ByteLevel", "Digits", "Punctuation")
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into pieces of `capacity` tokens. The last may be shorter.

    Each piece has `doc_id`, its index `piece`, `start`, `length`, and `ids` packed as little-endian uint32
    values. A null or empty text yields only `end_id`. Rows with duplicate or null ids are still processed, and
    other columns are dropped. `tokenizer_file` uses the tokenizers library format and is serialized with the job.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select("doc_id", "text"),
        partial(_tokenize_batches, definition, end_id, capacity),
        schema,
    )


def assign_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it. Sequences have no gaps.

    `pieces` requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Pieces of equal length are distributed
    by a hash of their id, so the result is independent of partitioning. Existing output columns are overwritten and
    other columns are preserved. Duplicate pieces each get their own position, and empty input returns no rows.
    """
    pieces = checkpoint_step(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(
        sorted(plan_packing(histogram, capacity, groups)), np.int64
    ).reshape(-1, 5)

    # Use about sqrt(n) blocks of sqrt(n) rows, so that ranking a heavily skewed length is spread over many tasks.
    num_blocks = math.isqrt(max(histogram.values(), default=0)) + 1
    df = pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    df = df.withColumn("block", pmod(xxhash64("doc_id", "piece"), lit(num_blocks)))
    df = add_cumulative_columns(
        df, ["length"], ["doc_id", "piece"], col("block"), rank=cumulative_sum(lit(1))
    )
    position = arrow_udf_column(
        df,
        partial(_locate_pieces, plan),
        "struct<sequence_id long, offset long>",
        "length",
        "rank",
    )
    return expand_struct(df, position).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids`, plus piece `doc_ids` and `offsets` for attention masks.

    Pieces with a duplicate or null `doc_id` are included like any other. Other columns are dropped, and empty
    input returns no rows.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _locate_pieces(plan: np.ndarray, lengths: pa.Array, ranks: pa.Array) -> pa.Array:
    length, first_sequence, num_sequences, per_sequence, offset = plan.T
    slot_offsets = lengths_to_offsets(num_sequences * per_sequence)
    slot = (
        slot_offsets[np.searchsorted(length, lengths.to_numpy())] + ranks.to_numpy() - 1
    )
    entry = np.searchsorted(slot_offsets, slot, "right") - 1
    sequence_index, piece_index = np.divmod(
        slot - slot_offsets[entry], per_sequence[entry]
    )
    fields = [
        first_sequence[entry] + sequence_index,
        offset[entry] + piece_index * length[entry],
    ]
    return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])


def _tokenize_batches(
    definition: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = _get_encoder(definition).encode(
            batch["text"].fill_null("").cast(pa.string())
        )
        offsets = list_offsets(encoded)
        ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id).astype(
            _ID_TYPE
        )
        token_counts = np.diff(offsets).astype(np.int64) + 1
        piece_counts = -(-token_counts // capacity)
        row_index = run_indices(piece_counts)
        piece_index = positions_within_runs(piece_counts)
        length = np.minimum(token_counts[row_index] - piece_index * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * capacity,
                "length": length,
                "ids": to_binary_array(
                    lengths_to_offsets(length) * _ID_TYPE.itemsize, ids
                ),
            }
        )


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer definition discards whitespace and never operates across word boundaries."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (definition.get(stage) or {steps_key: []}).get(
            steps_key, [definition.get(stage)]
        )

    splitter, *refiners = get_steps("pre_tokenizer", "pretokenizers") or [None]
    added_tokens = definition.get("added_tokens") or []
    return (
        splitter in _WORD_SPLITTERS
        and all(step["type"] in _WORD_REFINERS for step in refiners)
        and all(
            step in _WORD_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "_Encoder":
    return _Encoder(definition)


class _Encoder:
    """Worker-side tokenizer that caches ids per distinct word when words can be encoded independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            WordCache(self._encode_words)
            if _encodes_words_independently(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        words = pc.ascii_split_whitespace(texts)
        return self._cache.encode(list_offsets(words), words.flatten())

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one call, which is much cheaper than one per word. Offsets map tokens back to words."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_ends = np.fromiter((end for _, end in encoding.offsets), np.int64)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return to_list_array(
            np.searchsorted(token_ends, word_starts), pa.array(encoding.ids, pa.int32())
        )
