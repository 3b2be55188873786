"""Byte-level BPE built on the tokenizers library from a token rank file.

The library merges characters, so each byte is mapped to a unique printable character. A token may end in
the middle of a UTF-8 character: its offsets then cover the whole character, and decoding concatenates all
bytes before interpreting them as text.
"""

import base64
import codecs
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ladderworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_offsets_and_bytes,
    list_offsets,
)
from ladderworks.llm.frames import arrow_udf_column, expand_struct
from ladderworks.llm.word_cache import WordCache

# Pre-tokenization regex for byte-level rank files. A token never spans two matches.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"

# Token IDs and offsets use several times the memory of their text, which leaves less for the word cache.
_CACHE_BYTES = 16 * 2**20

# Lookup table for the leading bytes of all UTF-8 whitespace characters and the ASCII control characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a character: visible Latin-1 maps to itself, and the rest to U+0100 and above."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(256 + i) for i, byte in enumerate(non_printable)
    }


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer whose vocabulary has one base64 token and its rank per line.

    The vocabulary is serialized with the job, so workers do not need access to the file.
    """

    ranks: bytes

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        return cls(Path(path).read_bytes())

    def encode(self, df: DataFrame) -> DataFrame:
        """Tokenize `text`, adding the token `ids` and their code point offsets as `starts` and `ends`.

        Null or empty text produces no IDs. There are no special tokens, so such strings are encoded as ordinary
        text. Existing columns with the three output names are overwritten. Long texts are not truncated,
        duplicate rows are encoded independently, and empty input returns no rows.
        """
        encoded = arrow_udf_column(
            df,
            lambda texts: _get_codec(self.ranks).encode(texts),
            f"struct<{_ENCODED_SCHEMA}>",
            "text",
        )
        return expand_struct(df, encoded)

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Like `encode`, but also add the decoded bytes as `decoded`. Both steps run in one Python worker."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = _get_codec(self.ranks).encode(texts)
            decoded = _get_codec(self.ranks).decode(encoded.field("ids"))
            return pa.StructArray.from_arrays(
                [*encoded.flatten(), decoded], [*encoded.type.names, "decoded"]
            )

        return expand_struct(
            df,
            arrow_udf_column(
                df,
                encode_and_decode,
                f"struct<{_ENCODED_SCHEMA}, decoded binary>",
                "text",
            ),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `ids`, adding the raw bytes as `decoded` and the UTF-8 string as `decoded_text`.

        A null `ids` array produces empty results, and a null or unknown ID decodes to U+FFFD. A character
        truncated at either end also becomes U+FFFD, but only in `decoded_text`. Existing columns with the two
        output names are overwritten.
        """
        decoded = arrow_udf_column(
            df, lambda ids: _get_codec(self.ranks).decode(ids), "binary", "ids"
        )
        decoded_text = make_valid_utf8(col("decoded").cast("string"))
        return df.withColumn("decoded", decoded).withColumn(
            "decoded_text", decoded_text
        )

    def spell(self, df: DataFrame) -> DataFrame:
        """Add `tokens`, the decoded string for each ID in `ids`.

        A character split across tokens is assigned to the last one. A null `ids` array produces no tokens, and
        a null or unknown ID becomes U+FFFD. Long arrays are not truncated, an existing `tokens` column is
        overwritten, and empty input returns no rows.
        """
        tokens = arrow_udf_column(
            df, lambda ids: _get_codec(self.ranks).spell(ids), "array<string>", "ids"
        )
        return df.withColumn("tokens", tokens)


@lru_cache(maxsize=1)
def _get_codec(ranks: bytes) -> "_Codec":
    return _Codec(ranks)


class _Codec:
    """Tokenizer state that each worker builds once from the ranks and reuses across tasks."""

    def __init__(self, ranks: bytes):
        byte_to_char = bytes_to_unicode()
        entries = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in entries
        }
        self._tokenizer = _tokenizer(vocabulary)
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)

        char_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}
        tokens = ["�".encode()] * (max(vocabulary.values()) + 2)
        for token, rank in vocabulary.items():
            tokens[rank] = token.translate(char_to_byte).encode("latin-1")
        self._tokens = pa.array(tokens, pa.binary())
        self._starts_inside = np.array(
            [_is_continuation_byte(token[0]) for token in tokens]
        )
        self._characters = np.array(
            [
                sum(not _is_continuation_byte(byte) for byte in token)
                for token in tokens
            ],
            np.int32,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self._cache.encode(*_words(texts))
        row_offsets = list_offsets(ids)
        flat_ids = ids.flatten().to_numpy()
        char_offsets = np.zeros(len(flat_ids) + 1, np.int32)
        np.cumsum(self._characters[flat_ids], out=char_offsets[1:])
        text_starts = np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        starts = char_offsets[:-1] - text_starts - self._starts_inside[flat_ids]
        ends = char_offsets[1:] - text_starts
        fields = [
            ids,
            to_list_array(row_offsets, starts),
            to_list_array(row_offsets, ends),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "starts", "ends"])

    def decode(self, ids: pa.Array) -> pa.Array:
        row_offsets, tokens = self._look_up(ids)
        token_offsets, data = get_offsets_and_bytes(tokens)
        return to_binary_array(token_offsets[row_offsets], data)

    def spell(self, ids: pa.Array) -> pa.Array:
        row_offsets, tokens = self._look_up(ids)
        tokens, token_strings = tokens.to_pylist(), []
        for start, end in zip(row_offsets, row_offsets[1:]):
            decoder = codecs.getincrementaldecoder("utf-8")("replace")
            token_strings += [
                decoder.decode(tokens[i], final=i == end - 1) for i in range(start, end)
            ]
        return to_list_array(row_offsets, pa.array(token_strings, pa.string()))

    def _look_up(self, ids: pa.Array) -> tuple[np.ndarray, pa.Array]:
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        row_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return row_offsets, self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _tokenizer(vocabulary: dict[str, int]) -> Tokenizer:
    """Build a BPE tokenizer, deriving the merge rules because rank files do not list them.

    Two tokens merge if their concatenation is in the vocabulary, lowest rank first.
    """
    merges = [
        (token[:i], token[i:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for i in range(1, len(token))
        if token[:i] in vocabulary and token[i:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    splitter = pre_tokenizers.Split(Regex(PATTERN), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([splitter, byte_level])
    return tokenizer


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into words, returning each text's offset into the word array and the words.

    Splits occur only where a `PATTERN` match is guaranteed to end: before a space followed by a visible
    character, and before a newline preceded by visible ASCII.
    """
    text_offsets, data = get_offsets_and_bytes(texts.fill_null(""))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[1:-1] |= (
        (data[1:] == ord("\n")) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return np.searchsorted(word_offsets, text_offsets), to_binary_array(
        word_offsets, data
    ).view(pa.string())
