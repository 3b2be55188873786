"""BPE encoding and decoding, with a precomputed lexicon that skips the merge step for most words.

A small set of words accounts for nearly all of any corpus. These words are counted across all documents, merged
once each, and compiled with their token ids into a minimal finite-state transducer. The transducer is written to
the checkpoint directory, distributed by Spark to every executor (including replacements for lost ones), and
memory-mapped by workers. Other words fall back to regular BPE merges, so the lexicon affects only encoding speed,
never the output.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ladderworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    interleave,
    list_offsets,
    slice_by_bytes,
)
from ladderworks.llm.bpe_rules import BpeRules, validate_definition
from ladderworks.llm.frames import (
    arrow_udf_column,
    map_batches,
    checkpoint_step,
    expand_struct,
)
from ladderworks.llm.transducer import Transducer, compile_transducer
from ladderworks.sources import filesystem
from ladderworks.sources.workspace import get_checkpoint_dir

LEXICON_WORDS = 2**17
LEXICON_WORD_BYTES = 48

_SLICE_BYTES = 2**20
# A task flushes its partial counts once it has seen this many distinct words.
_MAX_COUNTED_WORDS = 2**20


@dataclass(frozen=True)
class LexiconBpe:
    """A tokenizer `definition`, serialized with the job, and the file name of the `lexicon` on the executors."""

    definition: str
    lexicon: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        words: int = LEXICON_WORDS,
        word_bytes: int = LEXICON_WORD_BYTES,
    ) -> "LexiconBpe":
        """Build a tokenizer from a byte-level BPE file, with a lexicon of the most frequent words in `text`.

        The lexicon is limited to `words` words of at most `word_bytes` bytes each, which bounds the work on the
        driver. Words tied on frequency are either all included or all excluded. Empty input gives an empty lexicon.
        The file's normalizer, prefix space and added tokens are respected. Raises ValueError if it specifies an
        unsupported model or split pattern.
        """
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        validate_definition(json.loads(definition))
        partial_counts = map_batches(
            docs.select("text"),
            partial(_count_words, definition, word_bytes),
            "word binary, count long",
        )
        word_counts = (
            partial_counts.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > 1)
        )
        word_counts = checkpoint_step(word_counts, "word-counts")
        top_words = word_counts.filter(
            col("count") > _find_count_cutoff(word_counts, words)
        )
        ids = arrow_udf_column(
            top_words, partial(_apply_merges, definition), "array<int>", "word"
        )
        entries = zip(*top_words.select("word", ids).toArrow().to_pydict().values())
        return cls(
            definition,
            _distribute_lexicon(docs.sparkSession, compile_transducer(entries)),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the tokenizer and lexicon to a new folder, so later jobs can encode without recounting words."""
        if filesystem.exists(spark, folder):
            raise FileExistsError(f"{folder} exists already.")
        compiled = filesystem.read_bytes(spark, _shared_path(spark, self.lexicon))
        filesystem.write_bytes(
            spark, f"{folder}/tokenizer.json", self.definition.encode()
        )
        filesystem.write_bytes(spark, f"{folder}/{self.lexicon}", compiled)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LexiconBpe":
        """Load a tokenizer written by `save`.

        Raises FileNotFoundError if the lexicon is missing or does not match the checksum in its file name.
        """
        for name in filesystem.list_child_names(spark, folder, "lexicon-*.fst"):
            compiled = filesystem.read_bytes(spark, f"{folder}/{name}")
            if _lexicon_file_name(compiled) == name:
                definition = filesystem.read_bytes(
                    spark, f"{folder}/tokenizer.json"
                ).decode()
                return cls(definition, _distribute_lexicon(spark, compiled))
        raise FileNotFoundError(f"{folder} holds no whole lexicon.")

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add the token `ids` of `text`, overwriting any existing column of that name.

        The ids match those of the tokenizers library without added special tokens, truncation or padding, so an
        added token that appears literally in the text maps to its id. Null or empty texts have no ids. Long texts
        and words are encoded in full, duplicate rows are encoded independently, and empty input returns no rows.
        """
        return docs.withColumn(
            "ids", arrow_udf_column(docs, self._encode, "array<int>", "text")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `ids`, including special tokens, into `decoded`, overwriting any existing column of that name.

        A null array decodes to an empty string, null or unknown ids are skipped, and an incomplete character
        becomes U+FFFD. Arrays of any length are decoded in full, and empty input returns no rows.
        """
        return df.withColumn(
            "decoded", arrow_udf_column(df, self._decode, "string", "ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode in a single UDF, returning `ids` packed as little-endian uint32 values."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            packed = ids.flatten().to_numpy().astype("<u4")
            fields = [
                to_binary_array(list_offsets(ids) * packed.itemsize, packed),
                self._decode(ids),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return expand_struct(
            docs,
            arrow_udf_column(
                docs, encode_and_decode, "struct<ids binary, decoded string>", "text"
            ),
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            map(_get_encoder(self).encode, slice_by_bytes(texts, _SLICE_BYTES))
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        return _rules(self.definition).decode(ids)


class Encoder:
    """Worker-side encoder that looks words up in the lexicon and falls back to BPE merges on a miss."""

    def __init__(self, rules: BpeRules, lexicon: Transducer):
        self._rules, self._lexicon = rules, lexicon

    def encode(self, texts: pa.Array) -> pa.ListArray:
        offsets, words = self._rules.words(texts)
        dict_encoded = words.dictionary_encode()
        is_known, known_ids = self._lexicon.look_up(dict_encoded.dictionary)
        merged_ids = self._rules.merge_all(dict_encoded.dictionary.filter(~is_known))
        ids = interleave(is_known, known_ids.filter(is_known), merged_ids).take(
            dict_encoded.indices
        )
        return to_list_array(list_offsets(ids)[offsets], ids.flatten())


def _find_count_cutoff(word_counts: DataFrame, words: int) -> int:
    """Return the lowest count that at most `words` words exceed, using a histogram of the counts.

    The histogram is safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    """
    for count, num_words in sorted(
        word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        words -= num_words
        if words < 0:
            return count
    return 0


def _distribute_lexicon(spark: SparkSession, compiled: bytes) -> str:
    """Write a lexicon to the checkpoint directory under a content-addressed name and distribute it to executors."""
    name = _lexicon_file_name(compiled)
    path = _shared_path(spark, name)
    if not filesystem.exists(spark, path):
        filesystem.write_bytes(spark, path, compiled)
        spark.sparkContext.addFile(path)
    return name


def _lexicon_file_name(compiled: bytes) -> str:
    return f"lexicon-{sha256(compiled).hexdigest()[:32]}.fst"


def _shared_path(spark: SparkSession, name: str) -> str:
    return f"{get_checkpoint_dir(spark)}/ladderworks/{spark.sparkContext.applicationId}/{name}"


@lru_cache(maxsize=1)
def _rules(definition: str) -> BpeRules:
    return BpeRules(definition)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: LexiconBpe) -> Encoder:
    return Encoder(
        _rules(tokenizer.definition), Transducer(SparkFiles.get(tokenizer.lexicon))
    )


def _apply_merges(definition: str, words: pa.Array) -> pa.Array:
    return _rules(definition).merge_all(words)


def _count_words(
    definition: str, word_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within the task, so even the most frequent word emits only one row per flush."""

    def build_counts_batch() -> pa.RecordBatch:
        is_short = pc.binary_length(words).to_numpy() <= word_bytes
        return pa.record_batch(
            {"word": words, "count": counts.astype(np.int64)}
        ).filter(is_short)

    words, counts = pa.array([], pa.binary()), np.zeros(0)
    for batch in batches:
        slice_counts = [
            _rules(definition).words(texts)[1].value_counts()
            for texts in slice_by_bytes(batch["text"], _SLICE_BYTES)
        ]
        dict_encoded = pa.concat_arrays(
            [words, *(part.field("values") for part in slice_counts)]
        ).dictionary_encode()
        weights = np.concatenate(
            [counts, *(part.field("counts") for part in slice_counts)]
        )
        words, counts = dict_encoded.dictionary, np.bincount(
            dict_encoded.indices, weights
        )
        if (
            len(words) >= _MAX_COUNTED_WORDS
            or words.nbytes >= _MAX_COUNTED_WORDS * word_bytes
        ):
            yield build_counts_batch()
            words, counts = words[:0], counts[:0]
    yield build_counts_batch()
