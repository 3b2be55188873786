"""Word-level language identification, aggregated into a document-level prediction.

Labels are only available per document, so the model learns its transitions from synthetic code-switched
text, generated by splicing spans of labelled documents into each other.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from ladderworks.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_indices,
    slice_by_bytes,
)
from ladderworks.llm.crf import Crf, Lexicon, Words
from ladderworks.llm.frames import arrow_udf_column, checkpoint_step, expand_struct

UNDETERMINED = "und"
SAMPLE_ROWS = 2400
TRAINING_STEPS = 30

# Minimum number of sampled documents a word must appear in to be added to a language's lexicon.
_MIN_LEXICON_DOCUMENTS = 3
_MAX_INSERT_LENGTH = 24
# Bytes of text per training step, and the number of batches held on the driver at a time.
_BATCH_BYTES = 2**20
_BATCHES_HELD = 16
# Budget for each inference slice: bytes of text multiplied by the number of languages.
_SLICE_BUDGET = 2**24


@dataclass(frozen=True)
class LanguageModel:
    """The trained `languages` and the CRF that labels words with them. `crf` is None without training data."""

    languages: tuple[str, ...]
    crf: Crf | None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        steps: int = TRAINING_STEPS,
    ) -> "LanguageModel":
        """Train on the full text of at most `sample_rows` rows with non-null `text` and `lang`.

        The sample is split equally between languages, so a ValueError is raised if there are more languages than
        `sample_rows`. Sampling is hash-based, so the same input gives the same model. The sample is checkpointed
        and streamed in batches for one epoch, or as many as are needed to reach `steps` steps.
        """
        labelled = docs.select(
            "lang", "text", xxhash64("doc_id", "text").alias("draw")
        ).dropna()
        counts = dict(
            labelled.groupBy("lang").count().orderBy("lang").take(sample_rows + 1)
        )
        if not counts:
            return cls((), None)
        if len(counts) > sample_rows:
            raise ValueError(
                f"A sample of {sample_rows} rows cannot hold one of every language."
            )
        languages = tuple(counts)
        sample = checkpoint_step(
            _sample_per_language(labelled, counts, sample_rows), "language-sample"
        )
        total_bytes, max_lang_rows = sample.agg(
            F.sum(octet_length("text")), F.max("rows")
        ).first()
        num_batches = (
            min(math.ceil(total_bytes / _BATCH_BYTES), max_lang_rows)
            if total_bytes
            else 1
        )
        examples = _training_batches(
            sample, languages, num_batches, math.ceil(steps / num_batches)
        )
        return cls(
            languages, Crf.fit(examples, _lexicon(sample, languages), 1 / num_batches)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the majority language of the words in `text`, and its `score`.

        The score is the expected fraction of words in that language, so it is low for ambiguous or mixed-language
        texts. Ties are broken by language name. Texts that are null or contain no letters get `und` with score 0,
        as do all texts if the model has no languages. Existing columns with these names are overwritten.
        Long texts are not truncated, duplicate rows get the same result, and empty input returns no rows.
        """
        return expand_struct(
            docs,
            self._column(
                docs, self._identify, "struct<lang_pred string, score double>"
            ),
        )

    def label_words(self, docs: DataFrame) -> DataFrame:
        """Add a `words` array with each lowercased `word`, its most likely `lang` and that label's `probability`.

        Texts that are null or contain no letters have no words. Long texts are not truncated, duplicate rows get
        the same result, an existing `words` column is overwritten, and empty input returns no rows.
        """
        return_type = "array<struct<word string, lang string, probability double>>"
        return docs.withColumn(
            "words", self._column(docs, self._label_words, return_type)
        )

    def _column(
        self,
        docs: DataFrame,
        summarize: Callable[[Words, np.ndarray], pa.Array],
        return_type: str,
    ) -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            results = []
            for words in map(
                Words.of,
                slice_by_bytes(texts, _SLICE_BUDGET // max(len(self.languages), 4)),
            ):
                marginals = (
                    self.crf.marginals(words)
                    if self.crf
                    else np.zeros((len(words.codes), 1))
                )
                results.append(summarize(words, marginals))
            return pa.concat_arrays(results)

        # Without once=True, a filter on the result would evaluate the UDF a second time.
        return arrow_udf_column(docs, predict_batch, return_type, "text", once=True)

    def _identify(self, words: Words, marginals: np.ndarray) -> pa.Array:
        text_indices = run_indices(words.lengths)
        totals = np.array(
            [
                np.bincount(text_indices, lang_probs, len(words.lengths))
                for lang_probs in marginals.T
            ]
        )
        scores = np.minimum(totals.max(axis=0) / np.maximum(words.lengths, 1), 1.0)
        best_labels = np.where(
            words.lengths > 0, totals.argmax(axis=0), len(self.languages)
        )
        return pa.StructArray.from_arrays(
            [self._names(best_labels), scores], ["lang_pred", "score"]
        )

    def _label_words(self, words: Words, marginals: np.ndarray) -> pa.Array:
        fields = [
            words.distinct.take(words.codes),
            self._names(marginals.argmax(axis=1)),
            marginals.max(axis=1),
        ]
        return to_list_array(
            lengths_to_offsets(words.lengths),
            pa.StructArray.from_arrays(fields, ["word", "lang", "probability"]),
        )

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], sample_rows: int
) -> DataFrame:
    """Return a stratified sample with each row's rank (`place`) and its language's sample size (`rows`).

    Rows are pre-filtered by hash to reduce the shuffle.
    """
    rows_per_lang = sample_rows // len(counts)
    fractions = create_map(
        *(
            lit(item)
            for lang, count in counts.items()
            for item in (lang, 2 * (rows_per_lang + 8) / count)
        )
    )
    candidates = labelled.filter(
        shiftrightunsigned("draw", 11) / 2**53 < fractions[col("lang")]
    )
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    sampled = ranked.filter(col("place") <= rows_per_lang).drop("draw")
    return sampled.withColumn("rows", F.count("*").over(Window.partitionBy("lang")))


def _training_batches(
    sample: DataFrame, languages: tuple[str, ...], num_batches: int, num_epochs: int
) -> Iterator[tuple[Words, np.ndarray]]:
    """The sample in batches of labelled words, each with every language. A rare one's rows come round again."""
    stride = least("rows", lit(num_batches))
    batched = sample.select(
        explode(sequence(col("place") % stride, lit(num_batches - 1), stride)),
        "lang",
        "text",
    )

    @lru_cache(maxsize=1)
    def fetch_batches(first_batch: int) -> list[tuple[Words, np.ndarray]]:
        rows = batched.filter(
            batched[0].between(first_batch, first_batch + _BATCHES_HELD - 1)
        ).collect()
        batches = []
        for _, batch_rows in groupby(sorted(rows), itemgetter(0)):
            _, langs, texts = zip(*batch_rows)
            batches.append(
                _augment_with_code_switching(
                    Words.of(pa.array(texts)), np.array([*map(languages.index, langs)])
                )
            )
        return batches

    for first_batch in [*range(0, num_batches, _BATCHES_HELD)] * num_epochs:
        yield from fetch_batches(first_batch)


def _lexicon(sample: DataFrame, languages: tuple[str, ...]) -> Lexicon:
    def distinct_words(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        vocab_size = max(len(words.distinct), 1)
        text_indices, codes = np.divmod(
            np.unique(run_indices(words.lengths) * vocab_size + words.codes), vocab_size
        )
        return to_list_array(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            words.distinct.take(codes),
        )

    words = sample.select(
        "lang",
        explode(
            arrow_udf_column(sample, distinct_words, "array<string>", "text", once=True)
        ),
    )
    frequent = (
        words.toDF("lang", "word")
        .groupBy("word", "lang")
        .count()
        .filter(col("count") >= _MIN_LEXICON_DOCUMENTS)
    )
    entries = frequent.toArrow().sort_by("word")
    dict_encoded = entries["word"].combine_chunks().dictionary_encode()
    membership = np.zeros((len(dict_encoded.dictionary), len(languages)), bool)
    membership[
        dict_encoded.indices.to_numpy(),
        [*map(languages.index, entries["lang"].to_pylist())],
    ] = True
    return Lexicon(dict_encoded.dictionary, membership)


def _augment_with_code_switching(
    words: Words, labels: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Insert a span from a random text into every second text, and return the words with per-word labels."""
    rng = np.random.default_rng(0)
    texts = np.split(
        np.arange(len(words.codes)), lengths_to_offsets(words.lengths)[1:-1]
    )
    spliced = list(texts)
    for target in range(1, len(texts), 2):
        span = texts[rng.integers(len(texts))][
            -rng.integers(1, _MAX_INSERT_LENGTH + 1) :
        ]
        spliced[target] = np.insert(
            texts[target], rng.integers(len(texts[target]) + 1), span
        )
    word_indices = np.concatenate(spliced)
    lengths = np.array([len(text) for text in spliced])
    return (
        Words(words.distinct, words.codes[word_indices], lengths),
        np.repeat(labels, words.lengths)[word_indices],
    )
