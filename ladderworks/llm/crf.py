"""Linear-chain conditional random field for word-level language identification (Lafferty et al., ICML 2001)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladderworks.llm.arrays import (
    lengths_to_offsets,
    get_offsets_and_bytes,
    list_offsets,
    run_indices,
    positions_within_runs,
)

NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (1, 2, 3, 4)
HASH_BITS = 16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LEARNING_RATE = 0.2
_REGULARIZATION = 1.0
_BLOCK_WORDS = 512


class Words(NamedTuple):
    """Dictionary-encoded words: `codes` indexes into `distinct`, and `lengths` holds the word count of each text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace, strip non-letters and lowercase. Tokens with no letters are dropped."""
        tokens = pc.utf8_split_whitespace(texts.fill_null("").cast(pa.string()))
        encoded_tokens = tokens.flatten().dictionary_encode()
        words = pc.utf8_lower(
            pc.replace_substring_regex(encoded_tokens.dictionary, r"\PL+", "")
        ).dictionary_encode()
        codes = words.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
        has_letter = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
        return cls(
            words.dictionary,
            codes[has_letter],
            np.diff(lengths_to_offsets(has_letter)[list_offsets(tokens)]),
        )


class Lexicon(NamedTuple):
    """Common `words` and `listed`, their word-by-language membership matrix."""

    words: pa.Array
    listed: np.ndarray


@dataclass(frozen=True)
class Crf:
    """CRF model with one row of feature `weights` per label and a label-to-label `transitions` score matrix."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[Words, np.ndarray]],
        lexicon: Lexicon,
        batch_fraction: float,
    ) -> "Crf":
        """Maximize the L2-regularized log-likelihood with one AdaGrad step per batch of words and labels.

        `batch_fraction` is the approximate fraction of all examples in each batch, and scales the penalty.
        """
        num_labels = lexicon.listed.shape[1]
        model = cls(
            lexicon,
            np.zeros((num_labels, 2**HASH_BITS + num_labels)),
            np.zeros((num_labels, num_labels)),
        )
        accumulators = [
            np.full_like(model.weights, 1e-8),
            np.full_like(model.transitions, 1e-8),
        ]
        for words, labels in batches:
            gradients = model.gradients(words, labels)
            for params, gradient, accumulator, lr_scale in zip(
                (model.weights, model.transitions), gradients, accumulators, (1, 5)
            ):
                gradient = gradient - batch_fraction * _REGULARIZATION * params
                accumulator += gradient**2
                params += lr_scale * _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return cls(lexicon, model.weights.astype(np.float32), model.transitions)

    def gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the log-likelihood of `labels` with respect to the weights and transitions."""
        word_indices, feature_indices = map(
            np.concatenate, zip(*features(words.distinct, self.lexicon))
        )
        one_hot = np.eye(len(self.weights))[labels]
        non_initial = np.flatnonzero(positions_within_runs(words.lengths))
        scores = self._scores(len(words.distinct), [(word_indices, feature_indices)])[
            words.codes
        ]
        forward_backward = ForwardBackward(scores, words.lengths, self.transitions)
        errors = [
            np.bincount(words.codes, row, len(words.distinct))
            for row in (one_hot - forward_backward.marginals()).T
        ]
        return (
            np.array(
                [
                    np.bincount(
                        feature_indices, error[word_indices], self.weights.shape[1]
                    )
                    for error in errors
                ]
            ),
            one_hot[non_initial - 1].T @ one_hot[non_initial]
            - forward_backward.expected_transitions(),
        )

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each label for each word, conditioned on its whole text."""
        scores = self._scores(
            len(words.distinct), features(words.distinct, self.lexicon)
        )
        return ForwardBackward(
            scores[words.codes], words.lengths, self.transitions
        ).marginals()

    def _scores(
        self, num_words: int, active_features: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        scores = np.zeros((num_words, len(self.weights)), np.float32)
        for word_indices, feature_indices in active_features:
            for label, weights in enumerate(self.weights):
                scores[:, label] += np.bincount(
                    word_indices, weights[feature_indices], num_words
                )
        return scores


def features(
    words: pa.Array, lexicon: Lexicon
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature indices) per feature type: hashed n-grams, prefixes and suffixes, then lexicon."""
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        get_offsets_and_bytes(words)[1].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    offsets = lengths_to_offsets(lengths)
    word_indices = run_indices(lengths)
    remaining_chars = offsets[1:][word_indices] - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint32)
    for size in range(1, max(NGRAM_SIZES + AFFIX_SIZES) + 1):
        hashes = (hashes + np.roll(code_points, 1 - size)) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            is_within_word = remaining_chars >= size
            yield word_indices[is_within_word], _feature_index(
                hashes[is_within_word], kind=0
            )
        if size in AFFIX_SIZES:
            eligible_words = np.flatnonzero(lengths >= size)
            yield eligible_words, _feature_index(
                hashes[offsets[eligible_words]], kind=1
            )
            yield eligible_words, _feature_index(
                hashes[offsets[eligible_words + 1] - size], kind=2
            )
    lexicon_indices = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
    known_words = np.flatnonzero(lexicon_indices >= 0)
    match_indices, languages = np.nonzero(lexicon.listed[lexicon_indices[known_words]])
    yield known_words[match_indices], 2**HASH_BITS + languages


def _feature_index(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (
        ((hashes ^ (hashes >> 15) ^ np.uint32(kind)) * _HASH_MULTIPLIER)
        >> (32 - HASH_BITS)
    ).astype(np.intp)


class ForwardBackward:
    """Forward-backward algorithm, vectorized over a batch of sequences.

    Sequences are split into blocks and packed in time-major order, longest block first, so each recursion step is
    one matrix product over all blocks that reach that position. The messages at each block boundary are computed
    exactly from the other blocks' transfer matrices, so a long text adds only a few steps.
    """

    def __init__(
        self,
        scores: np.ndarray,
        lengths: np.ndarray,
        transitions: np.ndarray,
        block: int = _BLOCK_WORDS,
    ):
        block_counts = -(-lengths // block)
        block_sizes = np.minimum(
            lengths[run_indices(block_counts)]
            - positions_within_runs(block_counts) * block,
            block,
        )
        step_offsets = lengths_to_offsets(
            len(block_sizes) - np.cumsum(np.bincount(block_sizes, minlength=1))[:-1]
        )
        ranks = np.argsort(np.argsort(-block_sizes, kind="stable"))
        self._lengths = lengths
        self._seats = step_offsets[positions_within_runs(block_sizes)] + np.repeat(
            ranks, block_sizes
        )
        self._moves = np.exp(transitions - transitions.max()).astype(scores.dtype)
        self._evidence = np.empty_like(scores)
        self._evidence[self._seats] = np.exp(scores - scores.max(axis=1, keepdims=True))

        self._forward = self._evidence.copy()
        self._backward = np.ones_like(scores)
        forward_messages, backward_messages = self._across_blocks(
            block_counts, ranks, step_offsets
        )
        self._forward[ranks] *= forward_messages
        self._backward[step_offsets[block_sizes - 1] + ranks] = backward_messages
        spans = list(
            zip(
                step_offsets.tolist(),
                step_offsets[1:].tolist(),
                step_offsets[2:].tolist(),
            )
        )
        for prev_start, start, end in spans:
            unnormalized = (
                self._forward[prev_start : prev_start + end - start]
                @ self._moves
                * self._evidence[start:end]
            )
            self._forward[start:end] = _normalize_rows(unnormalized)
        for prev_start, start, end in reversed(spans):
            unnormalized = (
                self._backward[start:end] * self._evidence[start:end]
            ) @ self._moves.T
            self._backward[prev_start : prev_start + end - start] = _normalize_rows(
                unnormalized
            )

    def marginals(self) -> np.ndarray:
        return _normalize_rows(self._forward * self._backward)[self._seats]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition, summed over all sequences."""
        non_initial = np.flatnonzero(positions_within_runs(self._lengths))
        forward = self._forward[self._seats[non_initial - 1]]
        backward = (self._backward * self._evidence)[self._seats[non_initial]]
        return self._moves * (
            forward.T
            @ (backward / (forward @ self._moves * backward).sum(axis=1, keepdims=True))
        )

    def _across_blocks(
        self, block_counts: np.ndarray, ranks: np.ndarray, step_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the forward message into each block's first position and the backward message into its last."""
        linked_ranks = np.sort(ranks[np.repeat(block_counts > 1, block_counts)])
        transfers = self._evidence[linked_ranks, :, None] * np.eye(
            len(self._moves), dtype=self._moves.dtype
        )
        for start, count in zip(
            step_offsets[1:],
            (
                np.searchsorted(linked_ranks, np.diff(step_offsets)[1:])
                if len(linked_ranks)
                else ()
            ),
        ):
            unnormalized = (
                transfers[:count]
                @ self._moves
                * self._evidence[start + linked_ranks[:count], None, :]
            )
            transfers[:count] = unnormalized / unnormalized.sum(
                axis=(1, 2), keepdims=True
            )

        forward_messages, backward_messages = messages = np.ones(
            (2, len(ranks), len(self._moves)), self._moves.dtype
        )
        block_offsets = lengths_to_offsets(block_counts)
        transfer_indices = np.searchsorted(linked_ranks, ranks)
        for i in range(1, block_counts.max(initial=0)):
            forward_blocks = block_offsets[:-1][block_counts > i] + i - 1
            backward_blocks = block_offsets[1:][block_counts > i] - i
            forward = np.einsum(
                "bi,bij->bj",
                forward_messages[forward_blocks],
                transfers[transfer_indices[forward_blocks]],
            )
            backward = np.einsum(
                "bij,bj->bi",
                transfers[transfer_indices[backward_blocks]],
                backward_messages[backward_blocks],
            )
            forward_messages[forward_blocks + 1] = _normalize_rows(
                forward @ self._moves
            )
            backward_messages[backward_blocks - 1] = _normalize_rows(
                backward @ self._moves.T
            )
        return messages


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
