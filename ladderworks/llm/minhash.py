"""Word n-gram sets, MinHash LSH banding and exact Jaccard similarity, computed within a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ladderworks.llm.arrays import list_offsets, run_indices

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURE_CHUNK_SIZE = 1024
_MATRIX_CELLS = 2**21


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct word n-grams.

    Texts are lowercased and split on whitespace. A text with fewer than `n` words forms a single n-gram,
    and all texts with no words, including nulls, share the same n-gram.
    """
    words = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(texts.fill_null("")))
    )
    dict_encoded = words.flatten().dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        dict_encoded.indices.to_numpy()
    ]
    offsets = list_offsets(words).tolist()
    for start, end in zip(offsets, offsets[1:]):
        width = min(n, end - start)
        ngrams = hashes[start : end - width + 1].copy()
        for shift in range(1, width):
            ngrams *= _ROLLING_HASH_MULTIPLIER
            ngrams += hashes[start + shift : end - width + 1 + shift]
        ngrams.sort()
        yield ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]


@dataclass(frozen=True)
class Banding:
    """LSH banding of a signature of `bands` * `rows` MinHash values. Sets that match on any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the banding with the most rows per band (the fewest false positives) that still reaches `recall`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie above 0 and up to 1, and the recall between 0 and 1."
            )
        for rows in range(max_hashes, 0, -1):
            options = (cls(bands, rows) for bands in range(1, max_hashes // rows + 1))
            if banding := next(
                (option for option in options if option.recall(threshold) >= recall),
                None,
            ):
                return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match on at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one 64-bit hash per band. Each band uses its own multipliers to avoid cross-band collisions."""
        permutations, band_multipliers = self._multipliers
        values = (ngrams >> np.uint64(32)).astype(np.uint32)
        chunk_starts = range(0, len(values), _SIGNATURE_CHUNK_SIZE)
        signature = np.min(
            [
                (permutations * values[start : start + _SIGNATURE_CHUNK_SIZE]).min(
                    axis=1
                )
                for start in chunk_starts
            ],
            axis=0,
        )
        return (
            (signature.reshape(self.bands, self.rows) * band_multipliers)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        """Multipliers derived only from signature position. They are odd, so each one permutes the hash space."""
        positions = range(self.bands * self.rows)
        multipliers = np.array(
            [xxhash.xxh3_64_intdigest(b"%d" % position) | 1 for position in positions],
            np.uint64,
        )
        return multipliers.astype(np.uint32)[:, None], (
            multipliers * _ROLLING_HASH_MULTIPLIER
        ).reshape(self.bands, self.rows)


def jaccard_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity between the sets in `left` and `right`.

    Intersection sizes are a product of binary incidence matrices over the n-grams shared by two or more sets,
    computed in column chunks to bound memory usage.
    """
    sets = left if right is left else [*left, *right]
    sizes = np.array([len(ngrams) for ngrams in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    ngrams, set_indices = ngrams[order], run_indices(sizes)[order]
    is_duplicate = np.concatenate([[False], ngrams[1:] == ngrams[:-1]])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    chunk_width = math.ceil(_MATRIX_CELLS / len(sets))
    for first_column in range(0, columns[-1] + 1 if len(columns) else 0, chunk_width):
        start, end = np.searchsorted(
            columns, [first_column, first_column + chunk_width]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        intersections += incidence[: len(left)] @ incidence[-len(right) :].T
    if right is left:
        np.fill_diagonal(intersections, sizes)
    return intersections / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersections
    )
