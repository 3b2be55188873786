"""Cache tokenization results per distinct word, since merging is the slow part of BPE and most words repeat."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ladderworks.llm.arrays import to_list_array, list_offsets

CAPACITY_BYTES = 32 * 2**20

_WORDS_PER_BATCH = 256


class WordCache:
    """A per-worker cache of token IDs by word. Above `capacity_bytes`, words without a cache hit are evicted."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity_bytes: int = CAPACITY_BYTES,
    ):
        self._encode_words = encode_words
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._came_back = np.zeros(0, bool)

    def encode(self, text_offsets: np.ndarray, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, given a flat array of words and the offsets that delimit the texts."""
        num_cached = len(self._words)
        # Dictionary codes are assigned in order of first appearance, so cached words keep theirs and new words follow.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        batch_starts = range(num_cached, len(encoded.dictionary), _WORDS_PER_BATCH)
        new_ids = [
            self._encode_words(encoded.dictionary[start : start + _WORDS_PER_BATCH])
            for start in batch_starts
        ]
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        codes = encoded.indices[num_cached:].to_numpy()
        ids = self._ids.take(codes)
        self._came_back = np.pad(self._came_back, (0, len(self._words) - num_cached))
        self._came_back[codes[codes < num_cached]] = True
        if self._words.nbytes + self._ids.nbytes > self._capacity_bytes:
            self._words, self._ids = self._words.filter(
                self._came_back
            ), self._ids.filter(self._came_back)
            self._came_back = np.zeros(len(self._words), bool)
        return to_list_array(list_offsets(ids)[text_offsets], ids.flatten())
