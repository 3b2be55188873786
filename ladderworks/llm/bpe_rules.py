"""Pre-tokenization, merging and decoding for byte-level BPE definitions from the tokenizers library."""

import json
from heapq import heapify, heappop, heappush
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from ladderworks.llm.added_tokens import TextSplitter, token_placeholder
from ladderworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_offsets_and_bytes,
    interleave,
    list_offsets,
)
from ladderworks.llm.byte_bpe import bytes_to_unicode

# Contraction suffixes that the byte-level split pattern keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)

# Vectorized merging applies one merge per word per pass and rescans every word each time, so words longer
# than this are merged individually with a priority queue.
_SHORT_WORD_BYTES = 32


def validate_definition(definition: dict) -> None:
    """Raise ValueError if a tokenizer definition uses unsupported features."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    added_tokens = definition.get("added_tokens") or []
    requirements = {
        "a plain BPE model": model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options)),
        "a token for every byte": all(
            char in model["vocab"] for char in bytes_to_unicode().values()
        ),
        "the byte-level split pattern": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "the byte-level decoder": (definition.get("decoder") or {}).get("type")
        == "ByteLevel",
        "added tokens that also match inside words": not any(
            token["single_word"] for token in added_tokens
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer must have {' and '.join(unmet)}.")


class BpeRules:
    """Byte-level BPE encoding and decoding for a definition that has passed `validate_definition`."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        byte_to_char = bytes_to_unicode()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._byte_ids = [vocab[byte_to_char[byte]] for byte in range(256)]
        # Store the merges as sorted arrays too. The last entry is a sentinel for pairs with no merge rule.
        self._no_rank = len(config["model"]["merges"])
        rules = [(a << 32 | b, *rule) for (a, b), rule in self._merges.items()] + [
            (2**62, self._no_rank, 0)
        ]
        self._pairs, self._pair_ranks, merged_ids = np.array(sorted(rules)).T.copy()
        self._results = np.zeros(self._no_rank + 1, np.int32)
        self._results[self._pair_ranks] = merged_ids
        self._byte_pair_ranks = self._ranks(
            np.array(self._byte_ids)[:, None], np.array(self._byte_ids)
        )

        char_to_byte = {char: byte for byte, char in byte_to_char.items()}
        added_tokens = config.get("added_tokens") or []
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (
                *vocab.items(),
                *((token["content"], token["id"]) for token in added_tokens),
            )
        }
        self._tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

        # Words that map directly to a single token id, bypassing merges.
        self._whole = {token_placeholder(token): token["id"] for token in added_tokens}
        if config["model"].get("ignore_merges"):
            self._whole |= {
                id_to_bytes[token_id]: token_id for token_id in vocab.values()
            }
        self._whole_words = pa.array(self._whole, pa.binary())
        self._cutter = TextSplitter(config)
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Pre-tokenize non-null texts, returning per-text offsets and a flat binary array of words.

        Each word is either an added-token placeholder or a match of the split pattern.
        """
        segments_per_text = list(map(self._cutter.cut, texts.to_pylist()))
        segments = list(chain.from_iterable(segments_per_text))
        is_added = np.array([isinstance(segment, bytes) for segment in segments], bool)
        words = self._matches(list(compress(segments, ~is_added)))
        if is_added.any():
            words = interleave(
                is_added,
                pa.array([[word] for word in compress(segments, is_added)], words.type),
                words,
            )
        return (
            list_offsets(words)[lengths_to_offsets(list(map(len, segments_per_text)))],
            words.flatten(),
        )

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of non-empty words. Equivalent to calling `merge` on each."""
        is_single_token = pc.is_in(words, self._whole_words).to_numpy(
            zero_copy_only=False
        )
        is_unbatched = is_single_token | (
            pc.binary_length(words).to_numpy() > _SHORT_WORD_BYTES
        )
        batched_ids = self._merge_together(words.filter(~is_unbatched))
        unbatched_ids = pa.array(
            list(map(self.merge, words.filter(is_unbatched).to_pylist())),
            batched_ids.type,
        )
        return interleave(is_unbatched, unbatched_ids, batched_ids)

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids by repeatedly merging the lowest-rank adjacent pair, leftmost on ties."""
        if word in self._whole:
            return [self._whole[word]]
        merges = self._merges
        # The trailing None is a sentinel for both ends (index -1 wraps to it). None also marks merged-away slots.
        ids = [*map(self._byte_ids.__getitem__, word), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (rule, pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if (rule := merges.get(pair))
        ]
        heapify(heap)
        while heap:
            rule, left = heappop(heap)
            right = next_pos[left]
            if merges.get((ids[left], ids[right])) is not rule:
                continue
            ids[left], ids[right] = rule[1], None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for first, second in (prev_pos[left], left), (left, next_pos[left]):
                if rule := merges.get((ids[first], ids[second])):
                    heappush(heap, (rule, first))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_offsets, data = get_offsets_and_bytes(
            self._tokens.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        text_bytes = to_binary_array(
            token_offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
            data,
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _matches(self, segments: list[str]) -> pa.ListArray:
        """Return the split pattern's matches in each text segment, as UTF-8 bytes."""
        offsets = lengths_to_offsets(list(map(len, segments)))
        joined = "".join(segments)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        is_segment_boundary = np.zeros(len(code_points) + 1, bool)
        is_segment_boundary[offsets] = True
        is_word_start = _find_word_starts(
            code_points, self._kinds_of(code_points), is_segment_boundary
        )
        is_split_byte = np.append(data & 0xC0 != 0x80, True)
        is_split_byte[is_split_byte.copy()] = is_word_start
        return to_list_array(
            np.searchsorted(np.flatnonzero(is_word_start), offsets),
            to_binary_array(np.flatnonzero(is_split_byte), data),
        )

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE merges. `ranks` holds the merge rank of each token and the next one in its word."""
        offsets, data = get_offsets_and_bytes(words)
        ids = np.array(self._byte_ids, np.int32)[data]
        ranks = self._byte_pair_ranks[data, np.roll(data, -1)]
        ranks[offsets[1:] - 1] = self._no_rank
        while len(ids):
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < self._no_rank
            positions = best_merges[has_merge] & 0xFFFFFFFF
            if not len(positions):
                break
            ids[positions], ranks[positions] = (
                self._results[ranks[positions]],
                self._no_rank,
            )
            pos_with_prev = positions[positions > offsets[:-1][has_merge]]
            pos_with_next = positions[positions + 2 < offsets[1:][has_merge]]
            ranks[pos_with_prev - 1] = self._ranks(
                ids[pos_with_prev - 1], ids[pos_with_prev]
            )
            ranks[pos_with_next] = self._ranks(
                ids[pos_with_next], ids[pos_with_next + 2]
            )
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            offsets = offsets - lengths_to_offsets(has_merge)
        return to_list_array(offsets, ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._no_rank
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unseen code points are classified once by the tokenizers library and cached, to match its Unicode version.
        """
        char_classes = self._kinds[code_points]
        unseen = np.unique(code_points[char_classes == _UNSEEN]).tolist()
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in unseen:
            probes = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}.items()
            self._kinds[code_point] = next(
                (
                    char_class
                    for char_class, probe in probes
                    if len(pre_tokenize(probe + chr(code_point))) == 1
                ),
                _SPACE,
            )
        return self._kinds[code_points] if unseen else char_classes


def _find_word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_segment_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where split pattern matches start. Matches never cross a segment boundary.

    A match is a run of one character class. When whitespace precedes non-whitespace, its last character is split
    off and, if it is a space (U+0020), prefixed to the next match. An apostrophe at the start of a match followed
    by one of `_CONTRACTIONS` forms a match that ends with that suffix.
    """
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1:-1]
    is_word_start = is_segment_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_last_space
    apostrophe_positions = np.flatnonzero(
        is_word_start[:-1] & (code_points == ord("'"))
    )
    for suffix in _CONTRACTIONS:
        candidates = apostrophe_positions
        for offset, char in enumerate(suffix, start=1):
            candidates = candidates[~is_segment_boundary[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(char)]
        is_word_start[candidates + 1], is_word_start[candidates + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start
