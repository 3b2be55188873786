"""A minimal acyclic finite-state transducer from words to id lists (Daciuk et al., 2000; Mihov and Maurel, 2001).

Words with a common prefix share arcs from the root. Ids are emitted on the earliest arc that determines them, so
words with a common suffix, in both bytes and ids, also share their trailing states. The compiled format consists
of flat int32 arrays, which are searched in place in a memory-mapped file without being deserialized.
"""

from collections.abc import Iterable, Sequence
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ladderworks.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_offsets_and_bytes,
    list_offsets,
)

# End-of-word label, outside the byte range. Every word ends with an arc with this label to state 0.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1
_INT_DTYPE = np.dtype("<i4")
_MAX_STATES = np.iinfo(_INT_DTYPE).max // _NUM_LABELS


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile distinct words and their ids into a serialized transducer.

    Words are added in sorted order, so a state can be frozen once a word diverges before reaching it. The common
    prefix of its arcs' outputs is then pushed onto its incoming arc, and it is merged with any equivalent state.
    """
    state_registry: dict[tuple, int] = {(): 0}
    open_states: list[list] = [[]]
    previous_word = b""

    def freeze_states_beyond(depth: int) -> None:
        while len(open_states) > depth + 1:
            arcs = open_states.pop()
            output_prefix = (
                arcs[0][1]
                if len(arcs) == 1
                else commonprefix([ids for _, ids, _ in arcs])
            )
            state = tuple(
                [
                    (label, ids[len(output_prefix) :], target)
                    for label, ids, target in arcs
                ]
            )
            open_states[-1].append(
                (
                    previous_word[len(open_states) - 1],
                    output_prefix,
                    state_registry.setdefault(state, len(state_registry)),
                )
            )

    for word, ids in sorted(entries):
        freeze_states_beyond(len(commonprefix([previous_word, word])))
        open_states += [[] for _ in range(len(word) + 1 - len(open_states))]
        open_states[-1].append((_END_LABEL, tuple(ids), 0))
        previous_word = word
    freeze_states_beyond(0)

    root = len(state_registry)
    if root >= _MAX_STATES:
        raise ValueError(
            f"These words need {root} states, and a transducer holds {_MAX_STATES}."
        )
    indexed_states = enumerate([*state_registry, open_states[0]])
    arcs = sorted(
        (state_id * _NUM_LABELS + label, target, ids)
        for state_id, state in indexed_states
        for label, ids, target in state
    )
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    sections = (
        [root, len(arcs)],
        keys,
        targets,
        lengths_to_offsets(list(map(len, outputs))),
        chain.from_iterable(outputs),
    )
    return np.fromiter(chain(*sections), _INT_DTYPE).tobytes()


class Transducer:
    """A memory-mapped compiled transducer. All workers on a host share one copy through the OS page cache."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _INT_DTYPE, "r"))
        self._root, self.arcs = data[:2].tolist()
        self.states = self._root + 1
        self._keys, self._targets, offsets, ids = np.split(
            data[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        )
        self._outputs = to_list_array(offsets, ids)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and each word's ids (empty if unknown). Traversal is vectorized across words."""
        offsets, data = get_offsets_and_bytes(words)
        labels = np.insert(data.astype(_INT_DTYPE), offsets[1:], _END_LABEL)
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words) if self.arcs else 0)
        positions = offsets[active_words] + active_words
        states = np.full(len(active_words), self._root, _INT_DTYPE)
        transitions = [np.zeros((2, 0), int)]
        while len(active_words):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), self.arcs - 1)
            has_arc = self._keys[arcs] == keys
            at_word_end = labels[positions] == _END_LABEL
            transitions.append([active_words[has_arc], arcs[has_arc]])
            is_known[active_words[has_arc & at_word_end]] = True
            is_active = has_arc & ~at_word_end
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        word_indices, arcs = np.concatenate(transitions, axis=1)
        word_indices, arcs = (
            word_indices[is_known[word_indices]],
            arcs[is_known[word_indices]],
        )
        outputs = self._outputs.take(arcs[np.argsort(word_indices, kind="stable")])
        arc_offsets = lengths_to_offsets(
            np.bincount(word_indices, minlength=len(words))
        )
        return is_known, to_list_array(
            list_offsets(outputs)[arc_offsets], outputs.flatten()
        )
