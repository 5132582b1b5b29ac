"""A minimal acyclic transducer from words to id sequences, stored as a memory-mappable flat file.

Based on Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers"
(2000). Ids are emitted as early as possible: each arc outputs the common prefix of the remaining ids
of all words that traverse it. States with identical arcs are deduplicated, so words share suffixes
as well as prefixes.

The file contains little-endian 32-bit integers: the start state and the number of arcs; each arc's
key, ``state * 257 + label``, in ascending order; each arc's target; the offsets of the arcs'
outputs; and the outputs. A label is a byte, or 256 for the end of the word.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tarmac.llm import arrays

_END_LABEL = 256
_NUM_LABELS = 257
_FINAL_STATE = 0

_Arc = tuple[int, int, tuple[int, ...]]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer that maps exactly the given words to their ids."""
    state_ids: dict[tuple[_Arc, ...], int] = {(): _FINAL_STATE}
    open_states: list[list[_Arc]] = [[]]
    previous_word = b""

    def freeze_states(depth: int) -> None:
        """Register the open states beyond ``depth``, pushing common outputs towards the start.

        Words are added in sorted order, so no later word can add arcs to these states.
        """
        while len(open_states) > depth + 1:
            arcs = open_states.pop()
            common_output = (
                tuple(commonprefix([ids for _, _, ids in arcs]))
                if arcs[1:]
                else arcs[0][2]
            )
            state = tuple(
                (label, target, ids[len(common_output) :])
                for label, target, ids in arcs
            )
            label = previous_word[len(open_states) - 1]
            open_states[-1].append(
                (label, state_ids.setdefault(state, len(state_ids)), common_output)
            )

    for word in sorted(entries):
        prefix_length = len(commonprefix([previous_word, word]))
        freeze_states(prefix_length)
        open_states.extend([] for _ in word[prefix_length:])
        open_states[-1].append((_END_LABEL, _FINAL_STATE, tuple(entries[word])))
        previous_word = word
    freeze_states(0)
    start_state = state_ids.setdefault(tuple(open_states[0]), len(state_ids))

    keys, targets, offsets, outputs = [], [], [0], []
    for arcs, state in state_ids.items():
        for label, target, ids in sorted(arcs):
            keys.append(state * _NUM_LABELS + label)
            targets.append(target)
            outputs.extend(ids)
            offsets.append(len(outputs))
    return np.array(
        [start_state, len(keys), *keys, *targets, *offsets, *outputs], "<i4"
    ).tobytes()


class Lexicon:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i4", mode="r"))
        self._start, self.n_arcs = data[:2].tolist()
        section_ends = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, offsets, outputs = np.split(data[2:], section_ends)
        self._outputs = pa.ListArray.from_arrays(offsets, outputs)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon, and the id sequences of those words.

        The traversal is vectorized, advancing every word by one label per iteration.
        """
        data, offsets = arrays.flatten_strings(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END_LABEL)
        path_lengths = np.diff(offsets) + 1
        path_ends = np.cumsum(path_lengths)

        path_arcs = np.full(len(labels), -1, np.int32)
        positions = (path_ends - path_lengths)[: len(words) if self.n_arcs else 0]
        states = np.full(len(positions), self._start, np.int32)
        while len(positions):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), self.n_arcs - 1)
            has_arc = self._keys[arcs] == keys
            path_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        is_found = path_arcs[path_ends - 1] >= 0
        matched_arcs = path_arcs[np.repeat(is_found, path_lengths)]
        return is_found, arrays.gather_and_concat_lists(
            self._outputs,
            matched_arcs,
            arrays.lengths_to_offsets(path_lengths[is_found]),
        )
