"""Split texts into overlapping word windows and extract hashed word and character n-gram features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarmac.llm import arrays

WINDOW_WORDS = 48
WINDOW_STRIDE = 40
FEATURE_BITS = 22
PADDING = -1

_SHORTEST_RUN = 3
_LONGEST_RUN = 6
_LONGEST_STEM = 9
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


class Features(NamedTuple):
    """Parallel arrays of word ids and feature slots, with one entry per feature occurrence."""

    words: np.ndarray
    slots: np.ndarray


class WordWindows:
    """A batch of texts, lower-cased and tokenized on ASCII whitespace and punctuation."""

    def __init__(self, texts: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            pc.utf8_lower(texts).fill_null(""), "", " "
        )
        data, offsets = arrays.flatten_strings(terminated_texts)
        word_mask = _IS_WORD_BYTE.take(data)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        encoded = arrays.build_binary_array(
            data[word_mask], arrays.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        self.words = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.word_offsets = np.searchsorted(starts, offsets)

        word_counts = np.diff(self.word_offsets)
        max_shifts = np.maximum(word_counts - WINDOW_WORDS, 0)
        self.window_offsets = arrays.lengths_to_offsets(
            (word_counts > 0) - (-max_shifts // WINDOW_STRIDE)
        )
        self.owners = arrays.offsets_to_segment_ids(self.window_offsets)
        index_in_text = np.arange(len(self.owners)) - self.window_offsets[self.owners]
        shifts = np.minimum(index_in_text * WINDOW_STRIDE, max_shifts[self.owners])
        self._starts = self.word_offsets[self.owners] + shifts

    def windows(self, window_idx: np.ndarray | slice) -> np.ndarray:
        """Return word ids with one column per window. Only texts shorter than a window are padded."""
        positions = self._starts[window_idx] + np.arange(WINDOW_WORDS)[:, None]
        in_bounds = positions < self.word_offsets[self.owners[window_idx] + 1]
        return np.where(in_bounds, self.numbers.take(positions, mode="clip"), PADDING)


def word_features(words: pa.Array) -> Features:
    slots = arrays.hash_strings(words) >> np.uint64(64 - FEATURE_BITS)
    return Features(np.arange(len(words)), slots.astype(np.int32))


def character_features(words: pa.Array) -> Features:
    """Extract hashed character n-grams and longer word prefixes, including word boundary markers."""
    data, offsets = arrays.flatten_strings(words)
    delimited_text = (
        np.insert(data, offsets, ord(" ")).tobytes().decode(errors="replace")
    )
    code_points = np.frombuffer(delimited_text.encode("utf-32-le"), np.uint32)
    char_word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
    word_ids = []
    slots = []
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, _LONGEST_STEM + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length >= _SHORTEST_RUN:
            start_word_ids = char_word_ids[: len(hashes)]
            is_valid = start_word_ids == char_word_ids[length - 2 :][: len(hashes)]
            if length > _LONGEST_RUN:
                is_valid &= code_points[: len(hashes)] == ord(" ")
            word_ids.append(start_word_ids[is_valid])
            slots.append((hashes[is_valid] >> (32 - FEATURE_BITS)).view(np.int32))
    return Features(np.concatenate(word_ids), np.concatenate(slots))
