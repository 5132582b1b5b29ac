"""Simple-8b integer encoding, from Anh and Moffat, "Index Compression Using 64-bit Words" (2010).

The top 4 bits of a word are a selector for how many values are packed into the other 60. Values
that need more than 60 bits, including all negative values, are escaped: an escape word stores the
top 4 bits and the next word stores the rest. Words never span blocks, so a block offset table
allows random access.
"""

import numpy as np

from tarmac.llm.arrays import lengths_to_offsets

VALUES_PER_BLOCK = 1024
ESCAPE_SELECTOR = 15

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120, 0])
SELECTOR_BIT_WIDTHS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 0])

_PAYLOAD_BITS = np.uint64(60)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and each block's starting word offset, plus the end offset."""
    values = values.astype(np.int64).view(np.uint64)
    densest_selectors = _find_densest_selectors(values)
    starts = _find_word_starts(densest_selectors, len(values))
    selectors = densest_selectors[starts]

    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, count, width, mask in _group_by_selector(selectors):
        packed = words[word_indices]
        value_starts = starts[word_indices]
        for slot in range(count):
            packed |= (values[value_starts + slot] & mask) << np.uint64(slot * width)
        words[word_indices] = packed

    high_bits = values[starts] >> _PAYLOAD_BITS
    escape_indices = np.flatnonzero(high_bits)
    words = np.insert(
        words,
        escape_indices,
        high_bits[escape_indices] | np.uint64(ESCAPE_SELECTOR) << _PAYLOAD_BITS,
    )
    starts = np.insert(starts, escape_indices, starts[escape_indices])
    return words, np.searchsorted(
        starts, np.arange(0, len(values) + VALUES_PER_BLOCK, VALUES_PER_BLOCK)
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode any run of whole blocks. Words with the same selector are unpacked together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for word_indices, count, width, mask in _group_by_selector(selectors):
        packed = words[word_indices]
        value_starts = starts[word_indices]
        for slot in range(count):
            values[value_starts + slot] = (packed >> np.uint64(slot * width)) & mask
    escape_indices = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    values[starts[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values.view(np.int64)


def _group_by_selector(selectors: np.ndarray):
    for selector in np.flatnonzero(np.bincount(selectors)):
        count = int(SELECTOR_COUNTS[selector])
        width = int(SELECTOR_BIT_WIDTHS[selector])
        yield np.flatnonzero(selectors == selector), count, width, np.uint64(
            (1 << width) - 1
        )


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within the block.

    If a selector fits, so do all lower ones, so counting those that fit gives the highest.
    """
    padded = np.full(
        -(-len(values) // VALUES_PER_BLOCK) * VALUES_PER_BLOCK, 1 << 31, np.uint32
    )
    padded[: len(values)] = np.minimum(values, 1 << 31)
    blocks = padded.reshape(-1, VALUES_PER_BLOCK)
    densest_selectors = np.zeros(blocks.shape, np.uint8)
    window_max = blocks
    window_size = 1
    for count, width in zip(
        SELECTOR_COUNTS[1:ESCAPE_SELECTOR].tolist(),
        SELECTOR_BIT_WIDTHS[1:ESCAPE_SELECTOR].tolist(),
        strict=True,
    ):
        window_max = np.maximum(
            window_max[:, : window_size - count], window_max[:, count - window_size :]
        )
        window_size = count
        fits = window_max < 1 << width
        if not fits.any():
            break
        densest_selectors[:, : fits.shape[1]] += fits
    return densest_selectors.ravel()


def _find_word_starts(densest_selectors: np.ndarray, n_values: int) -> np.ndarray:
    """Return the index of each word's first value under greedy packing, vectorized over blocks."""
    is_start = np.zeros(n_values, bool)
    positions = np.arange(0, n_values, VALUES_PER_BLOCK)
    block_ends = np.minimum(positions + VALUES_PER_BLOCK, n_values)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[densest_selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)
