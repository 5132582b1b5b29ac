"""Conversions between Arrow string or list arrays and flat NumPy arrays with offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of :func:`flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def gather_and_concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each segment of ``indices``, gather the referenced lists and concatenate them."""
    gathered = lists.take(indices)
    return build_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return the distinct words, word indices and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_positions = np.flatnonzero(
        word_indices == pc.index(encoded.dictionary, "").as_py()
    )
    return (
        encoded.dictionary,
        np.delete(word_indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values so that every bit affects all others."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def get_byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or numeric list."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        return lengths * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()


def get_slice_bounds(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return consecutive row ranges whose sizes each sum to approximately ``target_size``."""
    return list(
        pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )
