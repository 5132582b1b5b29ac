"""Byte-level BPE vocabulary with pre-tokenization, exact BPE merging and decoding."""

import heapq
import json
import re
from functools import cache, cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tarmac.llm import arrays

# English contraction suffixes that are split into separate words when they follow an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_MAX_BULK_MERGE_WORD_LENGTH = 64


class Vocabulary:
    """Tokens and merge rules from a byte-level BPE ``tokenizers`` file with no normalizer."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        self.special = {t["content"].encode(): t["id"] for t in config["added_tokens"]}
        self._byte_ids = np.array([vocab[char] for char in byte_chars])

        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: content for content, i in self.special.items()}
        self._size = max(id_to_bytes) + 1
        self._contents = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._size + 1)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pair_keys = np.array(
            [vocab[left] * self._size + vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]
        self._no_merge = len(merges)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into words and per-text offsets. Merges never cross word boundaries."""
        data, offsets = arrays.flatten_strings(texts)
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True
        is_start = _mark_word_starts(data, is_boundary)
        is_start[
            arrays.concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        starts = np.flatnonzero(is_start)
        return arrays.build_binary_array(data, starts), np.searchsorted(starts, offsets)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by merging the leftmost lowest-rank pair until no merge applies."""
        data, offsets = arrays.flatten_strings(words)
        ids = self._byte_ids[data]
        word_indices = arrays.offsets_to_segment_ids(offsets)
        is_long = np.diff(offsets) > _MAX_BULK_MERGE_WORD_LENGTH
        chunks = self._merge_in_bulk(
            ids[~is_long[word_indices]], word_indices[~is_long[word_indices]]
        )
        for word_index in np.flatnonzero(is_long):
            merged = self._merge_long_word(
                ids[offsets[word_index] : offsets[word_index + 1]]
            )
            chunks.append((merged, np.full(len(merged), word_index)))
        ids, word_indices = (
            np.concatenate(column) for column in zip(*chunks, strict=True)
        )
        ordered_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
        return arrays.build_list_array(
            ordered_ids,
            arrays.lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each ID list to text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        values, offsets = arrays.flatten_lists(ids)
        safe_ids = np.where((values >= 0) & (values < self._size), values, self._size)
        data, token_offsets = arrays.flatten_strings(
            self._contents.take(safe_ids.astype(np.int32))
        )
        byte_strings = arrays.build_binary_array(data, token_offsets[offsets])
        try:
            return byte_strings.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    content.decode(errors="replace")
                    for content in byte_strings.to_pylist()
                ]
            )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        content, spans = data.tobytes(), []
        if any(token in content for token in self.special):
            longest_first = sorted(self.special, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            matches = (
                pattern.finditer(content, *bounds)
                for bounds in pairwise(offsets.tolist())
            )
            spans = [match.span() for match in chain.from_iterable(matches)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * self._size + right
        positions = np.minimum(
            np.searchsorted(self._pairs, pair_keys), len(self._pairs) - 1
        )
        return np.where(
            self._pairs[positions] == pair_keys, self._ranks[positions], self._no_merge
        )

    def _merge_in_bulk(self, ids: np.ndarray, word_indices: np.ndarray) -> list[tuple]:
        """Apply one merge per unfinished word per pass; return (token IDs, word indices) chunks."""
        finished = [(ids[:0], word_indices[:0])]
        ranks = np.empty(len(ids), np.int64)
        stale = np.arange(len(ids))
        while len(ids):
            ranks[stale] = self._no_merge
            stale = stale[stale < len(ids) - 1]
            stale = stale[word_indices[stale] == word_indices[stale + 1]]
            ranks[stale] = self._rank(ids[stale], ids[stale + 1])

            offsets = arrays.find_run_offsets(word_indices)
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            can_merge = best >> 32 < self._no_merge
            is_active = np.repeat(can_merge, np.diff(offsets))
            finished.append((ids[~is_active], word_indices[~is_active]))

            merge_positions = best[can_merge] & 0xFFFFFFFF
            ids[merge_positions], is_active[merge_positions + 1] = (
                self._merged[ranks[merge_positions]],
                False,
            )
            ranks[merge_positions] = ranks[np.maximum(merge_positions - 1, 0)] = -1
            ids = ids[is_active]
            word_indices = word_indices[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
        return finished

    def _merge_long_word(self, byte_ids: np.ndarray) -> np.ndarray:
        """Merge one word using a heap and a linked list, as bulk passes would take quadratic time."""
        ranks = self._rank_by_pair
        ids = [*byte_ids.tolist(), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or ids[next_pos[pos]] is None:
                return None
            return ranks.get(ids[pos] * self._size + ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(byte_ids))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return np.array([i for i in ids if i is not None])

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist(), strict=True))


def _mark_word_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts and the end of the data. Words never cross a boundary.

    A word is a run of letters, numbers, other symbols or whitespace. The last whitespace character
    before non-whitespace is its own word, unless it is a plain space, which prefixes the next word.
    """
    categories = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= categories[1:] != categories[:-1]

    last_spaces = np.flatnonzero(
        (categories[:-1] == _SPACE) & (categories[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the category of the character it belongs to."""
    categories = np.array(
        [_classify_character(chr(byte % 128)) for byte in range(256)], np.uint8
    ).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    non_ascii_categories = np.array(
        [_classify_character(chr(code_point)) for code_point in distinct], np.uint8
    )[inverse]
    categories[non_ascii] = np.repeat(
        non_ascii_categories, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return categories


@cache
def _classify_character(character: str) -> int:
    """Classify using the pre-tokenizer itself, as Unicode versions differ on new characters."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for category, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return category
    return _SPACE


def _bytes_to_unicode() -> list[str]:
    """Map bytes to tokenizer-file characters: visible ones unchanged, the rest from U+0100 on."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be compiled into a lexicon"
        )
