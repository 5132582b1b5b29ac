"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tarmac.llm import arrays

MAX_REMEMBERED_BYTES = 160 << 20

_BYTES_PER_ENTRY = 140
_BRACKETED_TOKEN_REGEX = re.compile(r"[<\[]\S*[>\]]")
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_PROBE_TEXT = " Two\twörds, it's\n12\v\u0301x\fΟΔΟΣ\r! The quick brown fox jumps over a lazy dog. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path on the submitting machine, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_tokenize_fn(
    spark: SparkSession, path: str, end_id: int | None = None
) -> Callable[[pa.Array], pa.ListArray]:
    """Create a function that tokenizes full texts in Spark tasks, without adding special tokens.

    If given, ``end_id`` is appended to each text's token ids. Null text is treated as empty.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def tokenize(texts: pa.Array) -> pa.ListArray:
        ids = _get_encoder(definition.value).encode(texts)
        if end_id is None:
            return ids
        values, offsets = arrays.flatten_lists(ids)
        values_with_end_id = np.insert(values, offsets[1:], end_id)
        return arrays.build_list_array(
            values_with_end_id, offsets + np.arange(len(offsets))
        )

    return tokenize


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "_Encoder":
    return _Encoder(definition)


class _Encoder(dict):
    """Per-worker tokenizer with a bounded cache from words to their packed token ids.

    A tokenizer that ignores whitespace and case encodes words independently, so caching each word
    gives the same ids many times faster. A probe text checks whether this tokenizer qualifies.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._size = 0
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {
            ord(c): normalized
            for c in _LATIN_LETTERS
            if (normalized := self._spelling_of(c))
        }
        self._plain_letters = frozenset(map(chr, self._spellings))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe_matches = self._word_by_word(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._ids(_PROBE_TEXT)
        ]
        self.by_word = probe_matches and all(
            _BRACKETED_TOKEN_REGEX.fullmatch(token.content) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.by_word:
            return self._word_by_word(texts)
        return pa.array(
            [self._ids(text or "") for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def __missing__(self, word: str) -> bytes:
        if self._plain_letters.issuperset(word):
            # Skip the slow normalizer and pre-tokenizer, which only remap letters in such a word.
            ids = [
                token.id
                for token in self._tokenizer.model.tokenize(
                    word.translate(self._spellings)
                )
            ]
        else:
            ids = self._ids(word)
        if self._size > MAX_REMEMBERED_BYTES:
            self.clear()
            self._size = 0
        self[word] = packed = array("i", ids).tobytes()
        self._size += _BYTES_PER_ENTRY + len(word) + len(packed)
        return packed

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        raw_words, *text_to_raw_words = arrays.split_on_whitespace(texts)
        words, *raw_word_to_words = arrays.split_on_whitespace(
            _normalize_words(raw_words)
        )
        packed = pa.array(
            map(self.__getitem__, words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        data, offsets = arrays.flatten_strings(packed)
        word_token_ids = arrays.build_list_array(data.view(np.int32), offsets // 4)
        return arrays.gather_and_concat_lists(
            arrays.gather_and_concat_lists(word_token_ids, *raw_word_to_words),
            *text_to_raw_words,
        )

    def _spelling_of(self, letter: str) -> str | None:
        """Return the normalized letter as the model receives it, or ``None`` if it splits a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return None
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(f"a{letter}a")
        )
        return pre_tokens[0][0][1:-1] if len(pre_tokens) == 1 else None

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _normalize_words(raw_words: pa.Array) -> pa.Array:
    """Rewrite ``Word,`` as ``word ,`` to share cache entries, where the affected end is ASCII."""
    data, offsets = arrays.flatten_strings(raw_words)
    has_multiple_bytes = np.diff(offsets) > 1
    first_indices, last_indices, data = (
        offsets[:-1][has_multiple_bytes],
        offsets[1:][has_multiple_bytes] - 1,
        data.copy(),
    )

    def is_ascii_letter(indices: np.ndarray) -> np.ndarray:
        return (data[indices] | 0x20) - np.uint8(ord("a")) < 26

    data[
        first_indices[
            is_ascii_letter(first_indices) & is_ascii_letter(first_indices + 1)
        ]
    ] |= 0x20
    split_indices = last_indices[
        is_ascii_letter(last_indices - 1) & np.isin(data[last_indices], list(b".,:;!?"))
    ]
    spaced_data = np.insert(data, split_indices, ord(" "))
    return arrays.build_binary_array(
        spaced_data, offsets + np.searchsorted(split_indices, offsets)
    ).view(pa.string())
