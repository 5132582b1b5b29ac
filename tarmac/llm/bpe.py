"""BPE encoding and decoding with a finite-state transducer lexicon of frequent corpus words."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size

from tarmac.llm import arrays
from tarmac.llm.byte_bpe import Vocabulary
from tarmac.llm.tasks import (
    SLICE_BYTES,
    make_arrow_udf,
    write_shared_file,
    ship_library,
)
from tarmac.llm.transducer import Lexicon, compile_lexicon
from tarmac.operators.ordering import SortKey, get_value_at_rank
from tarmac.runtime import materialize

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_LENGTH = 48


class BpeCodec:
    """BPE encoder and decoder that follows the tokenizer file exactly.

    Word frequencies are computed over all of ``docs``. Up to ``lexicon_words`` of the most frequent
    words are encoded once and compiled into a lexicon that every executor memory-maps. Other words
    are encoded on the fly, so the lexicon affects only performance and the codec works on any text.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        lexicon_words: int = MAX_LEXICON_WORDS,
    ):
        spark = docs.sparkSession
        vocabulary = Vocabulary(tokenizer_path)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)
        words = self._frequent_words(docs, lexicon_words)
        entries = dict(
            zip(words.to_pylist(), vocabulary.merge(words).to_pylist(), strict=True)
        )
        entries |= {token: [token_id] for token, token_id in vocabulary.special.items()}
        self.lexicon_path = write_shared_file(
            spark, "lexicon", ".fst", compile_lexicon(entries)
        )
        spark.sparkContext.addFile(self.lexicon_path)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs; empty for null. Special tokens map to their own IDs."""
        return make_arrow_udf(self.encode_batch, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text, including special tokens; empty for null."""
        return make_arrow_udf(self.decode_batch, "string")(ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow batch like :meth:`encode`, for code already running inside a task."""
        lexicon = _load_lexicon(SparkFiles.get(self.lexicon_path.rpartition("/")[2]))
        return encode_texts(texts, self._vocabulary.value, lexicon)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode an Arrow batch like :meth:`decode`, for code already running inside a task."""
        return self._vocabulary.value.decode(ids)

    def _frequent_words(self, docs: DataFrame, limit: int) -> pa.Array:
        """Return up to ``limit`` most frequent words, excluding ties with rank ``limit + 1``."""
        ship_library(docs.sparkSession)
        vocabulary = self._vocabulary
        partial_counts_df = docs.select("text").mapInArrow(
            lambda batches: (
                c for b in batches for c in _count_words(b["text"], vocabulary.value)
            ),
            "word binary, uses long",
        )
        counts_df = partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
        is_candidate = (col("uses") > 1) & (length("word") <= MAX_LEXICON_WORD_LENGTH)
        candidates_df = materialize(counts_df.filter(is_candidate))
        cutoff = get_value_at_rank(
            candidates_df, SortKey("uses", descending=True), limit + 1
        )
        frequent_df = (
            candidates_df
            if cutoff is None
            else candidates_df.filter(col("uses") > cutoff)
        )
        return frequent_df.select("word").toArrow()["word"].combine_chunks()


def encode_documents(
    docs: DataFrame, tokenizer_path: str, lexicon_words: int = MAX_LEXICON_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for each row of ``docs``.

    Only ``doc_id`` and ``text`` are read. Each input row produces one output row, even if its ID is
    null or duplicated. Texts are never truncated, and null or empty texts produce no token IDs.
    Empty input produces empty output.
    """
    ids = BpeCodec(docs, tokenizer_path, lexicon_words).encode("text")
    encoded_df = docs.select("doc_id", ids.alias("ids"))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon
) -> pa.ListArray:
    """Encode texts by looking up each distinct word in the lexicon, falling back to BPE merges."""
    words, offsets = vocabulary.split(texts)
    dict_encoded = words.dictionary_encode()
    is_known, known_ids = lexicon.look_up(dict_encoded.dictionary)
    ids = pa.concat_arrays(
        [known_ids, vocabulary.merge(dict_encoded.dictionary.filter(~is_known))]
    )
    positions = (
        np.where(is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known))
        - 1
    )
    return arrays.gather_and_concat_lists(
        ids.take(positions), dict_encoded.indices, offsets
    )


def _count_words(texts: pa.Array, vocabulary: Vocabulary) -> list[pa.RecordBatch]:
    bounds = arrays.get_slice_bounds(arrays.get_byte_sizes(texts), SLICE_BYTES)
    counts = [
        vocabulary.split(texts[start:end])[0].value_counts() for start, end in bounds
    ]
    grouped = pa.Table.from_struct_array(pa.chunked_array(counts)).group_by(
        "values", False
    )
    totals = grouped.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
    return totals.rename_columns(["word", "uses"]).to_batches()


@lru_cache(maxsize=4)
def _load_lexicon(path: str) -> Lexicon:
    return Lexicon(path)
