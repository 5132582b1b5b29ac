"""Queries that run the operators on a directory of corpus tables, given ``(spark, data_dir)``."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tarmac.llm.bpe import BpeCodec
from tarmac.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from tarmac.llm.decontamination import build_contamination_report
from tarmac.llm.line_dedup import deduplicate_lines
from tarmac.llm.minhash import MinHash
from tarmac.llm.near_dedup import find_near_duplicates
from tarmac.llm.pii import replace_personal_data
from tarmac.llm.reply_trees import turns_to_reply_trees
from tarmac.llm.tasks import make_arrow_udf
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.tokenizing import make_tokenize_fn, resolve_tokenizer_path
from tarmac.llm.top_k import is_finite, top_k
from tarmac.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, score_documents
from tarmac.runtime import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SURROGATE_SECRET_CONFIG_KEY = "spark.tarmac.surrogate.secret"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least 80% of a benchmark item, and which item."""
    docs, items = (table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return build_contamination_report(docs, items)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, with components quantized to 1/64."""
    quantized = transform("embedding", lambda x: floor(64 * x.cast("double")))
    valid_embeddings = table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("embedding"))
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenize = make_tokenize_fn(
        spark, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    write_token_files(table(spark, data_dir, "documents"), output_dir, tokenize)
    return read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the training split, which is 80% of the labeled documents."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    return ToxicityModel.fit(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the holdout set."""
    docs = table(spark, data_dir, "documents")
    return score_documents(docs, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates.

    The key is read from the session config ``spark.tarmac.surrogate.secret``. If it is unset, a
    public trial key is used, which lets anyone verify guesses of the original values.
    """
    key = spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, "trial key")
    return replace_personal_data(table(spark, data_dir, "documents"), key.encode())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    codec = BpeCodec(docs, resolve_tokenizer_path(BYTE_TOKENIZER))

    def compute_digests(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode_batch(texts)
        joined_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256(joined_ids),
            "decoded_sha256": _sha256(codec.decode_batch(ids)),
        }
        return pa.record_batch(columns).to_struct_array()

    digests_udf = make_arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return docs.select("doc_id", digests_udf("text").alias("digests")).select(
        "doc_id", "digests.*"
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and re-parse linear conversations, and return digests of the turns and loss text."""
    chats = format_conversations(turns_to_reply_trees(turns), template)
    parsed = chats.select(
        "conv_id",
        template.parse(col("text")).alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using word bigram shingles."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts])
