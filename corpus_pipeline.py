"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage;
``sf_dir`` is the directory that also contains ``labels`` and ``benchmark``. Every stage except the
last preserves its input columns, including any extra ones.

Null and empty texts pass every filter and produce no token IDs. Texts are never truncated.
Rows with a null ID are filtered on their text but not deduplicated, and rows that share an ID are
kept or dropped together. Among duplicates, the document with the smallest ID is kept. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tarmac.llm.bpe import encode_documents
from tarmac.llm.decontamination import drop_contaminated
from tarmac.llm.line_dedup import drop_repeated_lines
from tarmac.llm.near_dedup import drop_near_duplicates
from tarmac.llm.queries import BYTE_TOKENIZER, table, fit_toxicity_model
from tarmac.llm.tokenizing import resolve_tokenizer_path
from tarmac.llm.toxicity import drop_toxic
from tarmac.runtime import new_scratch_path


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop documents it flags."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that lose every line, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the byte-level BPE ``ids`` and ``n_tokens`` for each document."""
    return encode_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of raw documents into token ids"
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    spark_config = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=spark_config)
        .getOrCreate()
    )
    run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
