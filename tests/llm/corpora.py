"""Helpers for generating small synthetic corpora and reading the sample tables."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row kept lines words score ids spans doc_key row_key salt secrets part".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "x",
    "naïve 😀 ΟΔΟΣ 漢字",
    "...",
    "a\r\nb\x0bc\x0cd\x00",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame with extra columns to expose name collisions."""
    docs = create_df(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        edit_type = rng.randrange(3 if len(words) > 1 else 2)
        words[pos : pos + (edit_type > 0)] = (
            [] if edit_type == 2 else [_make_word(rng.randrange(10**6))]
        )
    return " ".join(words)


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_sample_texts(data_dir: str) -> list[tuple]:
    docs = read_sample_table(data_dir, "documents")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings", "conversations"):
            conn.register(name, read_sample_table(data_dir, name))
        return pa.table(conn.sql(statement))


def _make_word(number: int) -> str:
    syllable = "bdklmnrstv"[number % 10] + "aeiou"[number // 10 % 5]
    return syllable + (_make_word(number // 50) if number >= 50 else "")
