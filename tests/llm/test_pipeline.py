import random

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm.queries import BYTE_TOKENIZER
from tarmac.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_same_rows, create_df, rows_of
from tests.llm.corpora import documents, generate_text


def write_corpus(spark, output_dir, docs, labels, items):
    tables = {
        "documents": documents(spark, docs).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    clean = [(doc_id, generate_text(rng, 60)) for doc_id in range(100)]
    clean += [
        (100, None),
        (101, ""),
        (102, generate_text(rng, 30_000)),
        (None, "no id"),
        clean[9],
    ]
    # "groxa" is a made-up word that stands in for a toxic term.
    toxic = [
        (doc_id, f"{generate_text(rng, 30)} groxa {generate_text(rng, 9)}")
        for doc_id in range(200, 240)
    ]
    benchmark_text = generate_text(rng, 30)
    unique_line = generate_text(rng, 20)
    duplicate = (300, clean[0][1])
    partial_duplicate = (301, f"{clean[1][1]}\n{unique_line}")
    rewrapped = (
        400,
        "\n".join(" ".join(clean[2][1].split()[i : i + 20]) for i in (0, 20, 40)),
    )
    contaminated = (500, f"{generate_text(rng, 200)} {benchmark_text}")
    docs = [*clean, *toxic, duplicate, partial_duplicate, rewrapped, contaminated]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean[:100] + toxic]
    corpus_dir = write_corpus(
        spark, tmp_path, docs, labels, [(1, benchmark_text), (2, None)]
    )

    df, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_df, df = df, spark.read.parquet(f"{corpus_dir}/{name}")
        dropped_ids.append(
            {row[0] for row in rows_of(input_df)} - {row[0] for row in rows_of(df)}
        )
        assert df.dtypes == input_df.dtypes or stage is corpus_pipeline.encode
    assert dropped_ids == [set(range(200, 240)), {300}, {400}, {500}, set()]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded = [(doc_id, tokenizer.decode(ids)) for doc_id, ids, _ in rows_of(df)]
    assert_same_rows(
        decoded, [(doc_id, text or "") for doc_id, text in [*clean, (301, unique_line)]]
    )
    assert (
        spark.read.parquet(f"{corpus_dir}/line_dedup")
        .filter("n_chars <> length(text)")
        .isEmpty()
    )


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result.columns == ["doc_id", "ids", "n_tokens"] and rows_of(result) == []
