import random
from fractions import Fraction

import pytest
import regex

from tarmac.llm import queries, statements
from tarmac.llm.decontamination import (
    SizePartition,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    run_duckdb_query,
)


def create_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingle_set(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_overlaps(docs, items, threshold):
    doc_shingles, item_shingles = (
        [(i, shingle_set(text)) for i, text in set(rows)] for rows in (docs, items)
    )
    pairs = [
        (d, i, len(item), len(item & doc))
        for d, doc in doc_shingles
        for i, item in item_shingles
        if item
    ]
    return [
        (*pair, pair[3] / pair[2])
        for pair in pairs
        if Fraction(*pair[:1:-1]) >= threshold
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_leaks_match_brute_force(spark, native_only, threshold):
    rng = random.Random(3)
    passages = [
        generate_text(rng, length)
        for length in (2, 5, 6, 9, 14, 20, 37, 70, 150, 600, 3_000)
    ]
    items = [
        *enumerate(passages + EDGE_CASE_TEXTS),
        (3, passages[3]),
        (None, passages[4]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        passages[0],
        f"{generate_text(rng, 80_000)} {passages[5]}",
    ]
    for passage in passages:
        for n_edits in (0, 1, 1, 2, len(passage) // 150, len(passage) // 50):
            variant = (
                apply_random_edits(rng, passage, n_edits)
                .upper()
                .replace(" ", rng.choice([" ", ",\n"]))
            )
            texts.append(
                f"{generate_text(rng, rng.randint(0, 300))} {variant} {generate_text(rng, 5)}"
            )
    docs = [*enumerate(texts), (None, texts[-6]), (len(texts) - 6, texts[-6])]

    actual = find_leaks(
        documents(spark, docs), create_benchmark_df(spark, items), float(threshold)
    )
    assert_same_rows(actual, brute_force_overlaps(docs, items, Fraction(threshold)))


def test_report_and_filter_handle_nulls_and_duplicates(spark):
    leaked_text = "one two three four five six"
    docs = documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (2, None),
            (None, leaked_text),
            (None, "clean"),
        ],
    )
    items = create_benchmark_df(spark, [(8, leaked_text), (7, leaked_text)])
    flagged = (True, 2, 7, 1.0)
    clean = (False, 0, None, 0.0)
    expected = [
        (1, *flagged),
        (1, *flagged),
        (2, *clean),
        (None, *flagged),
        (None, *clean),
    ]
    assert_same_rows(build_contamination_report(docs, items), expected)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [(2, None), (None, "clean")])


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "a b c d e f")]
    assert (
        rows_of(find_leaks(documents(spark, []), create_benchmark_df(spark, rows)))
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, rows), create_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_signature_length_is_bounded_for_large_items():
    lengths = [
        SizePartition.tuned(size, Fraction(4, 5)).minima
        for size in (4, 32, 1024, 2**30)
    ]
    assert lengths[0] < lengths[1] < lengths[2] == lengths[3] < 32


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(statements.BENCHMARK_CONTAMINATION, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
