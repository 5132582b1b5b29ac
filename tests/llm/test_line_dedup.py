import math
import random
import re
from fractions import Fraction

import pytest

from tarmac.llm import line_join, queries
from tarmac.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_texts,
)

SMALL_SLOT_COUNT = 512


def brute_force_line_dedup(rows, threshold=0.8):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            words = frozenset(re.findall(r"\S+", line.lower(), re.ASCII))
            if words and any(
                denominator * len(words & s) >= numerator * len(words | s) for s in seen
            ):
                removed.append(line_no)
            seen.add(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append(
            (
                doc_id,
                None if text is None else deduped_text,
                len(lines),
                len(removed),
                removed,
            )
        )
    return results


def make_duplicate_heavy_corpus():
    """Build a corpus with near-threshold lines of varied lengths, a hot line and frequent words."""
    rng = random.Random(2)
    lines = ["All rights reserved"] * 300 + ["", " "] * 10
    lines += [generate_text(rng, rng.randint(1, 9), vocabulary=12) for _ in range(150)]
    for length in (3, 5, 9, 20, 45, 70, 80, 130, 400):
        base = generate_text(rng, length)
        lines += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 5))
            for _ in range(40)
        ]
    long_line = generate_text(rng, 20_000, vocabulary=10**6)
    lines += [long_line, apply_random_edits(rng, long_line, 300).upper()]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)
    ] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_numpy_dedup_matches_brute_force_with_oversized_buckets(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr("tarmac.llm.line_join_numpy.POSTINGS_PER_BUCKET", 20)
    rows = make_duplicate_heavy_corpus()
    actual = deduplicate_lines(
        documents(spark, rows), threshold, SMALL_SLOT_COUNT, use_numpy=True
    )
    assert_same_rows(actual, brute_force_line_dedup(rows, threshold))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_native_dedup_matches_brute_force(spark, native_only, threshold):
    rows = make_duplicate_heavy_corpus()
    actual = deduplicate_lines(documents(spark, rows), threshold, SMALL_SLOT_COUNT)
    assert_same_rows(actual, brute_force_line_dedup(rows, threshold))


@pytest.mark.parametrize("threshold", [0.00001, 0.2, 0.8, 1.0])
def test_lines_match_across_size_classes(spark, threshold):
    texts = []
    for size in (4, 5, 8, 9, 16, 19, 32, 38, 64, 78, 128, 158, 256):
        min_size = math.ceil(size * Fraction(str(threshold)))
        for sizes in (
            (size, min_size),
            (min_size, size),
            (size, min_size - 1),
            (min_size - 1, size),
        ):
            words = [f"w{len(texts)}-{n}" for n in range(size)]
            texts.append("\n".join(" ".join(words[:n]) for n in sizes))
    rows = list(enumerate(texts))
    actual = deduplicate_lines(documents(spark, rows), threshold, SMALL_SLOT_COUNT)
    assert_same_rows(actual, brute_force_line_dedup(rows, threshold))


def test_splits_words_on_ascii_whitespace_only(spark):
    separators = [
        " ",
        "  ",
        "\t",
        "\v",
        "\f",
        "\r",
        " \t ",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
    ]
    rows = list(enumerate(f"{sep}a{sep}B{sep}c" for sep in separators))
    assert_same_rows(
        deduplicate_lines(documents(spark, rows), rarity_slots=1),
        brute_force_line_dedup(rows),
    )


def test_words_are_ordered_by_frequency_across_distinct_word_sets(spark):
    texts = ["a", "b", "c", "c b a", "b x", "c x", "c y"] + ["a a a"] * 50
    lines = line_join.summaries(
        documents(spark, list(enumerate(texts))), Fraction(1), 1 << 16
    )
    a, b, c, combined, *_ = (row["rarest"] for row in sorted(lines.collect()))
    assert combined == a + b + c


def test_counting_and_ranking_share_a_single_scan(spark, tmp_path):
    path = str(tmp_path / "documents")
    documents(spark, [(1, "a b a\nc"), (2, "b a")]).write.parquet(path)
    docs = spark.read.parquet(path).filter("doc_id is not null")
    lines = line_join.summaries(docs, Fraction(1), SMALL_SLOT_COUNT)
    assert len(lines.collect()) == 2
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[fingerprint", plan)
    assert not re.search(r"\[id=#\d+\] AS masks", plan)


def test_drop_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c d"),
        (2, "A B C D e\nnew"),
        (2, "A B C D e\nnew"),
        (3, "d c b a\n"),
    ]
    docs = documents(spark, [*rows, (4, None), (5, ""), (None, "a b c d")])
    deduped_df = drop_repeated_lines(docs, rarity_slots=SMALL_SLOT_COUNT)
    assert deduped_df.columns == docs.columns
    expected = [
        (1, "a b c d"),
        (2, "new"),
        (2, "new"),
        (4, None),
        (5, ""),
        (None, "a b c d"),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("use_numpy", [False, True])
def test_empty_input_returns_no_rows(spark, use_numpy):
    assert (
        rows_of(
            deduplicate_lines(documents(spark, []), 0.8, SMALL_SLOT_COUNT, use_numpy)
        )
        == []
    )


def test_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force_line_dedup(read_sample_texts(tiny_dir))
    assert_same_rows(queries.deduplicated_lines(spark, tiny_dir), expected)


def test_query_runs_without_python_udfs(spark, native_only, tmp_path):
    rows = [(1, "a b c d"), (2, "A B C D e\nnew")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.deduplicated_lines(spark, tmp_path), brute_force_line_dedup(rows)
    )
