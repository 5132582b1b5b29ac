import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import queries, statements
from tarmac.llm.minhash import MinHash
from tarmac.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    run_duckdb_query,
)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(rows, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [(i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i, _ in rows]


def make_duplicate_heavy_corpus():
    """Build a corpus of exact duplicates, near-threshold clusters, an edit chain and edge cases."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "Ünï",
        "ünï",
        *[generate_text(rng, 30)] * 120,
    ]
    for length in (12, 40, 90):
        base = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 1 + length // 15))
            for _ in range(70)
        ]
    texts.append(generate_text(rng, 80))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    long_text = generate_text(rng, 60_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("width, tile_side", [(2, 16), (5, 512)])
def test_groups_match_brute_force(spark, width, tile_side):
    rows = make_duplicate_heavy_corpus()
    actual = find_near_duplicates(
        documents(spark, rows), MinHash(shingle_words=width), tile_side
    )
    assert_same_rows(actual, brute_force_near_dedup(rows, width))


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (3, "a b c"),
        (None, "a b c d"),
    ]
    actual = find_near_duplicates(documents(spark, rows), MinHash(shingle_words=1))
    duplicate_group = [(1, 4, 1, True), (2, 5, 1, False), (2, 5, 1, False)]
    assert_same_rows(actual, [*duplicate_group, (3, 3, 3, True), (None, 4, None, True)])


def test_empty_input_preserves_columns(spark):
    docs = documents(spark, [])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and rows_of(deduped_df) == []


def test_signatures_estimate_jaccard_similarity():
    words = [f"w{i}" for i in range(1_000)]
    texts = pa.array([" ".join(words[:800]), " ".join(words[200:])])
    signatures = (
        MinHash(shingle_words=1, bands=400).sketch(texts).field("signature").to_pylist()
    )
    left, right = (np.frombuffer(signature, "<u4") for signature in signatures)
    assert np.mean(left == right) == pytest.approx(0.6, abs=0.04)


def test_query_matches_reference_sql(spark, tiny_dir):
    expected = run_duckdb_query(statements.NEAR_DUPLICATE_GROUPS, tiny_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, tiny_dir), expected)
