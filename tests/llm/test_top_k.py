import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tarmac.llm import queries, statements
from tarmac.llm.top_k import _Columns, _prune_candidates, top_k
from tests.helpers import assert_same_rows, create_df, rows_of
from tests.llm.corpora import run_duckdb_query


def create_vectors_df(spark, rows, element_type="long"):
    df = create_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return df.withColumns(
        {name: lit("extra") for name in ("score", "rank", "block", "shard")}
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        results += [
            (query_id, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("largest", [2, 40, 10**8])
def test_integer_results_match_brute_force_across_tiles(spark, largest):
    rng = random.Random(4)
    vectors = [
        [rng.randint(-largest, largest) for _ in range(21)] for _ in range(2_000)
    ]
    rows = list(enumerate(vectors + [vectors[0]] * 1_000))
    query_rows = rows[::60]
    actual = top_k(
        create_vectors_df(spark, query_rows),
        create_vectors_df(spark, rows),
        7,
        queries_per_tile=20,
    )
    assert sorted(rows_of(actual)) == brute_force_top_k(query_rows, rows, 7)


def test_handles_invalid_duplicate_and_short_vectors(spark):
    valid = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.5, 0.5, 9.0]),
        (5, [1.0, 2.0]),
    ]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    df = create_vectors_df(spark, [*valid, *invalid, valid[0], (2, [2.0])], "float")
    assert_same_rows(top_k(df, df, 20), brute_force_top_k(valid, valid, 20))


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        rows_of(top_k(non_empty_df, empty_df, 3))
        == rows_of(top_k(empty_df, non_empty_df, 3))
        == []
    )


def test_prunes_low_scoring_candidates_before_reading_all_dimensions():
    blocks = [np.array([0]), np.array([1])]
    query = _Columns.of(np.array([0]), np.array([[10.0], [1.0]]), blocks)
    chunk = _Columns.of(
        np.arange(100), np.array([np.arange(100.0), np.ones(100)]), blocks
    )
    chunk.matrix[1, :98] = (
        math.inf
    )  # Any of these candidates would rank first if not pruned.
    assert _prune_candidates(query, chunk, blocks, np.array([981.0]))[1].tolist() == [
        98,
        99,
    ]


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(statements.NEAREST_EMBEDDINGS, data_dir)
    actual = queries.nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(actual, expected)
