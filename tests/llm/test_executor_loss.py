"""Results must not change when data is recomputed after executor loss."""

import pytest

from tarmac.llm import queries
from tests.helpers import assert_same_rows, rows_of
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.token_file_round_trip,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, query):
    result = query(spark, tiny_dir)
    expected = rows_of(result)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
