import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col

from tarmac.llm.components import connected_components
from tarmac.llm.expressions import cumulative_sum
from tarmac.llm.groups import bounded_sample, with_group_minimum
from tarmac.llm.tasks import map_groups
from tests.helpers import assert_same_rows, create_df, rows_of, settings_changed


def test_cumulative_sum_across_chunk_boundaries(spark):
    arrays = [list(range(1, length + 1)) for length in (0, 1, 255, 256, 257, 1_000)]
    sums = create_df(spark, zip(arrays), "numbers array<int>").select(
        cumulative_sum(col("numbers"))
    )
    assert rows_of(sums) == [(list(accumulate(numbers)),) for numbers in arrays]


def test_group_minimum_across_salted_partitions(spark):
    rows = [("hot", value) for value in range(5, 105)] + [
        ("alone", 3),
        (None, 1),
        (None, 2),
    ]
    actual = with_group_minimum(
        create_df(spark, rows, "key string, value long"), "key", "value", 2
    )
    assert_same_rows(actual, [("hot", value, 5, 100) for value in range(5, 105)])


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(0, 5_000, 1, n), "id", 40) for n in (1, 7)
    )
    assert len(rows_of(sample_a)) == 40 and rows_of(sample_a) == rows_of(sample_b)


def test_map_groups_does_not_split_groups_at_batch_boundaries(spark):
    def count_by_key(batch):
        yield pa.RecordBatch.from_struct_array(batch["key"].value_counts())

    df = spark.range(300).select((col("id") % 30).alias("key"))
    with settings_changed(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = map_groups(df, "key", count_by_key, "values long, counts long")
        assert_same_rows(actual, [(key, 10) for key in range(30)])


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(40), 40)
    star_edges = [(999, node) for node in range(100, 200)]
    degenerate_edges = [(-5, -6), (-6, -5), (500, 500), (None, 3)]
    edges = create_df(
        spark,
        [*zip(chain, chain[1:]), *star_edges, *degenerate_edges],
        "a long, b long",
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 200), 999)
    ]
    assert_same_rows(connected_components(edges), [*expected, (-5, -6)])
