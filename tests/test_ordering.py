import random
import statistics
from datetime import date
from itertools import accumulate

import pytest

from tarmac.operators.ordering import (
    SortKey,
    get_max_buckets,
    compute_exact_medians,
    get_top_n_rows,
    with_running_totals,
    with_range_buckets,
)
from tests.helpers import assert_same_rows, create_df


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumulative_sum(spark, descending):
    rng, expected = random.Random(1), []
    for group, size in (("large", 900), ("small", 2), (None, 50)):
        values = sorted((rng.gauss(0, 1) for _ in range(size)), reverse=descending)
        amounts = [rng.randrange(5) for _ in values]
        cumulative_rows = zip(values, amounts, accumulate(amounts))
        expected += [(group, *row, sum(amounts)) for row in cumulative_rows]
    df = create_df(
        spark, [row[:3] for row in expected], "name string, value double, n long"
    )
    totals_df = with_running_totals(
        with_range_buckets(df, "value"), ["name"], "value", ["n"], descending
    )
    assert_same_rows(totals_df, expected)


def test_range_buckets_stay_balanced_on_skewed_values(spark):
    values = [0.0, 1.0, *(0.5 + step * 1e-13 for step in range(20_000))]
    df = create_df(spark, zip(values), "value double")
    bucket_sizes = [
        row["count"]
        for row in with_range_buckets(df, "value").groupBy("band").count().collect()
    ]
    assert max(bucket_sizes) <= 2 * len(values) / get_max_buckets(df)


def test_medians_are_exact(spark):
    rng = random.Random(2)
    uniform_values = [rng.random() for _ in range(1000)]
    columns = {
        "even": [1.0, 2.0, 3.0, 4.0],
        "tied": [0.0, 0.0, 0.0, 9.0, 9.0],
        "spread": uniform_values,
    }
    rows = [{name: value} for name, values in columns.items() for value in values]
    df = create_df(
        spark, rows, "even double, tied double, spread double, absent double"
    )
    expected = {name: statistics.median(values) for name, values in columns.items()}
    assert compute_exact_medians(df, df.columns) == expected


@pytest.mark.parametrize("max_sorted_rows", [1, 1000])
@pytest.mark.parametrize("limit", [0, 1, 57, 150, 300, 301])
def test_top_n_rows_match_sort_and_limit(spark, limit, max_sorted_rows):
    rng = random.Random(3)
    days = [date(2025, 1, 3), date(2025, 1, 2), date(25, 1, 1)]
    codes = [None, "B", "a", "Ö"]
    rows = [
        (rng.choice(days), rng.choice(codes), rng.random() < 0.5) for _ in range(200)
    ]
    rows += [(days[1], "a", True)] * 100
    sort_keys = [SortKey("day", descending=True), SortKey("code"), SortKey("flag")]
    df = create_df(spark, rows, "day date, code string, flag boolean")
    expected = sorted(
        rows, key=lambda row: (days.index(row[0]), codes.index(row[1]), row[2])
    )
    assert_same_rows(
        get_top_n_rows(df, sort_keys, limit, max_sorted_rows), expected[:limit]
    )
