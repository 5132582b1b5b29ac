"""Exact order statistics that avoid sorting an entire table or group in a single task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tarmac.functions.dates import safe_lit
from tarmac.runtime import materialize, get_shuffle_partitions, union_by_name

BUCKET_COL = "band"
MAX_BUCKETS = 16_384
SAMPLED_ROWS_PER_BUCKET = 200
MAX_ROWS_SORTED_IN_ONE_TASK = 1_000_000


def get_max_buckets(df: DataFrame) -> int:
    """Return the maximum number of buckets :func:`with_range_buckets` creates in this session."""
    return min(4 * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)


def with_range_buckets(df: DataFrame, value_col: str) -> DataFrame:
    """Add a ``band`` column with the range bucket index of a non-null numeric column.

    Bucket boundaries are sampled quantiles, so buckets stay balanced on skewed distributions.
    The boundaries only affect partitioning, not results. Equal values share a bucket, so
    aggregate duplicates first.
    """
    df = materialize(df)
    num_buckets = get_max_buckets(df)
    sample_df = df.sample(
        min(1.0, num_buckets * SAMPLED_ROWS_PER_BUCKET / max(df.count(), 1)), seed=0
    )
    quantiles = sample_df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    inner_splits = sorted(set(filter(math.isfinite, quantiles))) or [0.0]
    splits = [-math.inf, *inner_splits, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=BUCKET_COL
    ).transform(df)
    return bucketed_df.withColumn(BUCKET_COL, col(BUCKET_COL).cast("int"))


def with_running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` columns.

    ``bucketed_df`` must have one row per group and ``order_col`` value, and a ``band`` bucket
    index that increases with that value. Each bucket is summed independently, starting from an
    offset row holding the sum of the preceding buckets. Windows over an entire group therefore
    process only one row per bucket.
    """
    direction = desc if descending else asc
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy(direction(BUCKET_COL)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    bucket_sums_df = bucketed_df.groupBy(*group_cols, BUCKET_COL).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = bucket_sums_df.select(
        *group_cols,
        BUCKET_COL,
        lit(True).alias("_opens_band"),
        *(
            (F.sum(c).over(offset_window) - col(c)).alias(f"running_{c}")
            for c in sum_cols
        ),
        *(F.sum(c).over(group_window).alias(f"total_{c}") for c in sum_cols),
    )
    combined_df = union_by_name(
        [
            bucketed_df.withColumns({f"running_{c}": col(c) for c in sum_cols}),
            offsets_df,
        ]
    )

    bucket_window = Window.partitionBy(BUCKET_COL, *group_cols).orderBy(
        desc("_opens_band"), direction(order_col)
    )
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    output_cols = [
        f"{prefix}_{name}" for prefix in ("running", "total") for name in sum_cols
    ]
    totals_df = combined_df.withColumns(
        {name: F.sum(name).over(running_window) for name in output_cols}
    )
    return totals_df.filter(col("_opens_band").isNull()).drop("_opens_band", BUCKET_COL)


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's non-null values, omitting columns with none.

    Spark's built-in ``median`` collects every distinct value into one buffer. This finds the
    middle ranks from cumulative counts instead.
    """
    numeric_df = df.select([col(name).cast("double") for name in columns])
    values_df = numeric_df.unpivot([], list(columns), "name", "value").dropna()
    counts_df = values_df.groupBy("name", "value").agg(count("*").alias("rows"))
    ranked_df = with_running_totals(
        with_range_buckets(counts_df, "value"), ["name"], "value", ["rows"]
    )

    twice_running = 2 * col("running_rows")
    total = col("total_rows")
    lower = F.min(when(twice_running >= total, col("value")))
    upper = F.min(when(twice_running > total, col("value")))
    return dict(ranked_df.groupBy("name").agg((lower + upper) / 2).collect())


class SortKey(NamedTuple):
    """A column name and sort direction. As in Spark, null is the lowest value."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        return desc(self.name) if self.descending else asc(self.name)

    def comes_before(self, value: Column) -> Column:
        lower, higher = (
            (value, col(self.name)) if self.descending else (col(self.name), value)
        )
        return (lower < higher) | (lower.isNull() & higher.isNotNull())


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[SortKey],
    limit: int,
    max_sorted_rows: int = MAX_ROWS_SORTED_IN_ONE_TASK,
) -> DataFrame:
    """Return the first ``limit`` rows ordered by ``keys``, which must include every column.

    A plain sort and limit would send up to ``limit`` rows from every partition to one task.
    Instead, value counts locate the cutoff: rows before it are selected with a filter, and only
    rows tied at the cutoff are sorted. While the ties exceed ``max_sorted_rows``, duplicates are
    collapsed into counts and the next key narrows down the remaining rows.
    """
    selected_dfs = []
    tied_df = _with_unit_count(df)
    remaining = limit
    for key in keys:
        cutoff = _find_cutoff(tied_df, key, remaining)
        if cutoff is None:
            return df if limit > 0 else df.limit(0)
        cutoff_value = safe_lit(cutoff[key.name])
        selected_dfs.append(tied_df.filter(key.comes_before(cutoff_value)))
        tied_df = tied_df.filter(col(key.name).eqNullSafe(cutoff_value))
        remaining = cutoff["_copies"]
        if cutoff["_entries"] <= max_sorted_rows:
            break
        tied_df = materialize(tied_df.groupBy(df.columns).agg(_sum_copies()))
    counted_df = union_by_name(
        [*selected_dfs, _take_top_n_counted(tied_df, keys, remaining)]
    )
    return counted_df.select("*", explode(sequence(lit(1), "_copies"))).select(
        df.columns
    )


def get_value_at_rank(df: DataFrame, key: SortKey, rank: int) -> Column | None:
    """Return the key's value at ``rank`` as a literal, or ``None`` if there are too few rows."""
    cutoff = _find_cutoff(_with_unit_count(df), key, rank)
    return None if cutoff is None else safe_lit(cutoff[key.name])


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("_copies", lit(1).cast("long"))


def _find_cutoff(counted_df: DataFrame, key: SortKey, limit: int) -> Row | None:
    """Find the key value at which the cumulative count reaches ``limit``.

    The result includes the number of tied rows (``_entries``) and copies needed (``_copies``).
    """
    value_counts_df = counted_df.groupBy(key.name).agg(
        _sum_copies(), count("*").alias("_entries")
    )
    return (
        _take_top_n_counted(value_counts_df, [key], limit).filter("_holds_cut").first()
    )


def _take_top_n_counted(
    counted_df: DataFrame, keys: Sequence[SortKey], limit: int
) -> DataFrame:
    """Return the first rows whose ``_copies`` sum to ``limit``, capping the last row's count."""
    sort_cols = [key.order() for key in keys]
    running_count = F.sum("_copies").over(
        Window.orderBy(sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    capped_count = least("_copies", limit - running_count + col("_copies"))
    return (
        counted_df.orderBy(sort_cols)
        .limit(limit)
        .withColumns({"_copies": capped_count, "_holds_cut": running_count >= limit})
        .filter(col("_copies") > 0)
    )


def _sum_copies() -> Column:
    return F.sum("_copies").alias("_copies")
