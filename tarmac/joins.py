"""Joins against lookup tables that grow with the data, such as weather and vocabularies."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tarmac.runtime import materialize, get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000
HASHED_ROWS_PER_TASK = 500_000
HOT_KEY_SAMPLE_FRACTION = 0.01


def broadcast_if_small(lookup_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow lookup table with few rows, or else a sort-merge join.

    Triggers a count unless ``row_count`` is provided. Spark's own estimate uses file size, but a
    few megabytes of well-compressed Parquet can hold many millions of rows.
    """
    return lookup_df.hint(
        "broadcast" if _is_broadcastable(lookup_df, row_count) else "merge"
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Left-join a lookup table of any size on its unique join key, handling skew in ``df``.

    A small lookup table is broadcast. A large one requires a shuffle, which would send all rows of
    a hot key to one task, so those rows are instead broadcast-joined to their few lookup rows.

    Because its key is unique, a large lookup table splits evenly into partitions that each fit in
    a task's hash table. This allows a shuffle hash join, so neither side is sorted.
    """
    key, row_count = list(key), lookup_df.count() if row_count is None else row_count
    if _is_broadcastable(lookup_df, row_count):
        return df.join(broadcast(lookup_df), key, "left")

    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(row_count / HASHED_ROWS_PER_TASK),
    )
    partitioned_lookup_df = lookup_df.repartition(num_partitions, *key).hint(
        "shuffle_hash"
    )

    def shuffle_hash_join(left_df: DataFrame) -> DataFrame:
        return left_df.repartition(num_partitions, *key).join(
            partitioned_lookup_df, key, "left"
        )

    hot_keys_df = broadcast(_find_hot_keys(df, key))
    if hot_keys_df.isEmpty():
        return shuffle_hash_join(df)
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, key, "left_semi"))
    hot_joined_df = df.join(hot_keys_df, key, "left_semi").join(
        hot_lookup_df, key, "left"
    )
    return shuffle_hash_join(df.join(hot_keys_df, key, "left_anti")).unionByName(
        hot_joined_df
    )


def _is_broadcastable(lookup_df: DataFrame, row_count: int | None) -> bool:
    return (lookup_df.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS


def _find_hot_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the keys whose row count exceeds half the average shuffle partition size.

    This yields at most two keys per partition. Counts are estimated from a sample, which affects
    only the join strategy for a row, never the join result.
    """
    counts_df = (
        df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    skew_threshold = counts_df.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(df.sparkSession)
    )
    return materialize(counts_df.filter(col("count") > skew_threshold).select(key))
