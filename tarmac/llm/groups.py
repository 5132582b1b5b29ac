"""Grouping and sampling helpers that are robust to key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from tarmac.runtime import get_shuffle_partitions

_HASH_RANGE = 1 << 52


def with_group_minimum(
    df: DataFrame, key: str, value: str, min_size: int = 1
) -> DataFrame:
    """Add each group's minimum value (``lowest``) and row count (``group_size``) to its rows.

    Rows with a null key and groups with fewer than ``min_size`` rows are dropped. Keys are salted
    to handle skew, so the per-key window only processes one partial aggregate per salt bucket.
    """
    salted = df.withColumn(
        "salt", hash_bucket(col(value), get_shuffle_partitions(df.sparkSession))
    )
    partial_aggs = salted.groupBy(key, "salt").agg(
        F.min(value).alias("low"), count("*").alias("size")
    )
    key_window = Window.partitionBy(key)
    group_stats = partial_aggs.select(
        key,
        "salt",
        F.min("low").over(key_window).alias("lowest"),
        F.sum("size").over(key_window).alias("group_size"),
    )
    eligible_groups = group_stats.filter(col("group_size") >= min_size)
    return salted.join(eligible_groups.hint("merge"), [key, "salt"]).drop("salt")


def hash_bucket(value: Column, n_buckets: Column | int) -> Column:
    """Deterministically assign a value to one of ``n_buckets`` uniform hash buckets."""
    return pmod(xxhash64(value), lit(n_buckets)).cast("int")


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows for model fitting, taking those with the lowest key hashes.

    The input is first filtered to about twice the limit to keep the final sort small.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )
