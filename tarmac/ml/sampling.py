"""Deterministic, exact-size random samples and splits that depend only on the seed and the data.

Flights have no primary key, so a row is identified by its values and its index among duplicates.
Hashing that identity at successive levels gives each row a sequence of hash buckets, and a sample
of size ``n`` takes the ``n`` rows with the lexicographically lowest sequences. The cutoff is found
one level at a time from small histograms, which avoids a sort and selects the same rows regardless
of file layout or task retries.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    transform,
    when,
    xxhash64,
)

from tarmac.ml.frame import is_delayed
from tarmac.runtime import (
    run_concurrently,
    get_shuffle_partitions,
    union_by_name,
    materialize_as_parquet,
)

SEED = 42
TEST_PERCENT = 20
SPLIT_COL = "split_name"

_COPY_INDEX_COL = "_copy"
_NUM_HASH_BUCKETS = 2048
_COPIES_PER_TASK = 250_000
_SPARE_DEVIATIONS = 6

QuotaFn = Callable[[dict[bool, int]], dict[bool, int]]


def sample_rows(df: DataFrame, size: int | None, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement.

    Returns all rows if ``size`` is ``None`` or exceeds the row count.
    """
    return (
        df
        if size is None
        else draw_nested_samples(df, [size], seed).drop("sample_size")
    )


def draw_nested_samples(
    df: DataFrame, sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Draw one sample per ``sample_size``, each a subset of the larger samples."""
    salt = f"sample:{seed}"
    candidates_df = _prefilter_candidates(df, max(sizes), salt)

    def draw_sample(size: int) -> DataFrame:
        is_sampled = _build_sample_predicate(
            candidates_df, salt, lit(True), lambda counts: {True: size}
        )
        return candidates_df.filter(is_sampled).select(
            lit(size).alias("sample_size"), *df.columns
        )

    return union_by_name(run_concurrently(df.sparkSession, draw_sample, sizes))


def compute_test_counts(
    class_counts: dict[bool, int], test_percent: int = TEST_PERCENT
) -> dict[bool, int]:
    """Return the number of delayed (``True``) and on-time (``False``) rows for the test set.

    The test size is rounded up, and its class ratio matches the full dataset as closely as possible.
    """
    total = sum(class_counts.values())
    test_size = -(-total * test_percent // 100)
    delayed_count = (
        (2 * test_size * class_counts.get(True, 0) + total) // (2 * total)
        if total
        else 0
    )
    return {True: delayed_count, False: test_size - delayed_count}


def stratified_split(
    frame: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Assign each row to ``train`` or ``test`` in ``split_name``, preserving class proportions."""
    indexed_df = number_duplicates(frame)
    is_test = _build_sample_predicate(
        indexed_df,
        f"split:{seed}",
        is_delayed(),
        lambda counts: compute_test_counts(counts, test_percent),
    )
    return indexed_df.withColumn(
        SPLIT_COL, when(is_test, "test").otherwise("train")
    ).drop(_COPY_INDEX_COL)


def unpack_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from the output of :func:`stratified_split`."""
    return split_df.filter(col(SPLIT_COL) == "train"), split_df.filter(
        col(SPLIT_COL) == "test"
    )


def number_duplicates(
    df: DataFrame,
    copies_per_task: int = _COPIES_PER_TASK,
    is_wanted: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Make rows unique by adding a 1-based copy index within each group of duplicates.

    Duplicates are aggregated to counts before the shuffle and exploded again after it. Heavily
    duplicated rows are split across tasks to avoid skew. The counts are read repeatedly, so they
    are materialized as Parquet. A row may be dropped if none of its copy indexes satisfies
    ``is_wanted``.
    """
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    copy_count = col("_copies")
    start_index = col("_first")
    is_skewed = copy_count > copies_per_task
    if is_wanted is not None:
        candidate_index = explode(
            sequence(lit(1), when(is_skewed, 1).otherwise(copy_count))
        )
        filtered_df = counts_df.withColumn(_COPY_INDEX_COL, candidate_index).filter(
            is_skewed | is_wanted(col(_COPY_INDEX_COL))
        )
        counts_df = filtered_df.drop(_COPY_INDEX_COL).distinct()
    counts_df = materialize_as_parquet(counts_df, "counted-rows")

    chunks_df = counts_df.filter(~is_skewed).withColumn("_first", lit(1).cast("long"))
    if counts_df.filter(is_skewed).count():
        chunk_starts = explode(sequence(lit(1), copy_count, lit(copies_per_task)))
        skewed_df = counts_df.filter(is_skewed).withColumn("_first", chunk_starts)
        chunks_df = chunks_df.union(
            skewed_df.repartition(
                get_shuffle_partitions(df.sparkSession), *skewed_df.columns
            )
        )
    copy_indexes = sequence(
        start_index, least(start_index + (copies_per_task - 1), copy_count)
    )
    return chunks_df.select(*df.columns, explode(copy_indexes).alias(_COPY_INDEX_COL))


def _prefilter_candidates(df: DataFrame, size: int, salt: str) -> DataFrame:
    """Return indexed candidate rows that include the ``size`` rows with the lowest hashes.

    Sampling the candidates is equivalent to sampling the full input. A small sample of a large
    table falls within the lowest first-level buckets, so only those rows are materialized and
    re-read. Falls back to all rows if those buckets hold too few.
    """
    padded_size = size + _SPARE_DEVIATIONS * math.sqrt(max(size, 1))
    bucket_limit = math.ceil(_NUM_HASH_BUCKETS * padded_size / max(df.count(), 1))

    def is_candidate(copy_index: Column) -> Column:
        return _hash_bucket([*map(col, df.columns), copy_index], salt, 0) < bucket_limit

    if bucket_limit <= _NUM_HASH_BUCKETS // 2:
        candidates_df = number_duplicates(df, is_wanted=is_candidate)
        if candidates_df.filter(is_candidate(col(_COPY_INDEX_COL))).count() >= size:
            return candidates_df
    return number_duplicates(df)


def _hash_bucket(key_cols: Sequence[Column | str], salt: str, level: int) -> Column:
    # Spark's hash skips nulls, so each column's null flag is hashed too.
    row_hash = xxhash64(lit(f"{salt}:{level}"), *key_cols, *map(isnull, key_cols))
    return pmod(row_hash, lit(_NUM_HASH_BUCKETS))


def _build_sample_predicate(
    distinct_df: DataFrame, salt: str, stratum: Column, quota_fn: QuotaFn
) -> Column:
    """Build a predicate that selects exactly each stratum's quota, or all its rows if fewer."""
    # Select rows below the cutoff bucket and reject those above. The next hash level breaks ties.
    outcomes = lit([True, None, False])
    is_selected = lit(None).cast("boolean")
    quotas = None
    level = 0
    while quotas is None or any(quotas.values()):
        bucket = _hash_bucket(distinct_df.columns, salt, level)
        histograms = _collect_bucket_histograms(
            distinct_df.filter(is_selected.isNull()), stratum, bucket
        )
        if quotas is None:
            quotas = quota_fn(
                {label: sum(bins.values()) for label, bins in histograms.items()}
            )
        cutoffs = {}
        for label in (True, False):
            cutoffs[label], quotas[label] = _find_cutoff_bucket(
                histograms[label], quotas.get(label, 0)
            )
        cutoff = when(stratum, cutoffs[True]).otherwise(cutoffs[False])
        outcome = outcomes[signum(bucket - cutoff).cast("int") + 1]
        is_selected = coalesce(
            is_selected, _without_codegen(outcome) if level else outcome
        )
        level += 1
    return coalesce(is_selected, lit(False))


def _without_codegen(condition: Column) -> Column:
    """Wrap a condition in a higher-order function to exclude it from whole-stage code generation.

    Few rows need the deeper hash levels. Fusing them with the first level generates a method too
    large for the JVM to JIT-compile, which slows down every row in every pass over the sample.
    """
    return transform(array(condition), lambda value: value)[0]


def _collect_bucket_histograms(
    df: DataFrame, stratum: Column, bucket: Column
) -> dict[bool, dict[int, int]]:
    """Collect row counts per stratum and hash bucket, at most ``2 * _NUM_HASH_BUCKETS`` values."""
    histograms = defaultdict(dict)
    for label, bucket_id, count in (
        df.groupBy(stratum.alias("_stratum"), bucket).count().collect()
    ):
        histograms[label][bucket_id] = count
    return histograms


def _find_cutoff_bucket(histogram: dict[int, int], quota: int) -> tuple[int, int]:
    """Return the first bucket whose cumulative count exceeds the quota, and the remaining quota."""
    for bucket_id, count in sorted(histogram.items()):
        if count > quota:
            return bucket_id, quota
        quota -= count
    return _NUM_HASH_BUCKETS, 0
