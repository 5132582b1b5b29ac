"""Detect short benchmark items inside long documents using MinHash containment search.

Jaccard similarity misses a short text embedded in a much longer one, so containment is used
instead. An item's smallest shingle hashes (its MinHashes) are a random sample of its shingles, so
the fraction found in a document estimates containment regardless of the document's length.

Items are partitioned by size. Each partition has its own signature length, number of allowed
MinHash misses, and upper bound on the hashes included in a document's sketch. A document is only
sketched for the partitions whose items it is large enough to contain. Every candidate is then
verified against the actual shingles. The implementation uses only DataFrame expressions.
"""

import math
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tarmac.joins import broadcast_if_small
from tarmac.llm.expressions import threshold_to_fraction, indices, let, null_to_empty
from tarmac.runtime import collect_summary, materialize

MAX_MISS_PROBABILITY = 1e-9
_MIN_MATCHING_MINHASHES = 4
_SIZE_PARTITIONS = 32
# Keeps the ceiling non-null. Otherwise Spark infers a filter on it that re-tokenizes each text.
_MIN_HASH_SENTINEL = -(2**63)


class SizePartition(NamedTuple):
    """Search parameters for items with a shingle count in ``(largest / 2, largest]``."""

    largest: int
    minima: int
    misses: int

    @classmethod
    def tuned(cls, max_shingles: int, min_containment: Fraction) -> "SizePartition":
        """Choose the shortest signature that still requires a few matches after allowed misses.

        Small items have no false negatives, because a match cannot lack more MinHashes than it may
        lack shingles. Large items are missed with probability at most ``MAX_MISS_PROBABILITY``.
        """
        max_missing = math.floor(max_shingles * (1 - min_containment))
        allowed_misses = next(
            m
            for m in range(max_missing + 1)
            if m == max_missing
            or _compute_miss_probability(m + _MIN_MATCHING_MINHASHES, min_containment)
            < MAX_MISS_PROBABILITY
        )
        return cls(
            max_shingles, allowed_misses + _MIN_MATCHING_MINHASHES, allowed_misses
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_shingles``, ``n_shared`` and ``containment`` per leak.

    A leak is a document that contains at least ``threshold`` of an item's distinct shingles,
    anywhere in its text. Words are lower-cased runs of letters, marks and digits, so punctuation
    and formatting do not affect matching. A text with fewer than ``shingle_words`` words forms a
    single shingle, so an item such as "yes" only flags documents that contain no other words.

    Only ``doc_id``, ``item_id`` and the two ``text`` columns are read. Null texts and texts without
    words match nothing. Null ids are reported as null. Duplicate rows are counted once. Empty input
    produces an empty result.
    """
    return _compute_leaks(docs, items, threshold, shingle_words).drop("doc_key")


def build_contamination_report(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top leak for each row of ``docs``.

    The top leak is the ``item_id`` with the highest ``containment``, with ties broken by smallest
    id. A clean document has a null item and containment 0. See :func:`find_leaks` for the matching
    rules.
    """
    sort_key = struct(-col("containment"), "item_id")
    doc_stats = (
        _compute_leaks(docs, items, threshold, shingle_words)
        .groupBy("doc_key")
        .agg(
            count("*").alias("n_items"),
            min_by("item_id", sort_key).alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    keyed_docs = docs.select("doc_id", _row_key("doc_id").alias("doc_key"))
    return keyed_docs.join(
        materialize(doc_stats).hint("merge"), "doc_key", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks`, preserving all columns."""
    leaked_keys = materialize(
        _compute_leaks(docs, items, threshold, shingle_words)
        .select("doc_key")
        .distinct()
    )
    keyed_docs = docs.select(
        _row_key("doc_id").alias("doc_key"), struct("*").alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(leaked_keys), "doc_key", "left_anti"
    ).select("row.*")


def _compute_leaks(
    docs: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    min_containment = threshold_to_fraction(threshold)
    texts = docs.select(_row_key("doc_id").alias("doc_key"), "doc_id", "text")
    item_columns = (
        _row_key("item_id").alias("item_key"),
        "item_id",
        _build_shingles(shingle_words),
    )
    item_shingles = materialize(
        items.select("item_id", "text").distinct().select(*item_columns)
    )
    candidates = materialize(
        _candidates(
            texts, _build_signatures(item_shingles, min_containment), shingle_words
        )
    )

    # Shingle each candidate document once, keeping only shingles that occur in its candidate items.
    total_shingles = item_shingles.agg(F.sum(F.size("shingles"))).first()[0] or 0
    items_by_doc = (
        candidates.join(broadcast_if_small(item_shingles, total_shingles), "item_key")
        .groupBy("doc_key")
        .agg(collect_list(struct("item_id", "shingles")).alias("items"))
    )
    candidate_docs = texts.join(
        broadcast_if_small(candidates), "doc_key", "left_semi"
    ).distinct()

    def count_overlaps(shared_shingles: Column) -> Column:
        return transform(
            "items",
            lambda item: struct(
                item["item_id"].alias("item_id"),
                F.size(item["shingles"]).cast("long").alias("n_shingles"),
                F.size(array_intersect(item["shingles"], shared_shingles))
                .cast("long")
                .alias("n_shared"),
            ),
        )

    shared_shingles = array_intersect(
        _build_shingles(shingle_words), flatten("items.shingles")
    )
    overlaps = candidate_docs.join(items_by_doc.hint("merge"), "doc_key").select(
        "doc_key", "doc_id", inline(let(shared_shingles, count_overlaps))
    )
    n_shared = col("n_shared")
    n_shingles = col("n_shingles")
    leaks = overlaps.filter(
        n_shared * min_containment.denominator >= n_shingles * min_containment.numerator
    )
    return leaks.withColumn("containment", n_shared / n_shingles)


def _build_signatures(item_shingles: DataFrame, min_containment: Fraction) -> DataFrame:
    """Return one row per item MinHash, with the number of ``matches`` a candidate must reach."""
    partitions = [
        SizePartition.tuned(1 << power, min_containment)
        for power in range(_SIZE_PARTITIONS)
    ]
    size = F.size("shingles").cast("long")
    partition = col("partition")
    n_minhashes = lit([p.minima for p in partitions])[partition]
    allowed_misses = lit([p.misses for p in partitions])[partition]
    min_shared = ceil(size * min_containment.numerator / min_containment.denominator)
    hashes = sort_array(
        transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    )
    partitioned_items = item_shingles.filter(size > 0).withColumn(
        "partition", when(size > 1, length(F.bin(size - 1))).otherwise(0)
    )
    return materialize(
        partitioned_items.select(
            "item_key",
            "partition",
            min_shared.alias("needed"),
            (least(n_minhashes, size) - least(allowed_misses, size - min_shared)).alias(
                "matches"
            ),
            explode(F.slice(hashes, 1, n_minhashes)).alias("hash"),
        )
    )


def _candidates(
    texts: DataFrame, signatures: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (``doc_key``, ``item_key``) pairs with enough matching MinHashes."""
    partition_bounds = signatures.groupBy("partition").agg(
        F.min("needed"), F.max("hash")
    )
    n_shingles = _count_shingles(col("words"), shingle_words)
    hash_ceiling = reduce(
        greatest,
        [
            when(n_shingles >= min_shared, max_hash)
            for _, min_shared, max_hash in collect_summary(
                partition_bounds, "size partitions"
            )
        ],
        lit(_MIN_HASH_SENTINEL),
    )
    shingle_hash = xxhash64(
        *(get("words", col("start") + offset) for offset in range(shingle_words))
    )
    sketches = (
        texts.select("doc_key", _extract_words().alias("words"))
        .withColumn("ceiling", hash_ceiling)
        .withColumn("start", explode(indices(n_shingles)))
        .select("doc_key", "ceiling", shingle_hash.alias("hash"))
        .filter(col("hash") <= col("ceiling"))
    )
    return (
        sketches.join(
            broadcast_if_small(signatures.select("hash", "item_key", "matches")), "hash"
        )
        .groupBy("doc_key", "item_key", "matches")
        .agg(count_distinct("hash").alias("matched"))
        .filter(col("matched") >= col("matches"))
        .select("doc_key", "item_key")
    )


def _row_key(id_column: str) -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return struct(col(id_column).alias("id"), xxhash64("text").alias("text_hash"))


def _extract_words() -> Column:
    return regexp_extract_all(
        lower(null_to_empty("text")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _count_shingles(words: Column, shingle_words: int) -> Column:
    return greatest(F.size(words) - shingle_words + 1, least(F.size(words), lit(1)))


def _build_shingles(shingle_words: int) -> Column:
    def to_shingles(words: Column) -> Column:
        starts = indices(_count_shingles(words, shingle_words))
        return transform(
            starts, lambda i: array_join(F.slice(words, i + 1, shingle_words), " ")
        )

    return array_distinct(coalesce(let(_extract_words(), to_shingles), array())).alias(
        "shingles"
    )


def _compute_miss_probability(n_minhashes: int, min_containment: Fraction) -> float:
    """Return P(fewer than ``_MIN_MATCHING_MINHASHES`` matches) for an item at the threshold."""
    p_match = float(min_containment)
    return sum(
        math.comb(n_minhashes, k) * p_match**k * (1 - p_match) ** (n_minhashes - k)
        for k in range(_MIN_MATCHING_MINHASHES)
    )
