"""Exact top-k vector search using columnar branch and bound.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Scores are
accumulated one block of dimensions at a time. The contribution of the remaining dimensions is
bounded by the product of the two vectors' residual norms, so a candidate that cannot reach the k-th
best score is pruned early.

Queries and candidates are hash-partitioned into buckets of bounded size, and each pair of buckets
(a tile) is cogrouped, so neither side is broadcast or collected.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, forall, lit, row_number
from pyspark.sql.types import IntegralType

from tarmac.llm import arrays
from tarmac.llm.expressions import indices
from tarmac.llm.groups import hash_bucket
from tarmac.llm.tasks import ship_library
from tarmac.runtime import materialize

QUERIES_PER_TILE = 8_192
CANDIDATES_PER_TILE = 32_768

_DIMENSION_BLOCKS = 8
_QUERIES_PER_BATCH = 128
_CANDIDATES_PER_BATCH = 2_048
_COMPACTION_THRESHOLD = 0.03
_ROUNDING_TOLERANCE = 1e-12


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    queries_per_tile: int = QUERIES_PER_TILE,
    candidates_per_tile: int = CANDIDATES_PER_TILE,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller ``vec_id``, and
    a query with fewer than ``k`` candidates returns all of them. Scores are exact longs if both
    inputs hold integers, and doubles otherwise. Normalize vectors to unit length to rank by cosine
    or Euclidean distance.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids are deduplicated by keeping the lexicographically
    greatest vector. An empty input produces no rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = candidates_df.sparkSession
    ship_library(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType
        for df in (queries_df, candidates_df)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries_df, candidates_df = _prepare_vectors(
        queries_df, score_type
    ), _prepare_vectors(candidates_df, score_type)

    n_blocks = max(1, math.ceil(queries_df.count() / queries_per_tile))
    min_shards = math.ceil(spark.sparkContext.defaultParallelism / n_blocks)
    n_shards = max(min_shards, math.ceil(candidates_df.count() / candidates_per_tile))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucketed_df = df.withColumn(bucket_col, hash_bucket(col("vec_id"), n_buckets))
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(indices(lit(n_replicas)))
        )
        return replicated_df.repartition(
            2 * n_blocks * n_shards, "block", "shard"
        ).groupBy("block", "shard")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, exclude_self)

    matches_df = (
        group_by_tile(queries_df, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(candidates_df, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search, f"query_id long, vec_id long, score {score_type}")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = matches_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def is_finite(vector_col: str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite("embedding"))
    max_embedding = F.max(col("embedding").cast(f"array<{element_type}>")).alias(
        "embedding"
    )
    return materialize(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(max_embedding)
    )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    flattened = [
        arrays.flatten_lists(table["embedding"].combine_chunks())
        for table in (query_table, candidate_table)
    ]
    score_dtype = flattened[0][0].dtype
    n_dims = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    queries, candidates = (
        _to_dimension_major(values, offsets, n_dims) for values, offsets in flattened
    )

    max_products = np.abs(queries.astype(float)).max(1, initial=0)
    max_products *= np.abs(candidates.astype(float)).max(1, initial=0)
    if score_dtype == np.int64 and max_products.sum() >= 2**63:
        raise OverflowError("Inner products of these vectors may not fit into a long")
    # Doubles multiply much faster than longs and represent integers below 2**53 exactly.
    compute_dtype = np.float64 if max_products.sum() < 2**53 else score_dtype
    dim_energy = np.square(queries, dtype=float).sum(1) * np.square(
        candidates, dtype=float
    ).sum(1)
    dim_blocks = np.array_split(np.argsort(-dim_energy), min(_DIMENSION_BLOCKS, n_dims))
    queries = _Columns.of(
        query_table["vec_id"].to_numpy(), queries.astype(compute_dtype), dim_blocks
    )
    candidates = _Columns.of(
        candidate_table["vec_id"].to_numpy(),
        candidates.astype(compute_dtype),
        dim_blocks,
    )

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_dtype))]
    for start in range(0, len(queries.ids), _QUERIES_PER_BATCH):
        query_batch = queries.part(start, start + _QUERIES_PER_BATCH)
        query_idx, vec_ids, scores = _search_top_k(
            query_batch, candidates, dim_blocks, k, exclude_self
        )
        results.append(
            (query_batch.ids[query_idx], vec_ids, scores.astype(score_dtype))
        )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _to_dimension_major(
    values: np.ndarray, offsets: np.ndarray, n_dims: int
) -> np.ndarray:
    """Build a zero-padded matrix with one contiguous row per dimension and one column per vector."""
    matrix = np.zeros((n_dims, len(offsets) - 1), values.dtype)
    vector_idx = arrays.offsets_to_segment_ids(offsets)
    matrix[np.arange(len(values)) - offsets[vector_idx], vector_idx] = values
    return matrix


class _Columns(NamedTuple):
    """Vectors in dimension-major layout, with their residual norms after each dimension block."""

    ids: np.ndarray
    matrix: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, matrix: np.ndarray, dim_blocks: list[np.ndarray]
    ) -> "_Columns":
        squared_norms = np.array(
            [np.square(matrix[block], dtype=float).sum(0) for block in dim_blocks]
        )
        squared_residuals = squared_norms.sum(0) * (
            1 + _ROUNDING_TOLERANCE
        ) - np.cumsum(squared_norms, axis=0)
        return cls(ids, matrix, np.sqrt(np.maximum(squared_residuals, 0)))

    def part(self, start: int, stop: int) -> "_Columns":
        return _Columns(*(values[..., start:stop] for values in self))


def _search_top_k(
    queries: _Columns,
    candidates: _Columns,
    dim_blocks: list[np.ndarray],
    k: int,
    exclude_self: bool,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate ids and scores of each query's top ``k`` matches.

    Candidate batches start small so that a pruning threshold is established early.
    """
    query_idx, vec_ids = np.empty(0, np.int64), np.empty(0, np.int64)
    scores, thresholds = np.empty(0, queries.matrix.dtype), np.full(
        len(queries.ids), -np.inf
    )
    start = 0
    while start < len(candidates.ids):
        stop = start + min(max(start, 4 * k), _CANDIDATES_PER_BATCH)
        batch, start = candidates.part(start, stop), stop
        rows, columns = _prune_candidates(queries, batch, dim_blocks, thresholds)
        # Sum in a fixed order so that identical vectors tie exactly, regardless of their tile.
        batch_scores = np.cumsum(
            queries.matrix[:, rows] * batch.matrix[:, columns], axis=0
        )[-1]
        keep_mask = ~(exclude_self & (queries.ids[rows] == batch.ids[columns]))
        query_idx = np.concatenate([query_idx, rows[keep_mask]])
        vec_ids = np.concatenate([vec_ids, batch.ids[columns[keep_mask]]])
        scores = np.concatenate([scores, batch_scores[keep_mask]])

        order = np.lexsort((vec_ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == k - 1]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        query_idx, vec_ids, scores = (
            values[order[ranks < k]] for values in (query_idx, vec_ids, scores)
        )
    return query_idx, vec_ids, scores


def _prune_candidates(
    queries: _Columns,
    candidates: _Columns,
    dim_blocks: list[np.ndarray],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may reach the query's score threshold.

    Pairs are scored as a dense matrix while many are active. Once few remain, they are compacted
    into index arrays, which are pruned further after each dimension block.
    """
    block_iter = zip(dim_blocks, queries.remaining, candidates.remaining, strict=True)
    partial_scores = 0
    for block, query_residual, candidate_residual in block_iter:
        partial_scores = (
            partial_scores + queries.matrix[block].T @ candidates.matrix[block]
        )
        is_active = (
            partial_scores + np.outer(query_residual, candidate_residual)
            >= thresholds[:, None]
        )
        if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
            break
    rows, columns = np.nonzero(is_active)
    partial_scores = partial_scores[rows, columns]
    for block, query_residual, candidate_residual in block_iter:
        partial_scores += (
            queries.matrix[block][:, rows] * candidates.matrix[block][:, columns]
        ).sum(0)
        is_active = (
            partial_scores + query_residual[rows] * candidate_residual[columns]
            >= thresholds[rows]
        )
        rows = rows[is_active]
        columns = columns[is_active]
        partial_scores = partial_scores[is_active]
    return rows, columns
