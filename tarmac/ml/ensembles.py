"""Vectorized batch scoring for fitted tree ensembles.

MLlib traverses each tree row by row and searches the row's sparse vector at every node. Here each
distinct split is evaluated once per batch, and the rows that reach a node are stored as a bitset,
so one word-sized operation advances 64 rows by a level. Rows reach the same leaves as in MLlib.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, exp, get, lit, try_divide

from tarmac.ml.boosting import BoostedModel
from tarmac.runtime import new_scratch_path

# Leaves are indexed by their path from the root, encoded as one bit per level.
MAX_DEPTH = 16

SplitTest = tuple[int, np.ufunc, float]
"""An input index, and the comparison and operand that route a row to the right child."""


def load_tree_nodes(spark: SparkSession, ensemble: Model) -> DataFrame:
    """Return the nodes of all trees in MLlib's saved-model format. Each root has ``id`` 0."""
    if isinstance(ensemble, BoostedModel):
        return ensemble.nodes(spark)
    model_path = new_scratch_path(spark, "trees")
    ensemble.save(model_path)
    return spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")


def build_probability_column(
    spark: SparkSession,
    ensemble: Model,
    inputs: list[Column],
    make_split_test: Callable[[int, float], SplitTest],
) -> Column:
    """Build a column with the ensemble's predicted probability of label 1.

    ``make_split_test`` converts a split's feature index and threshold into a test on ``inputs``.
    """
    is_boosted = isinstance(ensemble, GBTClassificationModel | BoostedModel)
    weights = col("impurityStats")
    vote = (
        col("prediction")
        if is_boosted
        else try_divide(weights[1], weights[0] + weights[1])
    )
    nodes = load_tree_nodes(spark, ensemble).select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        col("split.featureIndex").alias("position"),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        vote.alias("vote"),
    )
    # Drop trees with an empty bootstrap sample, which consist of a single leaf with a null vote.
    nodes = nodes.toArrow().to_pandas().dropna().sort_values(["treeID", "id"])
    nodes["test"], splits = pd.MultiIndex.from_frame(
        nodes[["position", "threshold"]]
    ).factorize()
    tests = [
        make_split_test(max(feature_idx, 0), threshold)
        for feature_idx, threshold in splits
    ]
    if is_boosted:
        nodes["vote"] *= np.array(ensemble.treeWeights)[nodes["treeID"]]
    trees = [_flatten_tree_by_level(tree) for _, tree in nodes.groupby("treeID")]

    vote_sum = _make_vote_sum_udf(spark, tests, trees)(*inputs)
    return 1 / (1 + exp(-2 * vote_sum)) if is_boosted else vote_sum / len(trees)


def _flatten_tree_by_level(tree: pd.DataFrame) -> tuple[list, np.ndarray, np.ndarray]:
    """Return each level's internal nodes and split tests, and each leaf's path bits and vote.

    Within a level, all left children come before all right children.
    """
    left, right, test, vote = (
        tree[c].values for c in ("leftChild", "rightChild", "test", "vote")
    )
    levels = []
    paths = np.zeros(len(tree), int)
    nodes = np.zeros(1, int)
    while len(internal_idx := np.flatnonzero(left[nodes] >= 0)):
        parents = nodes[internal_idx]
        nodes = np.concatenate([left[parents], right[parents]])
        paths[nodes] = np.concatenate(
            [paths[parents], paths[parents] | 1 << len(levels)]
        )
        levels.append((internal_idx, test[parents]))
    return levels, paths[left < 0], vote[left < 0]


def _make_vote_sum_udf(
    spark: SparkSession, tests: list, trees: list
) -> Callable[..., Column]:
    broadcast_model = spark.sparkContext.broadcast((tests, trees))
    max_depth = MAX_DEPTH

    def sum_votes(*columns: pa.Array) -> pa.Array:
        (tests, trees), num_rows = broadcast_model.value, len(columns[0])
        inputs = [column.to_numpy(zero_copy_only=False) for column in columns]
        if any(np.isnan(values).any() for values in inputs):
            raise ValueError("Cannot score a flight with a null or NaN feature")
        goes_right = np.zeros((len(tests), -(-num_rows // 64)), np.uint64)
        for bits, (input_idx, compare, operand) in zip(
            goes_right.view(np.uint8), tests
        ):
            bits[: -(-num_rows // 8)] = np.packbits(compare(inputs[input_idx], operand))

        vote_sum = np.zeros(num_rows)
        vote_by_path = np.zeros(1 << max_depth)
        bit_weights = (1 << np.arange(max_depth, dtype=np.uint16))[:, None]
        for levels, leaf_paths, votes in trees:
            node_masks = ~np.zeros_like(goes_right[:1])
            level_masks = np.empty((len(levels), goes_right.shape[1]), np.uint64)
            for level_mask, (internal_idx, test_idx) in zip(level_masks, levels):
                node_masks = node_masks.take(internal_idx, axis=0)
                right_masks = node_masks & goes_right.take(test_idx, axis=0)
                np.bitwise_or.reduce(right_masks, out=level_mask)
                node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
            vote_by_path[leaf_paths] = votes
            path_bits = np.unpackbits(
                level_masks.view(np.uint8), axis=1, count=num_rows
            )
            vote_sum += vote_by_path.take(
                np.bitwise_or.reduce(path_bits * bit_weights[: len(levels)])
            )
        return pa.array(vote_sum)

    return arrow_udf(sum_votes, "double")
