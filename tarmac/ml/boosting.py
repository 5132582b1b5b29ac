"""Histogram-based gradient-boosted trees whose cost per pass is independent of airport cardinality.

MLlib scans every element of every feature vector in each pass, although a flight has only ten
inputs. Here the rows are cached as blocks with ten bin indices per flight. In each pass, tasks
aggregate weights and residuals by node and bin, and return only those histograms. The candidate
splits come from MLlib, so the trees are identical except where two splits tie on gain.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, udf

from tarmac.ml.bins import Bins
from tarmac.ml.frame import LABEL
from tarmac.ml.preparation import Preparation

# The MLlib estimator params that block-based training supports.
SUPPORTED_PARAMS = frozenset({"maxIter", "maxDepth", "maxBins", "stepSize", "seed"})

# The histograms for a whole level are held in memory at once, which limits tree depth.
MAX_DEPTH = 8

_ROWS_PER_TASK = 100_000
_ROUNDS_PER_CHECKPOINT = 20
_SUMS_FETCHED_AT_ONCE = 64
# Smaller differences in gain are floating-point noise.
_MIN_GAIN = 1e-14
_GAIN_TOLERANCE = 1e-10


class BoostedModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Pipeline stage that adds boosted-tree class probabilities for paired-layout vectors."""

    trees = Param(
        Params._dummy(), "trees", "per tree, the columns that describe its nodes"
    )
    weights = Param(
        Params._dummy(), "weights", "what each tree's prediction is multiplied by"
    )
    maxDepth = Param(
        Params._dummy(), "maxDepth", "the most splits on the way to a leaf"
    )

    @property
    def treeWeights(self) -> list[float]:
        return self.getOrDefault(self.weights)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the nodes of all trees in MLlib's saved-model format."""
        trees = [pd.DataFrame(tree) for tree in self.getOrDefault(self.trees)]
        nodes = pd.concat(
            trees, keys=range(len(trees)), names=["treeID", "id"]
        ).reset_index()
        threshold = array("threshold").alias("leftCategoriesOrThreshold")
        return spark.createDataFrame(pa.Table.from_pandas(nodes)).withColumns(
            {
                "split": struct("featureIndex", threshold),
                "impurityStats": array("weight"),
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = list(zip(self.getOrDefault(self.trees), self.treeWeights, strict=True))

        @udf(returnType="array<double>", useArrow=False)
        def predict_proba(features: list[float]) -> list[float]:
            margin = 0.0
            for tree, weight in trees:
                node = 0
                while tree["leftChild"][node] >= 0:
                    is_above = (
                        features[tree["featureIndex"][node]] > tree["threshold"][node]
                    )
                    node = tree["rightChild" if is_above else "leftChild"][node]
                margin += weight * tree["prediction"][node]
            return [(1 - math.tanh(margin)) / 2, (1 + math.tanh(margin)) / 2]

        probs = array_to_vector(
            predict_proba(vector_to_array(col(self.getFeaturesCol())))
        )
        return dataset.withColumn(self.getProbabilityCol(), probs)


def fit(
    df: DataFrame,
    preparation: Preparation,
    settings: GBTClassifier,
    class_weights: Sequence[float],
) -> BoostedModel:
    """Fit a boosted model with the params in ``settings`` and class weights for labels 0 and 1.

    ``df`` must be materialized and contain the preparation's input columns followed by the label.
    """
    bins = Bins.fit(df, preparation, settings, class_weights)
    num_rows = df.count()
    class_weights = np.array(class_weights)
    encoded_df = df.mapInArrow(_make_bin_encoder(bins), "block binary")
    partitioned_df = encoded_df.repartition(math.ceil(num_rows / _ROWS_PER_TASK))
    blocks = partitioned_df.rdd.mapPartitions(_make_block_initializer(class_weights))
    prev_blocks = None

    trees = []
    weights = [1.0] + [settings.getStepSize()] * (settings.getMaxIter() - 1)
    try:
        for iteration, weight in enumerate(weights):
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            tree = _grow_tree(blocks, bins, class_weights, settings.getMaxDepth())
            trees.append(tree.columns())
            if prev_blocks is not None:
                prev_blocks.unpersist()
            blocks, prev_blocks = (
                blocks.map(_make_residual_updater(tree, weight, class_weights)),
                blocks,
            )
    finally:
        for cached_rdd in filter(None, (blocks, prev_blocks)):
            cached_rdd.unpersist()

    model = BoostedModel()
    model.set(model.trees, trees)
    model.set(model.weights, weights)
    model.set(model.maxDepth, settings.getMaxDepth())
    model.set(model.featuresCol, settings.getFeaturesCol())
    model.set(model.probabilityCol, settings.getProbabilityCol())
    return model


class _Tree:
    """A regression tree under construction.

    Each node stores its total weight and weighted residual. Siblings have adjacent indices.
    """

    def __init__(self, bins: Bins):
        self.bins, self.depth = bins, 0
        self.sums = [None]
        self.left = [-1]
        self.split = [0]
        self.gain = [0.0]

    def divide(
        self, node: int, split: int, gain: float, left_sums: np.ndarray
    ) -> list[int]:
        """Split a node and return the indices of its two children, ordered by ascending weight."""
        left = len(self.left)
        self.left[node], self.split[node], self.gain[node] = left, split, gain
        self.sums += [left_sums, self.sums[node] - left_sums]
        self.left += [-1, -1]
        self.split += [0, 0]
        self.gain += [0.0, 0.0]
        return sorted([left, left + 1], key=lambda child: self.sums[child][0])

    def predictions(self) -> np.ndarray:
        weight, residual = np.transpose(self.sums)
        return residual / weight

    def router(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps each row of a block to its leaf index."""
        bins = self.bins
        left = np.array(self.left)
        depth = self.depth
        is_leaf = left < 0
        goes_right = bins.range_goes_right[self.split]
        input_idx = bins.input[self.split]
        low = bins.start[self.split]
        high = np.array(self.split)
        next_node = np.where(
            is_leaf, np.arange(len(left)), [left + ~goes_right, left + goes_right]
        ).T.ravel()

        def find_leaves(bin_ids: np.ndarray) -> np.ndarray:
            row_idx = np.arange(bin_ids.shape[1])
            nodes = np.zeros_like(row_idx)
            offsets = input_idx * len(row_idx)
            for _ in range(depth):
                bin_id = bin_ids.take(offsets.take(nodes) + row_idx)
                in_range = (bin_id >= low.take(nodes)) & (bin_id <= high.take(nodes))
                nodes = next_node.take(2 * nodes + in_range)
            return nodes

        return find_leaves

    def columns(self) -> dict[str, list]:
        left = np.array(self.left)
        return {
            "leftChild": self.left,
            "rightChild": np.where(left < 0, -1, left + 1).tolist(),
            "featureIndex": np.where(
                left < 0, -1, self.bins.position[self.split]
            ).tolist(),
            "threshold": np.where(
                left < 0, 0.0, self.bins.threshold[self.split]
            ).tolist(),
            "prediction": self.predictions().tolist(),
            "weight": [float(weight) for weight, _ in self.sums],
            "gain": self.gain,
        }


def _grow_tree(
    blocks: RDD, bins: Bins, class_weights: np.ndarray, max_depth: int
) -> _Tree:
    """Grow a tree with one pass per level.

    Only the child with less weight is aggregated; its sibling is derived by histogram subtraction.
    """
    tree, nodes = _Tree(bins), [0]
    hists = _build_histograms(blocks, tree, nodes, class_weights)
    tree.sums[0] = hists[:, 0, bins.input == 0].sum(axis=1)
    while tree.depth < max_depth:
        totals = np.transpose([tree.sums[node] for node in nodes])
        best_splits = _find_best_splits(bins, hists, totals, class_weights.min() / 2)
        children = {
            i: tree.divide(nodes[i], *split) for i, split in best_splits.items()
        }
        tree.depth += 1
        if not children or tree.depth == max_depth:
            break
        smaller, larger = map(list, zip(*children.values()))
        smaller_hists = _build_histograms(blocks, tree, smaller, class_weights)
        nodes, hists = smaller + larger, np.hstack(
            [smaller_hists, hists[:, list(children)] - smaller_hists]
        )
    return tree


def _find_best_splits(
    bins: Bins, hists: np.ndarray, totals: np.ndarray, min_weight: float
) -> dict:
    """Return the best split, its variance reduction and left-child sums per splittable node."""
    best_splits = {}
    for i, (weight, residual) in enumerate(totals.T):
        range_sums = bins.range_sums(hists[:, i])
        is_valid = (range_sums[0] > min_weight) & (range_sums[0] < weight - min_weight)
        splits = np.flatnonzero(bins.is_candidate & is_valid)
        range_weight, range_residual = range_sums[:, splits]
        gains = (range_residual - range_weight * residual / weight) ** 2 / (
            range_weight * (weight - range_weight)
        )
        if (gain := float(gains.max(initial=0))) > _MIN_GAIN:
            split = int(splits[np.argmax(gains >= gain * (1 - _GAIN_TOLERANCE))])
            split_sums = range_sums[:, split].copy()
            left_sums = (
                totals[:, i] - split_sums
                if bins.range_goes_right[split]
                else split_sums
            )
            best_splits[i] = split, gain, left_sums
    return best_splits


def _build_histograms(
    blocks: RDD, tree: _Tree, nodes: list[int], class_weights: np.ndarray
) -> np.ndarray:
    """Sum the weights and weighted residuals by node and bin for the given leaf nodes."""
    find_leaves = tree.router()
    num_bins = len(tree.bins.input)
    node_to_idx = np.full(len(tree.left), -1)
    node_to_idx[nodes], num_cells = np.arange(len(nodes)), len(nodes) * num_bins

    def aggregate_block(block: tuple) -> tuple[np.ndarray, np.ndarray]:
        bin_ids, labels, _, residuals = block
        node_idx = node_to_idx.take(find_leaves(bin_ids))
        row_idx = np.flatnonzero(node_idx >= 0)
        cell_idx = (
            bin_ids.take(row_idx, axis=1) + node_idx.take(row_idx) * num_bins
        ).ravel()
        stats = class_weights.take(labels.take(row_idx)), residuals.take(row_idx)
        return to_sparse(sum_by_cell(cell_idx, np.tile(stats, len(bin_ids))))

    def sum_by_cell(cell_idx: np.ndarray, stats: np.ndarray) -> np.ndarray:
        return np.array([np.bincount(cell_idx, stat, num_cells) for stat in stats])

    def to_sparse(hist: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nonzero_idx = np.flatnonzero(hist[0])
        return nonzero_idx, hist[:, nonzero_idx]

    def merge(*sparse_hists: tuple) -> np.ndarray:
        return sum_by_cell(*map(np.hstack, zip(*sparse_hists)))

    partial_hists = blocks.map(aggregate_block)
    if blocks.getNumPartitions() > _SUMS_FETCHED_AT_ONCE:
        return merge(
            partial_hists.treeReduce(lambda *pair: to_sparse(merge(*pair)))
        ).reshape(2, -1, num_bins)
    return merge(*partial_hists.collect()).reshape(2, -1, num_bins)


def _make_bin_encoder(bins: Bins) -> Callable:
    """Return a function that encodes Arrow batches as pickled blocks of bin indices and labels."""
    find_bins = bins.finder()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *inputs, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("A label must be 0 or 1")
            block = find_bins(inputs), labels.astype(np.int8)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return encode


def _make_block_initializer(class_weights: np.ndarray) -> Callable:
    """Return a function that builds a partition's block of bins, labels, margins and residuals.

    Residuals are class-weighted. The first tree is fitted directly to the labels, as -1 and +1.
    """

    def init_block(rows: Iterator) -> Iterator[tuple]:
        if chunks := sorted(row.block for row in rows):
            bin_ids, labels = map(np.hstack, zip(*map(pickle.loads, chunks)))
            yield bin_ids, labels, np.zeros(len(labels)), class_weights[labels] * (
                2 * labels - 1
            )

    return init_block


def _make_residual_updater(
    tree: _Tree, weight: float, class_weights: np.ndarray
) -> Callable:
    """Return a function that adds a tree's weighted predictions to a block's margins.

    The residuals are recomputed as the negative gradient of the log loss.
    """
    find_leaves = tree.router()
    leaf_values = tree.predictions() * weight

    def update_block(block: tuple) -> tuple:
        bin_ids, labels, margins, _ = block
        margins = margins + leaf_values.take(find_leaves(bin_ids))
        signs = 2.0 * labels - 1
        residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
        return bin_ids, labels, margins, class_weights.take(labels) * residuals

    return update_block
