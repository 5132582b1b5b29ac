"""Flight delay classifiers, fitted on class-balanced training data."""

import logging
import math
import threading
from collections.abc import Callable, Mapping
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, spark_partition_id, when

from tarmac.ml import boosting, ensembles, logistic
from tarmac.ml.balance import ClassCounts
from tarmac.ml.frame import (
    CODE_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PROBABILITY,
    is_delayed,
)
from tarmac.ml.preparation import (
    FEATURES_COL,
    EncodingLayout,
    Preparation,
    ScalerStats,
    parse_scaler_stats,
    scaler_stats_aggregate,
)
from tarmac.ml.sampling import SEED, sample_rows
from tarmac.runtime import materialize

log = logging.getLogger(__name__)

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"
# The model kinds that training compares by default, in tie-break order.
STANDARD_KINDS = (LOGISTIC, FOREST, BOOSTED)
# Boosting scans every vector slot of every row in each pass. Splitting directly on category indices
# needs ten slots instead of hundreds, which suits very large tables at a small cost in accuracy.
COMPACT_BOOSTED = "compact_boosted_trees"

_WEIGHT_COLUMN = "_weight"
_CLASS_PROBABILITIES_COLUMN = "_class_probabilities"

# MLlib samples maxBins squared rows for split candidates; the sample should include small airports.
_TREE_PARAMS = {"seed": SEED, "maxBins": 256, "checkpointInterval": 5}

# A tree ensemble makes up to thousands of passes, and gains little from more rows than this.
MAX_TREE_ROWS = 400_000

# The partition count depends on row count, not cluster size, so seeded trees are reproducible.
_DEFAULT_NUM_TASKS = 8
_MAX_ROWS_PER_TASK = 250_000

# Below this row count, MLlib's lower startup overhead outweighs the cost of its per-row vectors.
_MIN_ROWS_FOR_BLOCKS = 1_000_000
# The equivalent threshold for boosting, where MLlib's cost per pass is rows times vector size.
_MIN_CELLS_FOR_BLOCKS = 50_000_000


class MissingClassError(ValueError):
    """Raised when the data does not include both delayed and on-time flights."""


@dataclass(frozen=True)
class DelayModel:
    """A fitted classifier together with the feature preparation it was trained with."""

    name: str
    preparation: Preparation
    classifier: Model

    @classmethod
    def load(cls, spark: SparkSession, name: str, path: str) -> "DelayModel":
        (classifier,) = PipelineModel.load(f"{path}/classifier").stages
        return cls(name, Preparation.load(spark, f"{path}/preparation"), classifier)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.preparation.save(f"{path}/preparation")
        PipelineModel([self.classifier]).save(f"{path}/classifier")

    @property
    def layout(self) -> EncodingLayout:
        return MODEL_KINDS[self.name].layout

    def slots(self) -> DataFrame:
        """Return the encoded features that the classifier was trained on."""
        return self.preparation.slots(self.layout)

    def score(self, df: DataFrame) -> DataFrame:
        """Add each flight's ``probability`` of arriving late."""
        if self._probability is not None:
            probability = self._probability.alias(PROBABILITY)
            return self.preparation.select(df, *df.columns, probability)
        features_df = self.preparation.with_vector(df, self.layout)
        probability = vector_to_array(col(_CLASS_PROBABILITIES_COLUMN))[1].alias(
            PROBABILITY
        )
        return self.classifier.transform(features_df).select(*df.columns, probability)

    @cached_property
    def _probability(self) -> Column | None:
        """A scoring expression that avoids per-row feature vectors, or ``None`` if unsupported."""
        classifier = self.classifier
        preparation = self.preparation
        if self.name == LOGISTIC:
            log_odds = (
                preparation.dot(classifier.coefficients.toArray())
                + classifier.intercept
            )
            return 1 / (1 + exp(-log_odds))
        if (
            self.layout is EncodingLayout.CATEGORICAL
            or classifier.getMaxDepth() > ensembles.MAX_DEPTH
        ):
            return None
        spark = preparation.vocabulary.sparkSession
        make_split_test = partial(preparation.split_test, self.layout)
        return ensembles.build_probability_column(
            spark, classifier, preparation.inputs(), make_split_test
        )


class TrainingSet:
    """Training data prepared once and shared by any number of fits, which may run concurrently.

    Logistic regression trains on all rows. Tree ensembles train on a uniform sample of
    ``max_tree_rows`` rows, or on all rows if it is ``None``. Their feature preparation is fitted on
    the same sample, so the limit also bounds how many airports get a vector slot.
    """

    def __init__(self, train: DataFrame, max_tree_rows: int | None = MAX_TREE_ROWS):
        class_counts, scaler_stats = train.agg(
            ClassCounts.aggregate(), scaler_stats_aggregate()
        ).first()
        self.classes = ClassCounts(*class_counts)
        self._scales = parse_scaler_stats(scaler_stats)
        log.info("Training on %s", self.classes)
        if not (self.classes.delayed and self.classes.on_time):
            raise MissingClassError(f"Cannot fit a classifier on {self.classes}")
        self._rows = train.select(*NUMERIC_FEATURES, *CODE_FEATURES, LABEL)
        self._tree_rows = min(max_tree_rows or self.classes.total, self.classes.total)
        self._sampling = threading.Lock()
        self._preparing = threading.RLock()

    @property
    def preparation(self) -> Preparation:
        """The feature preparation, fitted lazily because trees trained on a sample use their own."""
        with self._preparing:
            return self._preparation

    def with_constants(self, values: Mapping[str, float]) -> "TrainingSet":
        """Return a copy with the given numeric features held constant, without another pass."""
        scales = self.preparation.scales | {
            name: ScalerStats(v, 1.0) for name, v in values.items()
        }
        variant = copy(self)
        variant._rows = self._rows.withColumns(
            {name: lit(v) for name, v in values.items()}
        )
        variant._preparation = replace(self.preparation, scales=scales)
        variant._sampling, variant._preparing = threading.Lock(), threading.RLock()
        for cached_attr in ("_blocks", "_tree_sample"):
            vars(variant).pop(cached_attr, None)
        return variant

    def fit(
        self, name: str, balanced: bool = True, **mllib_params: object
    ) -> DelayModel:
        """Fit one of :data:`MODEL_KINDS`; ``mllib_params`` override its default params."""
        kind = MODEL_KINDS[name]
        training = self
        if kind.grows_trees:
            with self._sampling:
                training = self._tree_sample
        estimator = kind.estimator(training).setProbabilityCol(
            _CLASS_PROBABILITIES_COLUMN
        )
        estimator.setParams(
            featuresCol=FEATURES_COL,
            labelCol=LABEL,
            weightCol=_WEIGHT_COLUMN,
            **mllib_params,
        )

        pos_weight = neg_weight = 1.0
        if balanced:
            pos_weight, neg_weight = (
                kind.class_weight(self.classes, label) for label in (True, False)
            )
        is_large = self.classes.total >= _MIN_ROWS_FOR_BLOCKS
        if name == LOGISTIC and is_large and logistic.SETTINGS.issuperset(mllib_params):
            with self._preparing:
                blocks = self._blocks
            return DelayModel(
                name, self.preparation, blocks.fit(estimator, [neg_weight, pos_weight])
            )
        supports_blocks = name == BOOSTED and boosting.SUPPORTED_PARAMS.issuperset(
            mllib_params
        )
        if (
            supports_blocks
            and estimator.getMaxDepth() <= boosting.MAX_DEPTH
            and training._is_wide
        ):
            inputs_df = training._inputs(kind)
            model = boosting.fit(
                inputs_df, training.preparation, estimator, [neg_weight, pos_weight]
            )
            return DelayModel(name, training.preparation, model)

        weight = when(is_delayed(), pos_weight).otherwise(neg_weight)
        weighted_df = training._vectors(kind).withColumn(_WEIGHT_COLUMN, weight)
        if not kind.grows_trees:
            weighted_df.persist()
        try:
            return DelayModel(name, training.preparation, estimator.fit(weighted_df))
        finally:
            weighted_df.unpersist()

    @cached_property
    def _preparation(self) -> Preparation:
        return Preparation.fit(self._rows, scales=self._scales)

    @cached_property
    def _blocks(self) -> logistic.TrainingBlocks:
        return logistic.TrainingBlocks(self._rows, self.preparation, self.classes.total)

    @cached_property
    def _tree_sample(self) -> "TrainingSet":
        if self._tree_rows == self.classes.total:
            return self
        return TrainingSet(materialize(sample_rows(self._rows, self._tree_rows)))

    @property
    def _is_wide(self) -> bool:
        return (
            self.classes.total * self.preparation.vector_size >= _MIN_CELLS_FOR_BLOCKS
        )

    def _vectors(self, kind: "ModelKind") -> DataFrame:
        """Return feature vectors and labels in evenly sized partitions.

        The shuffle is amortized over many training passes. Vectors for tree models are materialized
        in a deterministic, value-based order because bagging samples by row position. Vectors for
        logistic regression are only cached during the fit. Their order is irrelevant, so they are
        hash partitioned, which avoids the sort that round-robin partitioning requires.
        """
        if not kind.grows_trees:
            num_partitions = self._tasks(kind)
            partitioned_df = self._rows.repartition(
                num_partitions, *self._rows.columns, spark_partition_id()
            )
            return self.preparation.with_vector(partitioned_df, kind.layout).select(
                FEATURES_COL, LABEL
            )
        features_df = self.preparation.with_vector(self._rows, kind.layout)
        return materialize(
            self._by_value(features_df, kind).select(FEATURES_COL, LABEL)
        )

    def _inputs(self, kind: "ModelKind") -> DataFrame:
        """Materialize the unassembled inputs and label in the same order as the tree vectors."""
        inputs = {
            f"input_{i}": column for i, column in enumerate(self.preparation.inputs())
        }
        aliased_cols = (column.alias(name) for name, column in inputs.items())
        inputs_df = self.preparation.select(
            self._rows, *self._rows.columns, *aliased_cols
        )
        return materialize(self._by_value(inputs_df, kind).select(*inputs, LABEL))

    def _by_value(self, df: DataFrame, kind: "ModelKind") -> DataFrame:
        key_cols = self._rows.columns
        return df.repartition(self._tasks(kind), *key_cols).sortWithinPartitions(
            key_cols
        )

    def _tasks(self, kind: "ModelKind") -> int:
        num_rows = self.classes.total
        num_tasks = min(
            math.ceil(num_rows / kind.min_rows_per_task), _DEFAULT_NUM_TASKS
        )
        return max(num_tasks, math.ceil(num_rows / _MAX_ROWS_PER_TASK))


class ModelKind(NamedTuple):
    """Training configuration for one kind of model.

    Models with cheaper passes need more rows per task to justify the task overhead.
    """

    estimator: Callable[[TrainingSet], Estimator]
    class_weight: Callable[[ClassCounts, bool], float]
    min_rows_per_task: int
    layout: EncodingLayout = EncodingLayout.ONE_HOT
    grows_trees: bool = True


def _build_logistic_regression(training: TrainingSet) -> Estimator:
    # MLlib averages the loss, so 1/n is equivalent to summed loss plus half the squared L2 norm.
    reg_param = 1 / training.classes.total
    return LogisticRegression(maxIter=1000, regParam=reg_param, standardization=False)


def _build_random_forest(training: TrainingSet) -> Estimator:
    # Cache node IDs to avoid traversing every tree again for each row in each pass.
    return RandomForestClassifier(
        numTrees=200,
        maxDepth=15,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        **_TREE_PARAMS,
    )


def _build_boosted_trees(training: TrainingSet) -> Estimator:
    return GBTClassifier(maxIter=400, maxDepth=6, stepSize=0.1, **_TREE_PARAMS)


def _build_compact_boosted_trees(training: TrainingSet) -> Estimator:
    estimator = _build_boosted_trees(training)
    max_categories = max(training.preparation.slot_counts.values()) + 1
    return estimator.setMaxBins(max(estimator.getMaxBins(), max_categories))


MODEL_KINDS = {
    LOGISTIC: ModelKind(
        _build_logistic_regression,
        ClassCounts.balanced_weight,
        100_000,
        grows_trees=False,
    ),
    FOREST: ModelKind(_build_random_forest, ClassCounts.balanced_weight, 1_000),
    BOOSTED: ModelKind(
        _build_boosted_trees, ClassCounts.boosting_weight, 10_000, EncodingLayout.PAIRED
    ),
    COMPACT_BOOSTED: ModelKind(
        _build_compact_boosted_trees,
        ClassCounts.boosting_weight,
        50_000,
        EncodingLayout.CATEGORICAL,
    ),
}
