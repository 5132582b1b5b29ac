"""Distributed logistic regression that avoids building a feature vector per row.

On a large table, building and reading MLlib's sparse vectors costs several times more than the
training passes. Instead, rows are cached as dictionary-encoded blocks of about twelve bytes per
flight. In each pass, tasks sum the loss and gradient over their blocks and return only those sums.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, col, exp, lit, zip_with

from tarmac.ml.descent import minimize
from tarmac.ml.frame import LABEL
from tarmac.ml.preparation import Preparation

# The MLlib estimator params that block-based training supports.
SETTINGS = frozenset({"maxIter", "tol", "regParam"})

_ROWS_PER_BLOCK = 60_000
_MAX_ROWS_PER_TASK = 10_000_000
_SUMS_FETCHED_AT_ONCE = 64
_CONSTANT_VARIANCE_THRESHOLD = 1e-14


class LogisticModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A pipeline stage that applies fitted coefficients and adds the two class probabilities."""

    terms = Param(
        Params._dummy(),
        "terms",
        "the coefficients, then the intercept",
        TypeConverters.toListFloat,
    )

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.terms)[:-1])

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.terms)[-1]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = vector_to_array(col(self.getFeaturesCol()))
        products = zip_with(
            features, lit(self.coefficients.toArray()), lambda x, w: x * w
        )
        log_odds = aggregate(products, lit(self.intercept), lambda acc, x: acc + x)
        probability = 1 / (1 + exp(-log_odds))
        class_probabilities = array_to_vector(array(1 - probability, probability))
        return dataset.withColumn(self.getProbabilityCol(), class_probabilities)


class TrainingBlocks:
    """Training rows, encoded once and cached for reuse across fits.

    Spark releases the cached blocks when this object is garbage collected.
    """

    def __init__(self, train_df: DataFrame, preparation: Preparation, row_count: int):
        self._size = preparation.vector_size
        num_cores = train_df.sparkSession.sparkContext.defaultParallelism
        self._tasks = num_cores * math.ceil(
            row_count / (num_cores * _MAX_ROWS_PER_TASK)
        )
        inputs_df = preparation.select(
            train_df, col(LABEL).cast("int"), *preparation.inputs()
        )
        renamed_df = inputs_df.toDF(
            *(f"input_{index}" for index in range(len(inputs_df.columns)))
        )
        encode = _make_block_encoder(
            len(preparation.scales), list(preparation.slot_counts.values())
        )
        encoded_df = renamed_df.mapInArrow(encode, "block binary").repartition(
            self._tasks
        )
        self._blocks = encoded_df.rdd.map(lambda row: pickle.loads(row.block))
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._moments = self._summed(_moments(self._size))

    def fit(
        self, settings: LogisticRegression, class_weights: Sequence[float]
    ) -> LogisticModel:
        """Fit a model with the params of ``settings`` and the class weights of labels 0 and 1.

        The optimizer works on standardized features, which takes far fewer passes. The L2 penalty
        applies to the unscaled coefficients, and constant features get a zero coefficient.
        """
        weighted_moments = self._moments * np.reshape(class_weights, (2, 1, 1))
        class_totals = weighted_moments[:, 0, -1]
        normalized_weights = np.array(class_weights) / class_totals.sum()
        mean, mean_square = weighted_moments.sum(axis=0)[:, :-1] / class_totals.sum()
        variance = mean_square - mean**2
        reg_param = settings.getRegParam()
        unbiased_variance = variance / (
            1 - normalized_weights**2 @ self._moments[:, 0, -1]
        )
        inverse_std = (
            np.where(variance > _CONSTANT_VARIANCE_THRESHOLD, unbiased_variance, np.inf)
            ** -0.5
        )

        def unscale_terms(scaled_terms: np.ndarray) -> np.ndarray:
            coefficients = scaled_terms[:-1] * inverse_std
            return np.append(coefficients, scaled_terms[-1] - coefficients @ mean)

        def objective(scaled_terms: np.ndarray) -> tuple[float, np.ndarray]:
            terms = unscale_terms(scaled_terms)
            sums = self._summed(_make_gradient_and_loss_fn(terms, normalized_weights))
            coefficients = terms[:-1]
            coef_grad, (intercept_grad, loss) = sums[:-2], sums[-2:]
            gradient = (
                coef_grad - intercept_grad * mean + reg_param * coefficients
            ) * inverse_std
            regularized_loss = loss + reg_param / 2 * (coefficients @ coefficients)
            return regularized_loss, np.append(gradient, intercept_grad)

        initial_terms = np.append(
            np.zeros(self._size), math.log(class_totals[1] / class_totals[0])
        )
        solution = minimize(
            objective, initial_terms, settings.getMaxIter(), settings.getTol()
        )
        model = LogisticModel()
        model.set(model.terms, unscale_terms(solution).tolist())
        model.set(model.featuresCol, settings.getFeaturesCol())
        model.set(model.probabilityCol, settings.getProbabilityCol())
        return model

    def _summed(
        self, partition_fn: Callable[[Iterator], Iterator[np.ndarray]]
    ) -> np.ndarray:
        partial_sums = self._blocks.mapPartitions(partition_fn)
        if self._tasks > _SUMS_FETCHED_AT_ONCE:
            return partial_sums.treeReduce(np.add)
        return sum(partial_sums.collect())


def _make_block_encoder(num_numeric: int, slot_counts: list[int]) -> Callable:
    """Return a function that encodes Arrow batches of label and inputs as single-label blocks.

    For each input, a block stores every row's dictionary code, and every code's slot and value in
    the feature vector.
    """
    slot_offsets = num_numeric + np.cumsum([0, *slot_counts])
    rows_per_block = _ROWS_PER_BLOCK

    def encode_column(index: int, column: pa.ChunkedArray) -> tuple:
        dict_array = column.combine_chunks().dictionary_encode()
        distinct_values = dict_array.dictionary.to_numpy()
        if dict_array.null_count or not np.isfinite(distinct_values).all():
            raise ValueError(
                "Cannot learn from a flight with a null, NaN or infinite feature"
            )
        codes = dict_array.indices.to_numpy().astype(
            np.min_scalar_type(len(distinct_values))
        )
        if index < num_numeric:
            return codes, np.full(len(distinct_values), index), distinct_values
        has_slot = distinct_values < slot_counts[index - num_numeric]
        return (
            codes,
            (slot_offsets[index - num_numeric] + distinct_values) * has_slot,
            has_slot.astype(float),
        )

    def build_blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        for label in table[0].unique().to_pylist():
            if label not in (0, 1):
                raise ValueError(f"A label must be 0 or 1, not {label}")
            inputs = table.filter(pc.equal(table[0], label)).columns[1:]
            block = (
                label,
                len(inputs[0]),
                [
                    encode_column(*indexed_column)
                    for indexed_column in enumerate(inputs)
                ],
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_block:
                yield from build_blocks(buffer)
                buffer = []
        if buffer:
            yield from build_blocks(buffer)

    return encode_partition


def _moments(vector_size: int) -> Callable:
    """Return a partition function that computes each slot's sum and sum of squares per label.

    An extra trailing slot holds the row count.
    """

    def sum_partition(blocks: Iterator) -> Iterator[np.ndarray]:
        sums = np.zeros((2, 2, vector_size + 1))
        for label, row_count, inputs in blocks:
            sums[label, :, -1] += row_count
            for codes, slots, values in inputs:
                value_sums = np.bincount(codes) * values
                np.add.at(sums[label, 0], slots, value_sums)
                np.add.at(sums[label, 1], slots, value_sums * values)
        yield sums

    return sum_partition


def _make_gradient_and_loss_fn(
    terms: np.ndarray, class_weights: np.ndarray
) -> Callable:
    """Return a partition function yielding the weighted log loss gradient, then the loss."""

    def sum_partition(blocks: Iterator) -> Iterator[np.ndarray]:
        sums = np.zeros(len(terms) + 1)
        for label, row_count, inputs in blocks:
            sign, weight = 1 - 2 * label, class_weights[label]
            neg_margins = np.full(row_count, sign * terms[-1])
            for codes, slots, values in inputs:
                neg_margins += (sign * terms[slots] * values).take(codes)
            losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
            errors = np.exp(neg_margins - losses)
            for codes, slots, values in inputs:
                np.add.at(
                    sums, slots, sign * weight * values * np.bincount(codes, errors)
                )
            sums[-2:] += sign * weight * errors.sum(), weight * losses.sum()
        yield sums

    return sum_partition
