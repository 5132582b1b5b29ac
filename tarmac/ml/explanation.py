"""Feature importances and odds ratios of fitted models, by feature name."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    lit,
    max_by,
    row_number,
    struct,
)

from tarmac.ml.classifiers import LOGISTIC, DelayModel, MissingClassError, TrainingSet
from tarmac.ml.ensembles import load_tree_nodes
from tarmac.ml.frame import CODE_FEATURES, LABEL, NUMERIC_FEATURES
from tarmac.ml.preparation import EncodingLayout
from tarmac.runtime import create_empty_df, create_local_df, materialize_as_parquet
from tarmac.schemas import DOUBLE, INT, STRING, make_struct

# The coefficients of rare categories converge much later than the prediction rankings do.
CONVERGENCE_TOLERANCE = 1e-10


def feature_importance(model: DelayModel, top_n: int = 20) -> DataFrame:
    """Return a tree model's top encoded features by gain, or no rows for a linear model."""
    importances_df = _join_slot_values(model, _get_gain_importances(model)).select(
        col("slot_name").alias("feature"), col("value").alias("importance")
    )
    sort_cols = desc("importance"), "feature"
    rank = row_number().over(Window.orderBy(*sort_cols)).alias("importance_rank")
    return (
        importances_df.orderBy(*sort_cols)
        .limit(top_n)
        .select(rank, "feature", "importance")
    )


def compute_odds_ratios(model: DelayModel) -> DataFrame:
    """Return the delay odds ratio for each slot of a logistic model.

    Ratios of numeric features are per standard deviation. Ratios of categories are relative to
    the feature's most frequent slot.
    """
    slots_df = _join_slot_values(model, model.classifier.coefficients.toArray())
    frequency_key = struct("training_rows", -col("slot_index"))
    baselines_df = slots_df.groupBy("feature").agg(
        max_by("value", frequency_key).alias("baseline")
    )
    log_odds = col("value") - coalesce("baseline", lit(0.0))
    return slots_df.join(baselines_df, "feature", "left").select(
        "slot_index", "slot_name", exp(log_odds).alias("odds_ratio")
    )


def fit_converged_odds_ratios(train_df: DataFrame) -> DataFrame:
    """Fit a logistic model to full convergence and return its :func:`compute_odds_ratios`.

    The result is empty if either class is missing. Preprocessing and fitting scan the training
    data several times, so it is materialized first.
    """
    materialized_df = materialize_as_parquet(
        train_df.select(*NUMERIC_FEATURES, *CODE_FEATURES, LABEL), "training-rows"
    )
    try:
        training_set = TrainingSet(materialized_df)
    except MissingClassError:
        schema = make_struct(slot_index=INT, slot_name=STRING, odds_ratio=DOUBLE)
        return create_empty_df(train_df.sparkSession, schema)
    return compute_odds_ratios(training_set.fit(LOGISTIC, tol=CONVERGENCE_TOLERANCE))


def _get_gain_importances(model: DelayModel) -> Iterable[float]:
    if model.name == LOGISTIC:
        return []
    if model.layout is EncodingLayout.PAIRED:
        return _get_unpaired_gain_importances(model)
    return model.classifier.featureImportances.toArray()


def _get_unpaired_gain_importances(model: DelayModel) -> np.ndarray:
    """Compute per-slot gain importances for a model that uses the paired layout.

    MLlib sums gain per vector position, which merges the two slots of a pair. In the saved trees,
    the sign of a split's threshold identifies the slot.
    """
    spark = model.preparation.vocabulary.sparkSession
    splits_df = load_tree_nodes(spark, model.classifier).filter("leftChild >= 0")
    is_high_slot = col("split.leftCategoriesOrThreshold")[0] > 0
    weight = col("impurityStats")[0]
    gains_df = splits_df.groupBy("split.featureIndex", is_high_slot).agg(
        F.sum(col("gain") * weight)
    )

    slot_pairs = model.preparation.slot_pairs()
    gains = np.zeros(model.preparation.vector_size)
    for position, side, gain in gains_df.collect():
        gains[slot_pairs[position][side]] += gain
    return gains / (gains.sum() or 1.0)


def _join_slot_values(model: DelayModel, values: Iterable[float]) -> DataFrame:
    slots_df = model.slots()
    indexed_values = enumerate(map(float, values))
    return slots_df.join(
        create_local_df(
            slots_df.sparkSession,
            indexed_values,
            make_struct(slot_index=INT, value=DOUBLE),
        ),
        "slot_index",
    )
