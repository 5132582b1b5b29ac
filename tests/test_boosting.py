"""Compare block-based gradient boosting with MLlib's implementation on synthetic flights."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import lit

from tarmac.ml.classifiers import BOOSTED, TrainingSet
from tarmac.ml.explanation import feature_importance
from tarmac.ml.frame import CODE_FEATURES, LABEL, model_frame
from tarmac.ml.preparation import Preparation
from tarmac.ml.store import ModelStore
from tarmac.runtime import materialize, union_by_name
from tests.helpers import assert_same_rows

# With so few bins, candidate splits are computed from a sample of the rows.
BOOSTING_PARAMS = {"maxIter": 3, "maxDepth": 3, "maxBins": 8}


@pytest.fixture(scope="module")
def flights(spark):
    rng, n_rows = np.random.default_rng(1), 30_000
    pdf = pd.DataFrame(
        {
            "month": 1,
            "day_of_week": rng.integers(1, 8, n_rows),
            "dep_hour": rng.integers(5, 24, n_rows),
            "op_unique_carrier": rng.choice(["YY", "ZZ"], n_rows),
            "origin": rng.choice(["AAA", "BBB", "CCC", "DDD"], n_rows),
            "dest": rng.choice(["EEE", "FFF", "GGG"], n_rows),
            "distance": rng.uniform(100, 3000, n_rows),
        }
    )
    pdf.loc[:69, "origin"], pdf.loc[70, "dest"] = "SMALL", "ONCE"
    delay_prob = (
        pdf.dep_hour / 150
        + pdf.distance / 12_000
        + 0.15 * (pdf.op_unique_carrier == "YY")
    )
    delay_prob += 0.15 * (pdf.origin == "BBB") + 0.15 * (pdf.dest == "EEE")
    pdf[LABEL] = (rng.random(n_rows) < delay_prob) & (pdf.origin != "SMALL")
    return materialize(model_frame(spark.createDataFrame(pdf)))


def test_block_boosting_matches_mllib_without_assembling_feature_vectors(
    spark, flights, monkeypatch, tmp_path
):
    training_set = TrainingSet(flights)
    mllib_model = training_set.fit(BOOSTED, **BOOSTING_PARAMS)
    with monkeypatch.context() as patch:
        patch.setattr("tarmac.ml.classifiers._MIN_CELLS_FOR_BLOCKS", 1000)
        patch.setattr("tarmac.ml.boosting._ROWS_PER_TASK", 10_000)
        patch.setattr("tarmac.ml.boosting._ROUNDS_PER_CHECKPOINT", 2)
        patch.setattr("tarmac.ml.boosting._SUMS_FETCHED_AT_ONCE", 2)
        patch.delattr(Preparation, "with_vector")
        ModelStore(spark, tmp_path).save(training_set.fit(BOOSTED, **BOOSTING_PARAMS))
    block_model = ModelStore(spark, tmp_path).load().model

    sample_df = flights.sample(0.02, seed=1).union(flights.where("origin = 'SMALL'"))
    test_df = materialize(
        union_by_name(
            [sample_df, *(sample_df.withColumn(c, lit("NEW")) for c in CODE_FEATURES)]
        )
    )
    expected_scores = mllib_model.score(test_df).collect()
    assert_same_rows(block_model.score(test_df), expected_scores, tolerance=1e-9)
    assert_same_rows(
        feature_importance(block_model), feature_importance(mllib_model), tolerance=1e-9
    )

    transformed_df = block_model.classifier.transform(
        block_model.preparation.with_vector(test_df, block_model.layout)
    )
    probability = vector_to_array(
        transformed_df[block_model.classifier.getProbabilityCol()]
    )[1]
    assert_same_rows(
        transformed_df.select(*test_df.columns, probability),
        expected_scores,
        tolerance=1e-9,
    )
