import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tarmac.ml.balance import ClassCounts
from tarmac.ml.frame import LABEL, model_frame
from tarmac.ml.preparation import (
    FEATURES_COL,
    Preparation,
    ScalerStats,
    fit_scaler_stats,
)
from tarmac.schemas import FLIGHT_FEATURES, WEATHER_MEASURES
from tests.helpers import feature_row, create_df, rows_of


def create_model_df(spark, rows):
    return model_frame(create_df(spark, rows, FLIGHT_FEATURES))


def test_drops_incomplete_rows_and_imputes_missing_weather(spark):
    required_cols = (
        "month",
        "day_of_week",
        "dep_hour",
        "op_unique_carrier",
        "origin",
        "dest",
    )
    incomplete_rows = [
        feature_row(**{name: None}) for name in (*required_cols, "distance", LABEL)
    ]
    features_df = create_df(
        spark, [*incomplete_rows, feature_row(visibility_mi=0.0)], FLIGHT_FEATURES
    )
    required_values = (1, 1, 9, "ZZ", "AAA", "BBB", 500.0)
    assert rows_of(model_frame(features_df)) == [(*required_values, 0.0, 0.0, 8.0, 0)]
    assert rows_of(model_frame(features_df.drop(*WEATHER_MEASURES))) == [
        (*required_values, 0.0, 10.0, 8.0, 0)
    ]


def test_scaler_stats_use_population_stddev(spark):
    stats = fit_scaler_stats(
        create_model_df(
            spark, [feature_row(month=m, precip_in=0.1) for m in range(1, 5)]
        )
    )
    assert stats["month"] == pytest.approx(ScalerStats(2.5, 1.118034))
    assert stats["precip_in"] == ScalerStats(0.1, 1.0)


def test_class_weights():
    class_counts = ClassCounts(delayed=20, on_time=80)
    assert (
        class_counts.balanced_weight(True),
        class_counts.balanced_weight(False),
    ) == (2.5, 0.625)
    assert (
        class_counts.boosting_weight(True),
        class_counts.boosting_weight(False),
    ) == (4.0, 1.0)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_saved_preparation_distinguishes_frequent_rare_and_unseen_categories(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tarmac.joins.MAX_BROADCAST_ROWS", broadcast_limit)
    train_rows = [feature_row(origin="ZZZ")] * 50 + [
        feature_row(origin="AAA", dep_hour=20)
    ] * 49
    Preparation.fit(
        create_model_df(spark, [*train_rows, feature_row(origin="it's")])
    ).save(str(tmp_path))
    preparation = Preparation.load(spark, str(tmp_path))

    slot_names = [
        row.slot_name for row in preparation.slots().orderBy("slot_index").collect()
    ]
    assert slot_names[7:] == [
        "op_unique_carrier=ZZ",
        "origin=ZZZ",
        "origin=infrequent",
        "dest=BBB",
    ]

    expected_indices = {
        "ZZZ": [7, 8, 10],
        "AAA": [7, 9, 10],
        "it's": [7, 9, 10],
        "NEW": [7, 10],
    }
    flights_df = create_model_df(
        spark, [feature_row(origin=code) for code in expected_indices]
    )
    encoded_df = preparation.with_vector(preparation.with_slot_lists(flights_df))
    rows = encoded_df.withColumn(FEATURES_COL, vector_to_array(FEATURES_COL)).collect()
    assert {row.origin: row.slot_indices[7:] for row in rows} == expected_indices
    for row in rows:
        dense = np.zeros(row.vector_size)
        dense[row.slot_indices] = row.slot_values
        assert row[FEATURES_COL] == list(dense)
