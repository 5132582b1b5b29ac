"""Test the modelling queries on the sample tables using holdout metrics and NumPy references."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tarmac.ml.frame import CODE_FEATURES, LABEL, NUMERIC_FEATURES
from tarmac.queries import streams, training
from tarmac.schemas import DELAY_PREDICTIONS
from tests.awkward_inputs import FLIGHTS
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    pairwise_auc,
    write_inputs,
)


@pytest.fixture(scope="module", autouse=True)
def full_size(spark, data_dir, request):
    """Run the full-size ensemble queries in background threads, since they take minutes.

    The queries are only submitted if a selected test has "the_full_" in its name.
    """
    queries = [
        training.train_forest,
        training.feature_importance,
        training.train_boosted,
        training.train_and_compare_models,
        training.files_to_risky_routes,
    ]
    if not any("the_full_" in test.name for test in request.session.items):
        queries = []
    with ThreadPoolExecutor() as pool:
        yield {
            q: pool.submit(lambda query: query(spark, data_dir).toArrow(), q)
            for q in queries
        }


def get_scored_splits(scored_table, data_dir):
    flights = scored_table.drop_columns(["split_name", "probability"])
    assert_same_rows(flights, run_reference_query("model_frame", data_dir))
    pdf = scored_table.to_pandas()
    assert pdf.probability.between(0, 1).all()
    assert (
        pdf.groupby([*NUMERIC_FEATURES, *CODE_FEATURES]).probability.nunique().max()
        == 1
    )
    return pdf[pdf.split_name == "train"], pdf[pdf.split_name == "test"]


def test_logistic_model_is_balanced_and_beats_chance(spark, data_dir):
    train, test = get_scored_splits(
        training.train_logistic(spark, data_dir).toArrow(), data_dir
    )
    assert 0.62 < pairwise_auc(test[LABEL], test.probability) < 0.8
    assert train.groupby(LABEL).probability.mean().mean() == pytest.approx(
        0.5, abs=0.001
    )


@pytest.mark.parametrize("inputs", ["data_dir", "awkward_dir"])
def test_odds_ratios_match_newtons_method(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    pdf = run_reference_query("assemble_features", input_dir).to_pandas()
    pdf = pdf[pdf.flight_date.astype(str) < "2025-03-01"]
    design = np.zeros((len(pdf), pdf.vector_size.iloc[0] + 1))
    for row, indices, values in zip(design, pdf.slot_indices, pdf.slot_values):
        row[indices], row[-1] = values, 1
    labels = pdf[LABEL].to_numpy()
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(20):
        fitted = 1 / (1 + np.exp(-design @ beta))
        hessian = (design.T * (weights * fitted * (1 - fitted))) @ design + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (fitted - labels)) + penalty @ beta
        )

    expected = [
        (slot, name, np.exp(beta[slot])) for slot, name in enumerate(NUMERIC_FEATURES)
    ]
    for _, categories in (
        run_reference_query("encode_categories", input_dir)
        .to_pandas()
        .dropna()
        .groupby("feature")
    ):
        slots = categories.astype({"slot_index": int}).groupby(
            ["slot_index", "slot_name"]
        )
        baseline, _ = slots.training_rows.sum().idxmax()
        expected += [
            (slot, name, np.exp(beta[slot] - beta[baseline]))
            for slot, name in slots.groups
        ]
    assert_same_rows(
        training.logistic_odds_ratios(spark, input_dir), expected, tolerance=0.002
    )


@pytest.mark.parametrize(
    "query",
    [training.logistic_odds_ratios, training.train_boosted, training.validate_by_month],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_weather_lift_is_zero_without_weather_data(spark, tmp_path):
    input_dir = write_inputs(tmp_path, flights_raw=FLIGHTS)
    first, second = training.weather_feature_lift(spark, input_dir).collect()
    assert first.roc_auc == pytest.approx(second.roc_auc)
    assert first.covered_roc_auc is None and second.covered_roc_auc is None


def test_class_weights_trade_accuracy_for_recall(spark, data_dir):
    variants = (
        training.class_balancing_effect(spark, data_dir).toPandas().set_index("variant")
    )
    assert variants.recall["unweighted"] < 0.15 and variants.recall["balanced"] > 0.5
    assert variants.accuracy.idxmax() == "unweighted"
    assert variants.f1["balanced_tuned"] >= variants.f1["balanced"]
    assert len(variants) == 3 and variants.recall["balanced_tuned"] >= 0.4


def test_weather_variants_use_same_split(spark, data_dir):
    variants = (
        training.weather_feature_lift(spark, data_dir).toPandas().set_index("variant")
    )
    flight_count = len(run_reference_query("model_frame", data_dir))
    assert list(variants.train_rows + variants.test_rows) == [
        flight_count,
        flight_count,
    ]
    assert variants.roc_auc.between(0.61, 0.8).all()
    assert (
        variants.covered_roc_auc["with_weather"]
        > variants.covered_roc_auc["without_weather"]
    )


def test_validates_every_month_except_first(spark, data_dir):
    folds = (
        training.validate_by_month(spark, data_dir)
        .toPandas()
        .sort_values("month_start")
    )
    monthly_trend = (
        run_reference_query("monthly_trend", data_dir)
        .to_pandas()
        .sort_values("month_start")
    )
    assert list(folds.test_rows) == list(monthly_trend.total_flights)[1:]
    assert list(folds.train_rows) == list(monthly_trend.total_flights.cumsum())[:-1]
    assert folds.roc_auc.between(0.58, 0.8).all()


def test_saved_model_tpr_exceeds_fpr(spark, data_dir):
    cells_df = training.evaluate_saved_model(spark, data_dir).where(
        "predicted_class = 'Delayed'"
    )
    positive_rates = {
        cell.actual_class: cell.flights / cell.actual_total
        for cell in cells_df.collect()
    }
    assert positive_rates["Delayed"] > positive_rates["On Time"] + 0.1


def test_saved_model_review_metrics_beat_chance(spark, data_dir):
    (summary,) = training.review_saved_model(spark, data_dir).collect()
    assert summary.roc_auc > 0.58 and summary.pr_auc > summary.prevalence
    assert summary.true_positives + summary.false_negatives == summary.test_delayed


@pytest.mark.parametrize(
    "query",
    [
        training.score_all_flights,
        training.refresh_predictions,
        streams.stream_score_flights,
    ],
)
def test_scoring_preserves_all_flights(spark, data_dir, query):
    predictions_df = query(spark, data_dir)
    flight_cols = DELAY_PREDICTIONS.names[:9]
    expected = run_reference_query("rebuild_flight_features", data_dir).select(
        [*flight_cols, LABEL]
    )
    assert_same_rows(predictions_df.select(*flight_cols, "actual_is_delayed"), expected)

    pdf = predictions_df.toPandas()
    probabilities = pdf.predicted_delay_probability
    assert pairwise_auc(pdf.actual_is_delayed, probabilities) > 0.58
    assert (
        probabilities[pdf.predicted_is_delayed].min()
        > probabilities[~pdf.predicted_is_delayed].max()
    )


def test_the_full_forest_beats_chance_and_ranks_features(full_size, data_dir):
    _, test = get_scored_splits(full_size[training.train_forest].result(), data_dir)
    assert 0.6 < pairwise_auc(test[LABEL], test.probability) < 0.8
    assert 0.35 < test.probability.mean() < 0.6

    top_features = full_size[training.feature_importance].result().to_pandas()
    assert list(top_features.importance_rank) == list(range(1, 21))
    assert (
        "dep_hour" in list(top_features.feature[:5])
        and 0 < top_features.importance.sum() <= 1
    )


def test_the_full_boosted_model_beats_chance(full_size, data_dir):
    _, test = get_scored_splits(full_size[training.train_boosted].result(), data_dir)
    assert 0.58 < pairwise_auc(test[LABEL], test.probability) < 0.8
    assert 0.3 < test.probability.mean() < 0.6


def test_the_full_model_comparison_selects_highest_auc(full_size):
    metrics = full_size[training.train_and_compare_models].result().to_pandas()
    assert len(metrics) == 3 and metrics.roc_auc.between(0.58, 0.8).all()
    assert metrics.roc_auc.max() >= 0.62 and (metrics.recall >= 0.4).all()
    assert list(metrics.roc_auc[metrics.is_best]) == [metrics.roc_auc.max()]
    assert (metrics.true_positives + metrics.false_negatives).equals(
        metrics.test_delayed
    )


def test_the_full_pipeline_ranks_routes_by_risk(full_size, data_dir):
    ranking = full_size[training.files_to_risky_routes].result().to_pandas()
    ingested = run_reference_query("ingest_flight_files", data_dir)
    recent = run_reference_query("recent_flights", data_dir, flights_raw=ingested)
    route_counts = Counter(recent["route"].to_pylist())
    assert list(ranking.risk_rank) == list(range(1, 21))
    assert list(ranking.scored_flights) == [
        route_counts[route] for route in ranking.route
    ]
    assert ranking.avg_predicted_risk.is_monotonic_decreasing
