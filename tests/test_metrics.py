import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tarmac.ml.calibration import fit_sigmoids, fit_isotonic_steps
from tarmac.ml.metrics import (
    CONFUSION_COUNTS,
    RATE_METRICS,
    ScoreCurve,
    approximate_roc_auc,
    compute_confusion_counts,
    build_confusion_matrix,
    with_classification_metrics,
)
from tarmac.queries import evaluation
from tarmac.queries.inputs import Inputs
from tests.helpers import assert_same_rows, create_df, pairwise_auc, rows_of

TEN_FLIGHTS = list(
    zip(
        [0.9, 0.9, 0.8, 0.6, 0.5, 0.5, 0.4, 0.3, 0.2, 0.1],
        [1, 0, 1, 0, 1, 0, 0, 1, 0, 0],
    )
)


def create_scored_df(spark, **flights_by_model):
    rows = [
        (model, *flight)
        for model, flights in flights_by_model.items()
        for flight in flights
    ]
    return create_df(
        spark, rows, "model_name string, probability double, is_arrival_delayed int"
    )


def generate_noisy_scores(
    count: int, seed: int, places: int = 17
) -> list[tuple[float, int]]:
    rng = random.Random(seed)
    scores = [round(rng.random(), places) for _ in range(count)]
    return [(score, int(rng.random() < score**2)) for score in scores]


def load_labelled_predictions(data_dir: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/flight_scores.parquet").dropna(
        subset="actual_is_delayed"
    )
    return pdf.assign(
        score=pdf.predicted_delay_probability, late=pdf.actual_is_delayed.astype(int)
    )


def test_metrics_match_hand_computed_values(spark):
    curve = ScoreCurve(create_scored_df(spark, m=TEN_FLIGHTS), by=[])
    assert_same_rows(curve.areas(), [(10, 0.4, 2 / 3, 0.574405)], tolerance=1e-6)
    assert_same_rows(curve.best_thresholds(), [(0.3, 0.5, 1.0, 2 / 3)], tolerance=1e-6)
    metrics_df = curve.metrics_at(0.5).select("accuracy", "precision", "recall", "f1")
    assert_same_rows(metrics_df, [(0.6, 0.5, 0.75, 0.6)])
    assert_same_rows(
        curve.metrics_at(0.95).select("precision", "recall", "f1"), [(0.0, 0.0, 0.0)]
    )


def test_min_recall_takes_precedence_over_best_f1(spark):
    curve = ScoreCurve(
        create_scored_df(spark, m=[(0.9, 1)] * 3 + [(0.1, 1)] * 7 + [(0.1, 0)] * 90)
    )
    thresholds = [
        curve.best_thresholds(min_recall).first().threshold
        for min_recall in (0.3, 0.4, 1.1)
    ]
    assert thresholds == [0.9, 0.1, 0.9]


def test_computes_classification_metrics_from_confusion_counts(spark):
    schema = ", ".join(f"{name} long" for name in CONFUSION_COUNTS)
    counts_df = create_df(
        spark, [(12_209, 32_653, 7_031, 48_107), (0, 0, 0, 0)], schema
    )
    expected = [(0.6032, 0.2721, 0.6346, 0.3809), (0.0, 0.0, 0.0, 0.0)]
    assert_same_rows(
        with_classification_metrics(counts_df).select(*RATE_METRICS),
        expected,
        tolerance=5e-5,
    )


def test_confusion_matrix_fills_empty_cells_with_zero(spark):
    counts_df = compute_confusion_counts(
        create_scored_df(spark, m=[(0.5, 1), (0.49, 1)])
    )
    assert rows_of(build_confusion_matrix(counts_df)) == [
        ("On Time", "On Time", 0),
        ("On Time", "Delayed", 0),
        ("Delayed", "On Time", 1),
        ("Delayed", "Delayed", 1),
    ]


def test_auc_is_invariant_to_score_scaling(spark):
    flights = generate_noisy_scores(3000, seed=1, places=3)
    rescaled_flights = [(0.5 + score * 1e-9, label) for score, label in flights]
    original, rescaled = (
        ScoreCurve(create_scored_df(spark, a=flights, b=rescaled_flights))
        .areas()
        .collect()
    )
    scores, labels = zip(*flights)
    assert (
        original.roc_auc
        == rescaled.roc_auc
        == pytest.approx(pairwise_auc(labels, scores))
    )
    assert original.pr_auc == pytest.approx(rescaled.pr_auc)


def test_approximate_auc_stays_within_error_bound_on_edge_cases(spark):
    flights_by_model = {
        "smooth": generate_noisy_scores(60_000, seed=2),
        "tied": generate_noisy_scores(60_000, seed=3, places=1),
        "squeezed": [
            (0.5 + s * 1e-9, label)
            for s, label in generate_noisy_scores(20_000, seed=4)
        ],
        "rare": [(s, 0) for s, _ in generate_noisy_scores(20_000, seed=5)]
        + [(0.3, 1), (0.9, 1)],
        "tiny": TEN_FLIGHTS,
        "one_class": [(0.3, 1)],
    }
    approx_df = approximate_roc_auc(create_scored_df(spark, **flights_by_model)).select(
        "model_name", "roc_auc"
    )
    expected = [
        (name, pairwise_auc(*reversed(list(zip(*rows)))))
        for name, rows in flights_by_model.items()
    ]
    assert_same_rows(approx_df, expected, tolerance=0.0014)


@pytest.mark.parametrize("inputs", ["data_dir", "awkward_dir", "empty_dir"])
def test_weekly_auc_of_logged_predictions_matches_pairwise_auc(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    predictions = load_labelled_predictions(input_dir)
    week_starts = [
        day - pd.Timedelta(days=day.weekday()) for day in predictions.flight_date
    ]
    expected = [
        (*key, len(week), int(week.late.sum()), pairwise_auc(week.late, week.score))
        for key, week in predictions.assign(monday=week_starts).groupby(
            ["model_name", "monday"]
        )
    ]
    assert_same_rows(
        evaluation.approx_roc_auc(spark, input_dir), expected, tolerance=0.002
    )


def assert_is_likelihood_maximum(fit, scores, labels):
    """Assert zero gradient, which identifies the maximum because the log-likelihood is concave."""
    scores = np.array(scores)
    labels = np.array(labels)
    calibrated = 0.5 + 0.5 * np.tanh((fit.slope * scores + fit.intercept) / 2)
    z_scores = (scores - scores.mean()) / scores.std()
    assert np.mean(labels - calibrated) == pytest.approx(0, abs=1e-8)
    assert np.mean((labels - calibrated) * z_scores) == pytest.approx(0, abs=1e-8)
    assert fit.scored_flights == len(scores)
    assert fit.brier_before == pytest.approx(np.mean((labels - scores) ** 2))
    assert fit.brier_after == pytest.approx(np.mean((labels - calibrated) ** 2))


def test_sigmoid_fit_maximises_likelihood_on_edge_cases(spark):
    flights_by_model = {
        "ten": TEN_FLIGHTS,
        "backwards": [
            (1 - score, label) for score, label in generate_noisy_scores(500, seed=6)
        ],
        "squeezed": [
            (0.5 + score * 1e-5, label)
            for score, label in generate_noisy_scores(500, seed=7)
        ],
        "nearly_apart": [(0.0, 0)] * 5000 + [(0.5, 1), (0.501, 0)] + [(1.0, 1)] * 5,
    }
    fits = fit_sigmoids(create_scored_df(spark, **flights_by_model)).collect()
    assert len(fits) == len(flights_by_model)
    for fit in fits:
        assert_is_likelihood_maximum(fit, *zip(*flights_by_model[fit.model_name]))


def test_sigmoid_fit_maximises_likelihood_on_logged_predictions(spark, data_dir):
    predictions = dict(list(load_labelled_predictions(data_dir).groupby("model_name")))
    fits = evaluation.calibrate_scores(spark, data_dir).collect()
    assert {fit.model_name for fit in fits} == set(predictions)
    for fit in fits:
        assert_is_likelihood_maximum(
            fit, predictions[fit.model_name].score, predictions[fit.model_name].late
        )
        assert fit.brier_after < fit.brier_before


@pytest.mark.parametrize("inputs", ["data_dir", "awkward_dir"])
def test_mean_calibrated_probability_equals_delay_rate(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    calibrated_df = evaluation.calibrated_predictions(spark, input_dir)
    scores_df = Inputs(spark, input_dir).table("flight_scores")
    assert_same_rows(calibrated_df.drop("calibrated_probability"), scores_df)

    slopes = dict(
        evaluation.calibrate_scores(spark, input_dir)["model_name", "slope"].collect()
    )
    for model, rows in calibrated_df.toPandas().groupby("model_name"):
        if slopes.get(model) is None:
            assert rows.calibrated_probability.isna().all()
            continue
        labelled = rows.dropna(subset="actual_is_delayed")
        assert rows.calibrated_probability.between(0, 1).all()
        assert labelled.calibrated_probability.mean() == pytest.approx(
            labelled.actual_is_delayed.mean()
        )


def test_sigmoid_fit_is_null_without_class_overlap(spark):
    flights_by_model = {
        "one_class": [(0.0, 1), (1.0, 1)],
        "one_score": [(0.5, 1), (0.5, 0)],
        "apart": [(0.0, 1), (1.0, 0)],
        "touching": [(0.0, 0), (0.5, 0), (0.5, 1), (1.0, 1)],
    }
    brier_scores = {
        "one_class": 0.5,
        "one_score": 0.25,
        "apart": 1.0,
        "touching": 0.125,
    }
    expected = [
        (name, len(flights_by_model[name]), None, None, brier, None)
        for name, brier in brier_scores.items()
    ]
    assert_same_rows(
        fit_sigmoids(create_scored_df(spark, **flights_by_model)), expected
    )
    assert fit_sigmoids(create_scored_df(spark)).isEmpty()


def brute_force_isotonic_steps(model_name: str, scores, labels) -> list[tuple]:
    """Compute isotonic steps by repeatedly taking the longest prefix with the lowest mean label."""
    counts = pd.Series(list(labels)).groupby(list(scores)).agg(["size", "sum"])
    steps = []
    while len(counts):
        cumulative = counts.cumsum().values.tolist()
        end = min(
            range(len(cumulative)),
            key=lambda i: (Fraction(cumulative[i][1], cumulative[i][0]), -i),
        )
        total, delayed = cumulative[end]
        steps.append(
            (
                model_name,
                counts.index[0],
                counts.index[end],
                total,
                delayed,
                delayed / total,
            )
        )
        counts = counts.iloc[end + 1 :]
    return steps


@pytest.mark.parametrize("bands_at_once", [3, 32])
def test_isotonic_steps_match_brute_force(spark, bands_at_once):
    flights_by_model = {
        "smooth": generate_noisy_scores(1500, seed=8),
        "tied": generate_noisy_scores(1500, seed=9, places=1),
        "backwards": [
            (1 - score, label) for score, label in generate_noisy_scores(300, seed=10)
        ],
        "equal_rates": [(0.1, 0), (0.1, 1), (0.2, 0), (0.2, 0), (0.2, 1), (0.2, 1)],
        "single": [(1.0, 1)],
    }
    expected = [
        step
        for name, rows in flights_by_model.items()
        for step in brute_force_isotonic_steps(name, *zip(*rows))
    ]
    assert_same_rows(
        fit_isotonic_steps(create_scored_df(spark, **flights_by_model), bands_at_once),
        expected,
    )


@pytest.mark.parametrize("inputs", ["data_dir", "awkward_dir", "empty_dir"])
def test_isotonic_steps_match_brute_force_on_logged_predictions(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    expected = [
        step
        for name, predictions in load_labelled_predictions(input_dir).groupby(
            "model_name"
        )
        for step in brute_force_isotonic_steps(
            name, predictions.score, predictions.late
        )
    ]
    assert_same_rows(evaluation.isotonic_calibration(spark, input_dir), expected)
