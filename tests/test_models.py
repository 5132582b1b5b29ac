"""Test the classifiers and modelling jobs on synthetic flights with a known delay pattern."""

import json
import random
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tarmac.ml.classifiers import (
    BOOSTED,
    COMPACT_BOOSTED,
    FOREST,
    LOGISTIC,
    MODEL_KINDS,
    MissingClassError,
    TrainingSet,
)
from tarmac.ml.explanation import fit_converged_odds_ratios, feature_importance
from tarmac.ml.frame import LABEL, REQUIRED_FEATURES, model_frame
from tarmac.ml.preparation import EncodingLayout, Preparation
from tarmac.ml.sampling import sample_rows, stratified_split, unpack_train_test
from tarmac.ml.scoring import predict
from tarmac.ml.store import ModelStore, NoSavedModelError
from tarmac.operators.features import DEFAULT_WEATHER
from tarmac.plans import modelling
from tarmac.runtime import run_concurrently
from tarmac.schemas import FLIGHT_FEATURES, FLIGHTS_RAW
from tarmac.sources.metric_reports import REPORTED_METRICS
from tarmac.sources.tables import read_table
from tarmac.sources.warehouse import Warehouse
from tarmac.streaming.flights import append_predictions
from tests.helpers import (
    assert_same_rows,
    feature_row,
    create_df,
    jobs_started,
    pairwise_auc,
)

# Small ensembles are enough to learn the pattern; test_model_queries fits them at full size.
CANDIDATE_PARAMS = {
    LOGISTIC: {},
    FOREST: {"numTrees": 10},
    BOOSTED: {"maxIter": 5},
    COMPACT_BOOSTED: {"maxIter": 5},
}


def generate_flights(count: int, seed: int, evening_delays: bool = True, **overrides):
    rng = random.Random(seed)
    for _ in range(count):
        hour = rng.randrange(5, 24)
        risk = 0.65 if (hour >= 18) == evening_delays else 0.05
        yield feature_row(
            flight_date=date(2025, 1, rng.randint(1, 31)),
            dep_hour=hour,
            op_unique_carrier=rng.choice(["ZZ", "YY", "Y5(1)", ""]),
            origin=rng.choice(["AAA", "BBB", f"R{rng.randrange(100)}"]),
            wind_speed_mph=rng.choice([None, 0.0, 20.0]),
            is_arrival_delayed=rng.random() < risk,
        ) | overrides


@pytest.fixture(scope="module")
def features(spark):
    return create_df(spark, generate_flights(3000, seed=1), FLIGHT_FEATURES)


@pytest.fixture(scope="module")
def training(features):
    return TrainingSet(model_frame(features))


@pytest.fixture(scope="module")
def forest_store(spark, features, tmp_path_factory):
    store = ModelStore(spark, tmp_path_factory.mktemp("models"))
    modelling.train(features, store, {FOREST: CANDIDATE_PARAMS[FOREST]})
    return store


@pytest.mark.parametrize("name", CANDIDATE_PARAMS)
def test_model_learns_delay_pattern_and_round_trips_through_store(
    spark, training, tmp_path, name
):
    model = training.fit(name, **CANDIDATE_PARAMS[name])
    store = ModelStore(spark, tmp_path)
    store.save(model)
    unseen_category_rows = [
        feature_row(op_unique_carrier="NEW", origin="NEW", is_arrival_delayed=None)
    ]
    test_df = create_df(
        spark, [*generate_flights(1000, seed=2), *unseen_category_rows], FLIGHT_FEATURES
    )

    predictions_df = predict(test_df, store.load().model)
    assert_same_rows(predictions_df, predict(test_df, model))
    pdf = predictions_df.toPandas()
    assert len(pdf) == 1001 and pdf.predicted_delay_probability.between(0, 1).all()
    assert pairwise_auc(pdf.actual_is_delayed, pdf.predicted_delay_probability) > 0.78
    assert store.load().threshold() == 0.5

    top_features = feature_importance(store.load().model).collect()
    if name == LOGISTIC:
        assert top_features == []
    else:
        assert (top_features[0].importance_rank, top_features[0].feature) == (
            1,
            "dep_hour",
        )
        assert sum(row.importance for row in top_features) == pytest.approx(1)


@pytest.mark.parametrize("origins", [5, 6])
def test_paired_encoding_fits_same_trees_as_one_hot(spark, monkeypatch, origins):
    rng = random.Random(origins)
    risk_by_origin = {f"O{i}": rng.random() for i in range(origins)}

    def make_flight(airline: str, origin: str) -> dict:
        hour = rng.randrange(5, 24)
        risk = (
            0.6 * risk_by_origin.get(origin, 0) + 0.15 * (airline == "XX") + hour / 100
        )
        codes = {"op_unique_carrier": airline, "origin": origin}
        return feature_row(
            **codes, dep_hour=hour, is_arrival_delayed=rng.random() < risk
        )

    def create_flights_df(airlines: list[str], airports: list[str], rows_per_pair: int):
        rows = [
            make_flight(a, o)
            for a in airlines
            for o in airports
            for _ in range(rows_per_pair)
        ]
        return model_frame(create_df(spark, rows, FLIGHT_FEATURES))

    airlines = ["VV", "WW", "XX", "YY", "ZZ"]
    training = TrainingSet(create_flights_df(airlines, list(risk_by_origin), 100))
    test_df = create_flights_df([*airlines, "NEW"], [*risk_by_origin, "NEW"], 3)

    def compute_scores_and_importances() -> tuple[list, list]:
        model = training.fit(BOOSTED, maxIter=6, maxDepth=3)
        importances_df = feature_importance(model).drop("importance_rank")
        return model.score(test_df).collect(), importances_df.collect()

    paired_results = compute_scores_and_importances()
    monkeypatch.setitem(
        MODEL_KINDS,
        BOOSTED,
        MODEL_KINDS[BOOSTED]._replace(layout=EncodingLayout.ONE_HOT),
    )
    for actual, expected in zip(
        paired_results, compute_scores_and_importances(), strict=True
    ):
        assert_same_rows(actual, expected)


def test_training_saves_best_model_and_metrics_for_all_candidates(
    spark, features, tmp_path
):
    store = ModelStore(spark, tmp_path)
    metrics = (
        modelling.train(features, store, CANDIDATE_PARAMS)
        .toPandas()
        .set_index("model_name")
    )
    saved = store.load()
    assert (
        list(metrics.index[metrics.is_best])
        == [metrics.roc_auc.idxmax()]
        == [saved.model.name]
    )
    assert (metrics.recall >= 0.4).all() and set(metrics.test_rows) == {600}
    assert saved.threshold() == metrics.threshold[saved.model.name]

    (report_path,) = Path(store.path).glob("*/metrics.json")
    expected_metrics = metrics[list(REPORTED_METRICS)].to_dict("index")
    assert json.loads(report_path.read_text()) == {
        "best_model": saved.model.name,
        "metrics": expected_metrics,
    }

    _, test_df = unpack_train_test(stratified_split(model_frame(features)))
    scores = saved.model.score(test_df).toPandas()
    best = metrics.loc[saved.model.name]
    assert best.roc_auc == pytest.approx(
        pairwise_auc(scores[LABEL], scores.probability)
    )
    assert (
        best.true_positives == scores[LABEL][scores.probability >= best.threshold].sum()
    )

    retrained = modelling.train(features, store, {LOGISTIC: {}}).first()
    assert (retrained.train_rows, retrained.threshold) == (
        2400,
        store.load().threshold(),
    )


def test_ensemble_default_hyperparameters(training):
    forest, boosted = (
        MODEL_KINDS[name].estimator(training) for name in (FOREST, BOOSTED)
    )
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        15,
        42,
    )
    assert forest.getFeatureSubsetStrategy() == "sqrt"
    assert (boosted.getMaxIter(), boosted.getMaxDepth(), boosted.getStepSize()) == (
        400,
        6,
        0.1,
    )


def test_max_tree_rows_limits_only_tree_training_data(spark, features, tmp_path):
    store = ModelStore(spark, tmp_path)
    single_tree_params = {FOREST: {"numTrees": 1}}
    metrics = modelling.train(
        features, store, single_tree_params, max_tree_rows=500
    ).first()
    assert (metrics.train_rows, metrics.test_rows) == (2400, 600)

    training = TrainingSet(model_frame(features), max_tree_rows=500)
    models = training.fit(FOREST, numTrees=1), training.fit(LOGISTIC)
    assert [model.classifier.summary.predictions.count() for model in models] == [
        500,
        3000,
    ]


def test_forest_is_independent_of_input_partitioning(features, training):
    repartitioned = TrainingSet(model_frame(features).repartition(3))
    expected, actual = (
        training_set.fit(FOREST, numTrees=3)
        for training_set in (training, repartitioned)
    )
    assert expected.classifier.totalNumNodes == actual.classifier.totalNumNodes
    assert_same_rows(feature_importance(expected), feature_importance(actual))


def test_risk_lookup_averages_flights_per_airline_and_origin(
    spark, features, forest_store, tmp_path
):
    trips = [("BBB", 500.0, 9), ("BBB", 500.0, 9), ("NEW", 90.0, 24)]
    history = [
        feature_row(dest=dest, distance=miles, dep_hour=hour)
        for dest, miles, hour in trips
    ]
    lookup_df = modelling.publish_risk_lookup(
        create_df(spark, history, FLIGHT_FEATURES),
        forest_store,
        date(2025, 4, 1),
        tmp_path,
    )

    hourly_rows = [
        row | {"month": 4, "day_of_week": 2, "dep_hour": h}
        for row in history
        for h in range(24)
    ]
    saved = forest_store.load()
    predictions_df = predict(
        create_df(spark, hourly_rows, FLIGHT_FEATURES), saved.model
    )
    threshold = saved.threshold()
    risk_by_hour = (
        predictions_df.toPandas().groupby("dep_hour").predicted_delay_probability.mean()
    )
    expected = [
        ("ZZ", "AAA", h, 3, 2 * (h == 9), p, p >= threshold)
        for h, p in risk_by_hour.items()
    ]
    assert_same_rows(lookup_df, expected)


def test_training_requires_both_classes(features):
    with pytest.raises(MissingClassError):
        TrainingSet(model_frame(features.where(LABEL)))


def test_evaluation_outputs_confusion_matrix_and_feature_importance(
    spark, features, forest_store, tmp_path, caplog
):
    caplog.set_level("INFO", "tarmac")
    matrix = modelling.evaluate(features, forest_store, tmp_path).toPandas()
    assert matrix.flights.sum() == 600
    assert (
        matrix.groupby("actual_class")
        .flights.transform("sum")
        .equals(matrix.actual_total)
    )
    assert (
        read_table(spark, tmp_path / "feature_importance").first().feature == "dep_hour"
    )
    assert "Winner" in caplog.text


def test_evaluation_requires_model_but_not_metric_report(
    spark, features, training, tmp_path, caplog
):
    store = ModelStore(spark, tmp_path / "models")
    with pytest.raises(NoSavedModelError, match="train one first"):
        modelling.evaluate(features, store, tmp_path)
    store.save(training.fit(LOGISTIC))
    assert modelling.evaluate(features, store, tmp_path).count() == 4
    assert "no readable metric report" in caplog.text


def test_review_summary_matches_saved_curves(spark, features, forest_store, tmp_path):
    summary = modelling.review(features, forest_store, tmp_path).first()

    def compute_auc(table_name: str, x_col: str, y_col: str) -> float:
        points = read_table(spark, tmp_path / table_name).toPandas()
        points = points.sort_values("threshold", ascending=False, na_position="first")
        return np.trapezoid(points[y_col], points[x_col])

    assert summary.roc_auc == pytest.approx(compute_auc("roc_curve", "fpr", "tpr"))
    assert summary.pr_auc == pytest.approx(
        compute_auc("pr_curve", "recall", "precision")
    )
    assert (summary.model_name, summary.threshold) == (
        FOREST,
        forest_store.load().threshold(),
    )
    assert read_table(spark, tmp_path / "class_distribution").count() == 2
    assert read_table(spark, tmp_path / "model_comparison").first().is_best


def test_refresh_overwrites_predictions_unless_model_or_input_is_missing(
    spark, features, forest_store, tmp_path
):
    table = Warehouse(spark, tmp_path).predictions
    modelling.refresh_predictions(features, forest_store, table)
    pdf = modelling.refresh_predictions(
        features, forest_store, table, limit=50
    ).toPandas()
    assert list(pdf.flight_date) == [date(2025, 1, 31)] * 50
    expected_labels = pdf.predicted_delay_probability >= forest_store.load().threshold()
    assert list(pdf.predicted_is_delayed) == list(expected_labels)

    dirs_before = table.folders()
    modelling.refresh_predictions(
        features, ModelStore(spark, tmp_path / "no model"), table
    )
    modelling.refresh_predictions(features.limit(0), forest_store, table)
    assert table.folders() == dirs_before


def assert_scores_like_mllib_without_vectors(spark, monkeypatch, model):
    unseen_category_rows = [
        feature_row(**{name: "NEW"}) for name in ("op_unique_carrier", "origin", "dest")
    ]
    flights_df = model_frame(
        create_df(
            spark, [*generate_flights(700, 7), *unseen_category_rows], FLIGHT_FEATURES
        )
    )
    scored_df = model.classifier.transform(
        model.preparation.with_vector(flights_df, model.layout)
    )
    probability = vector_to_array(scored_df[model.classifier.getProbabilityCol()])[1]
    expected = scored_df.select(*flights_df.columns, probability).collect()

    monkeypatch.delattr(type(model.preparation), "with_vector")
    assert_same_rows(model.score(flights_df), expected, tolerance=1e-12)


@pytest.mark.parametrize(
    "name, params",
    [
        (FOREST, {"numTrees": 10}),
        (FOREST, {"numTrees": 2, "maxDepth": 0}),
        (BOOSTED, {"maxIter": 5}),
    ],
)
def test_batch_tree_scoring_matches_mllib(spark, training, monkeypatch, name, params):
    assert_scores_like_mllib_without_vectors(
        spark, monkeypatch, training.fit(name, **params)
    )


def test_concurrent_ensemble_fits_share_one_sample(spark, features, monkeypatch):
    sample_sizes = []

    def spy_sample_rows(df, size):
        sample_sizes.append(size)
        return sample_rows(df, size)

    monkeypatch.setattr("tarmac.ml.classifiers.sample_rows", spy_sample_rows)
    training = TrainingSet(model_frame(features), max_tree_rows=500)
    minimal_params = {FOREST: {"numTrees": 1}, BOOSTED: {"maxIter": 1}}
    run_concurrently(
        spark,
        lambda name: training.fit(name, maxDepth=1, **minimal_params[name]),
        minimal_params,
    )
    assert sample_sizes == [500]


def test_logistic_scoring_matches_mllib_without_vectors(spark, training, monkeypatch):
    assert_scores_like_mllib_without_vectors(spark, monkeypatch, training.fit(LOGISTIC))


def test_logistic_fit_avoids_sort_from_round_robin_partitioning(
    training, capsys, monkeypatch
):
    monkeypatch.setattr("tarmac.ml.classifiers._MAX_ROWS_PER_TASK", 1000)
    training.fit(LOGISTIC, maxIter=1).classifier.summary.predictions.explain()
    assert "RoundRobinPartitioning" not in capsys.readouterr().out


def test_odds_ratios_compute_training_rows_once(spark, features):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    train_df = model_frame(features)
    assert not fit_converged_odds_ratios(
        train_df.mapInArrow(count_rows, train_df.schema)
    ).isEmpty()
    assert rows_computed.value == 3000


def test_scoring_stream_selects_only_required_columns(spark, forest_store, monkeypatch):
    monkeypatch.setattr(
        "tarmac.streaming.flights.for_each_batch", lambda df, *_: df.columns
    )
    columns = append_predictions(
        create_df(spark, [], FLIGHTS_RAW), None, forest_store, None, None
    )
    assert columns == ["flight_date", *REQUIRED_FEATURES, LABEL]


def test_sampled_tree_fit_preprocesses_only_sampled_rows(features, monkeypatch):
    row_counts, original_fit = [], Preparation.fit

    def spy_fit(df, **kwargs):
        row_counts.append(df.count())
        return original_fit(df, **kwargs)

    monkeypatch.setattr(Preparation, "fit", spy_fit)
    TrainingSet(model_frame(features), max_tree_rows=500).fit(
        BOOSTED, maxIter=1, maxDepth=1
    )
    assert row_counts == [500]


@pytest.mark.parametrize("balanced", [True, False])
def test_large_logistic_fit_matches_mllib_without_vectors(
    spark, features, training, monkeypatch, tmp_path, balanced
):
    expected = training.fit(LOGISTIC, balanced)
    flights_df = model_frame(features)
    with monkeypatch.context() as patch:
        patch.setattr("tarmac.ml.classifiers._MIN_ROWS_FOR_BLOCKS", 1000, raising=False)
        patch.delattr(Preparation, "with_vector")
        ModelStore(spark, tmp_path).save(training.fit(LOGISTIC, balanced))
    actual = ModelStore(spark, tmp_path).load().model

    coefficients = [
        model.classifier.coefficients.toArray() for model in (actual, expected)
    ]
    assert coefficients[0] == pytest.approx(coefficients[1], abs=1e-7)
    assert_same_rows(
        actual.score(flights_df), expected.score(flights_df), tolerance=1e-7
    )
    assert_scores_like_mllib_without_vectors(spark, monkeypatch, actual)


def test_constant_weather_reuses_fitted_preprocessing(
    spark, features, training, monkeypatch
):
    reference_model = TrainingSet(model_frame(features.drop(*DEFAULT_WEATHER))).fit(
        LOGISTIC
    )
    monkeypatch.setattr("tarmac.ml.classifiers._MIN_ROWS_FOR_BLOCKS", 1000)
    training.fit(LOGISTIC, maxIter=1)
    with jobs_started(spark) as jobs:
        constant_weather_set = training.with_constants(DEFAULT_WEATHER)
    assert not jobs

    flights_df = model_frame(features)
    assert_same_rows(
        constant_weather_set.fit(LOGISTIC).score(flights_df),
        reference_model.score(flights_df),
        tolerance=1e-7,
    )


def test_class_counts_and_scaler_stats_are_computed_in_one_pass(spark, features):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    train_df = model_frame(features)
    training = TrainingSet(train_df.mapInArrow(count_rows, train_df.schema))
    hours = train_df.toPandas().dep_hour
    scaler_stats = training.preparation.scales["dep_hour"]
    assert scaler_stats == pytest.approx((hours.mean(), hours.std(ddof=0)))
    assert (training.classes.total, rows_computed.value) == (3000, 2 * 3000)
