"""Queries that train delay models and evaluate or score with a saved model.

``max_tree_rows`` limits only the number of rows used to fit a tree ensemble. The train/test split,
the test set and scoring always use the full data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarmac.ml import experiments, explanation, frame
from tarmac.ml.classifiers import BOOSTED, FOREST, LOGISTIC, MAX_TREE_ROWS, TrainingSet
from tarmac.ml.sampling import unpack_train_test
from tarmac.ml.scoring import predict
from tarmac.ml.store import ModelStore
from tarmac.operators.features import join_weather
from tarmac.plans import modelling
from tarmac.queries.inputs import Inputs, create_scratch_warehouse
from tarmac.queries.loading import INITIAL_WEATHER_WINDOW, build_load_input
from tarmac.queries.preparation import (
    dated_model_frame,
    is_training,
    model_frame,
    stratified_split,
)
from tarmac.runtime import new_scratch_path, materialize_as_parquet

TRAVEL_DATE = date(2025, 4, 1)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic baseline and score the training and test sets."""
    return experiments.fit_and_score(model_frame(spark, data_dir), LOGISTIC)


def train_forest(
    spark: SparkSession, data_dir: str, max_tree_rows: int | None = MAX_TREE_ROWS
) -> DataFrame:
    """Fit the class-balanced random forest and score the training and test sets."""
    return experiments.fit_and_score(
        model_frame(spark, data_dir), FOREST, max_tree_rows
    )


def train_boosted(
    spark: SparkSession, data_dir: str, max_tree_rows: int | None = MAX_TREE_ROWS
) -> DataFrame:
    """Fit the class-balanced gradient-boosted trees and score the training and test sets."""
    return experiments.fit_and_score(
        model_frame(spark, data_dir), BOOSTED, max_tree_rows
    )


def train_and_compare_models(
    spark: SparkSession, data_dir: str, max_tree_rows: int | None = MAX_TREE_ROWS
) -> DataFrame:
    """Train all three models, tune their thresholds, and save the best with a metric report."""
    features = Inputs(spark, data_dir).flight_features()
    return modelling.train(
        features, _create_model_store(spark), max_tree_rows=max_tree_rows
    )


def feature_importance(
    spark: SparkSession, data_dir: str, max_tree_rows: int | None = MAX_TREE_ROWS
) -> DataFrame:
    """Return the top 20 encoded features by random forest feature importance."""
    train_df, _ = unpack_train_test(stratified_split(spark, data_dir))
    return explanation.feature_importance(
        TrainingSet(train_df, max_tree_rows).fit(FOREST)
    )


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay odds ratio of each feature, airline and airport."""
    train_df = dated_model_frame(spark, data_dir).filter(is_training())
    return explanation.fit_converged_odds_ratios(train_df)


def class_balancing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of class weights and threshold tuning on recall for delayed flights."""
    return experiments.class_balancing_effect(model_frame(spark, data_dir))


def weather_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether weather features improve model performance."""
    inputs = Inputs(spark, data_dir)
    flights = join_weather(inputs.clean_flights(), inputs.table("airport_weather"))
    return experiments.weather_feature_lift(
        frame.model_frame(flights, keep=["has_weather"])
    )


def validate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation: evaluate each month with a model trained on earlier months."""
    features = Inputs(spark, data_dir).flight_features()
    return experiments.validate_by_month(
        frame.model_frame(features, keep=["flight_date"])
    )


def score_all_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then use it to score the full flight history."""
    features = materialize_as_parquet(
        Inputs(spark, data_dir).flight_features(), "features"
    )
    train_df, _ = unpack_train_test(modelling.split_flights(features))
    model_store = _create_model_store(spark)
    model_store.save(TrainingSet(train_df).fit(LOGISTIC))
    return predict(features, model_store.load().model)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the baseline model, then return its confusion matrix at the default threshold."""
    split_df = stratified_split(spark, data_dir)
    output_dir = new_scratch_path(spark, "evaluation")
    return modelling.evaluate(split_df, train_and_save_baseline(split_df), output_dir)


def review_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the baseline model, write its curves and summarize it at the tuned threshold."""
    split_df = stratified_split(spark, data_dir)
    output_dir = new_scratch_path(spark, "review")
    return modelling.review(split_df, train_and_save_baseline(split_df), output_dir)


def refresh_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the baseline model, then write its predictions for the most recent flights."""
    inputs = Inputs(spark, data_dir)
    predictions = create_scratch_warehouse(spark).predictions
    model_store = train_and_save_baseline(inputs.flight_features())
    return modelling.refresh_predictions(
        inputs.recent_features(), model_store, predictions
    )


def delay_risk_lookup(
    spark: SparkSession, data_dir: str, travel_date: date = TRAVEL_DATE
) -> DataFrame:
    """Save the baseline model, then write one day's delay risk per airline, origin and hour."""
    inputs = Inputs(spark, data_dir)
    path = new_scratch_path(spark, "risk-lookup")
    model_store = train_and_save_baseline(inputs.flight_features())
    # The lookup assumes typical weather, so the clean flights do not need the weather join.
    return modelling.publish_risk_lookup(
        inputs.clean_flights(), model_store, travel_date, path
    )


def files_to_risky_routes(
    spark: SparkSession, data_dir: str, max_tree_rows: int | None = MAX_TREE_ROWS
) -> DataFrame:
    """Run the end-to-end pipeline from flight files and weather pages to the 20 riskiest routes."""
    source = build_load_input(Inputs(spark, data_dir), INITIAL_WEATHER_WINDOW)
    warehouse = create_scratch_warehouse(spark)
    model_store = _create_model_store(spark)
    return modelling.run_route_risk_pipeline(
        warehouse, model_store, source, max_tree_rows=max_tree_rows
    )


def train_and_save_baseline(features: DataFrame) -> ModelStore:
    """Train the logistic baseline and return a new model store containing it and its report."""
    model_store = _create_model_store(features.sparkSession)
    modelling.train(features, model_store, experiments.BASELINE_ONLY)
    return model_store


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_path(spark, "models"))
