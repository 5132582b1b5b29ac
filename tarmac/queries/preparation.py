"""Queries for each preprocessing step from the feature table to model input."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarmac.ml import balance, drift, frame, preparation, sampling, scoring
from tarmac.ml.frame import CODE_FEATURES, LABEL
from tarmac.ml.preparation import Preparation
from tarmac.queries.inputs import Inputs
from tarmac.runtime import new_scratch_path, materialize_as_parquet
from tarmac.schemas import WEATHER_MEASURES

# Preprocessing statistics are fitted on flights before this date and applied to all flights.
TRAINING_PERIOD_END = date(2025, 3, 1)
SAMPLE_SIZES = (10_000, 500_000)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pre-departure features and delay label, with defaults for missing weather."""
    return frame.model_frame(Inputs(spark, data_dir).flight_features())


def dated_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`model_frame` with ``flight_date``, materialized so the weather join runs once."""
    features = Inputs(spark, data_dir).flight_features()
    return materialize_as_parquet(
        frame.model_frame(features, keep=["flight_date"]), "model-frame"
    )


def is_training() -> Column:
    """Return a predicate that matches flights in the training period."""
    return col("flight_date") < TRAINING_PERIOD_END


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and the class weights that correct for the imbalance."""
    return balance.class_balance(Inputs(spark, data_dir).clean_flights())


def sample_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small and a large deterministic sample of the model frame for trial training runs."""
    return sampling.draw_nested_samples(model_frame(spark, data_dir), SAMPLE_SIZES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 train/test split of the model frame, exactly stratified by class."""
    return sampling.stratified_split(model_frame(spark, data_dir))


def impute_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather with training-period medians instead of fixed defaults."""
    features = Inputs(spark, data_dir).flight_features()
    departure_cols = (
        "flight_date",
        "origin",
        "dep_hour",
        is_training().alias("is_training"),
    )
    flights = materialize_as_parquet(
        features.select(*departure_cols, *WEATHER_MEASURES), "departures"
    )
    return preparation.impute_medians(
        flights.filter(is_training()), flights, WEATHER_MEASURES
    )


def standardize_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the seven numeric features using training-period statistics."""
    flights = dated_model_frame(spark, data_dir)
    scaler_stats = preparation.fit_scaler_stats(flights.filter(is_training()))
    return flights.select(
        "flight_date",
        *CODE_FEATURES,
        is_training().alias("is_training"),
        *preparation.standardize_features(scaler_stats),
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each airline and airport, grouping infrequent categories."""
    return preparation.encode_categories(
        Inputs(spark, data_dir).clean_flights(), is_training()
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each flight's sparse feature vector using a saved and reloaded preprocessor."""
    flights = dated_model_frame(spark, data_dir)
    preprocessor_dir = new_scratch_path(spark, "preparation")
    Preparation.fit(flights.filter(is_training())).save(preprocessor_dir)
    preprocessor = Preparation.load(spark, preprocessor_dir)
    vectors = preprocessor.with_slot_lists(flights).select(
        "flight_date",
        *CODE_FEATURES,
        LABEL,
        "vector_size",
        "slot_indices",
        "slot_values",
    )
    return vectors.filter(lit(preprocessor.has_training_rows))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training period, as a signal for retraining."""
    return drift.feature_drift(dated_model_frame(spark, data_dir), is_training())


def recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200,000 most recent flights, ready for scoring."""
    return scoring.recent_flights(Inputs(spark, data_dir).recent_features())
