"""Model lifecycle jobs: training, evaluation, review and scoring."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarmac.ml.balance import class_balance
from tarmac.ml.classifiers import MAX_TREE_ROWS, DelayModel
from tarmac.ml.experiments import STANDARD_MODELS, Candidates, compare_models
from tarmac.ml.explanation import feature_importance
from tarmac.ml.frame import model_frame
from tarmac.ml.metrics import (
    CONFUSION_COUNTS,
    ScoreCurve,
    compute_confusion_counts,
    build_confusion_matrix,
)
from tarmac.ml.risk_lookup import predict_risk_by_hour
from tarmac.ml.sampling import SPLIT_COL, stratified_split, unpack_train_test
from tarmac.ml.scoring import RECENT_FLIGHTS_LIMIT, predict, recent_flights
from tarmac.ml.store import ModelStore, NoSavedModelError
from tarmac.operators.dashboard import get_top_risky_routes
from tarmac.plans.publishing import publish_all
from tarmac.plans.runs import run_stages
from tarmac.plans.warehouse import LoadInput, build_load_stages
from tarmac.sources.metric_reports import parse_report_metrics
from tarmac.sources.tables import Table, publish
from tarmac.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def split_flights(features: DataFrame) -> DataFrame:
    """Return the train/test split shared by these jobs. Already split input is returned as is."""
    return (
        features
        if SPLIT_COL in features.columns
        else stratified_split(model_frame(features))
    )


def train(
    features: DataFrame,
    store: ModelStore,
    candidates: Candidates = STANDARD_MODELS,
    max_tree_rows: int | None = MAX_TREE_ROWS,
) -> DataFrame:
    """Train the candidates, save the best model with the report, and return all models' metrics.

    ``max_tree_rows`` caps the training set size for tree ensembles. All test rows are scored.
    """
    best_model, metrics = compare_models(
        split_flights(features), candidates, max_tree_rows
    )
    store.save(best_model, metrics)
    log.info("Saved %s as the best model in %s", best_model.name, store.path)
    return metrics


def evaluate(features: DataFrame, store: ModelStore, output_dir: str) -> DataFrame:
    """Return the saved model's confusion matrix at the default threshold.

    Writes the matrix and top feature importances under ``output_dir`` and logs the metric report.
    """
    saved_model = store.load()
    _log_report(saved_model.report)
    split_df = split_flights(features)
    confusion_df = build_confusion_matrix(
        compute_confusion_counts(_score_test_set(saved_model.model, split_df))
    )
    actual_total = F.sum("flights").over(Window.partitionBy("actual_class"))
    results = {
        "confusion_matrix": confusion_df.withColumn("actual_total", actual_total),
        "feature_importance": feature_importance(saved_model.model),
    }
    return publish_all(results, output_dir)["confusion_matrix"]


def review(features: DataFrame, store: ModelStore, output_dir: str) -> DataFrame:
    """Return a single-row summary of the saved model at its tuned threshold.

    Writes the supporting tables under ``output_dir``: class distribution, model comparison,
    precision-recall and ROC curves, and top feature importances.
    """
    saved_model = store.load()
    split_df = split_flights(features)
    scored_df = _score_test_set(saved_model.model, split_df).withColumn(
        "model_name", lit(saved_model.model.name)
    )
    curve = ScoreCurve(scored_df)
    summary = curve.metrics_at(saved_model.threshold()).select(
        "model_name",
        "threshold",
        col("scored_flights").alias("test_rows"),
        col("delayed_flights").alias("test_delayed"),
        "prevalence",
        *CONFUSION_COUNTS,
        "roc_auc",
        "pr_auc",
    )
    results = {
        "summary": summary,
        "class_distribution": class_balance(split_df),
        "model_comparison": parse_report_metrics(saved_model.report, places=4),
        "pr_curve": curve.pr_curve(),
        "roc_curve": curve.roc_curve(),
        "feature_importance": feature_importance(saved_model.model),
    }
    return publish_all(results, output_dir)["summary"]


def refresh_predictions(
    features: DataFrame,
    store: ModelStore,
    predictions: Table,
    limit: int = RECENT_FLIGHTS_LIMIT,
) -> DataFrame:
    """Overwrite the prediction table with the most recent flights, scored at the tuned threshold.

    The table is left unchanged if there is no saved model or there are no flights to score.
    """
    try:
        saved_model = store.load()
    except NoSavedModelError as error:
        log.error("Predictions are not refreshed: %s", error)
        return predictions.read()
    flights = recent_flights(features, limit)
    if flights.isEmpty():
        log.warning("Predictions are not refreshed: there is no flight to score")
    else:
        threshold = saved_model.threshold()
        predictions.replace(predict(flights, saved_model.model, threshold))
        log.info(
            "Stored the predictions of %s at threshold %.4f",
            saved_model.model.name,
            threshold,
        )
    return predictions.read()


def publish_risk_lookup(
    features: DataFrame,
    store: ModelStore,
    travel_date: date,
    path: str,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the lookup table of predicted risk by airline, origin and hour for a given date."""
    saved_model = store.load()
    risk_df = predict_risk_by_hour(
        model_frame(features), saved_model.model, saved_model.threshold(), travel_date
    )
    return publish(risk_df, path, database).read()


def run_route_risk_pipeline(
    warehouse: Warehouse,
    store: ModelStore,
    source: LoadInput,
    candidates: Candidates = STANDARD_MODELS,
    max_tree_rows: int | None = MAX_TREE_ROWS,
) -> DataFrame:
    """Load, train and score in one resumable run, and return the 20 highest-risk routes."""
    features = warehouse.features
    predictions = warehouse.predictions
    stages = build_load_stages(warehouse, source) | {
        "train": lambda _: train(features.read(), store, candidates, max_tree_rows),
        "score": lambda _: refresh_predictions(features.read(), store, predictions),
    }
    settings = (source, store.path, candidates, max_tree_rows)
    run_stages(warehouse.spark, f"{warehouse.root}/_runs", settings, stages)
    ranked_routes = get_top_risky_routes(predictions.read())
    columns = ["risk_rank", "route", "scored_flights", "avg_predicted_risk"]
    return ranked_routes.select(columns).orderBy("risk_rank")


def _score_test_set(model: DelayModel, split_df: DataFrame) -> DataFrame:
    _, test_df = unpack_train_test(split_df)
    return model.score(test_df)


def _log_report(report: DataFrame) -> None:
    metric_rows = parse_report_metrics(report, places=4).drop("run_id").collect()
    if not metric_rows:
        log.warning("The saved model has no readable metric report")
    for row in metric_rows:
        log.info("%s: %s", "Winner" if row.is_best else "Also trained", row.asDict())
