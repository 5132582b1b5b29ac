"""Queries that evaluate models from their logged scores and training run reports."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.dates import get_week_start
from tarmac.ml import calibration, metrics
from tarmac.ml.experiments import mark_best
from tarmac.ml.metrics import RATE_METRICS, ScoreCurve
from tarmac.queries.inputs import Inputs
from tarmac.runtime import new_scratch_path
from tarmac.sources import metric_reports


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, precision, recall, F1 and ROC AUC at the default threshold."""
    metrics_df = ScoreCurve(_load_labeled_scores(spark, data_dir)).metrics_at()
    return metrics_df.select(
        "model_name", "scored_flights", "threshold", *RATE_METRICS, "roc_auc"
    )


def metrics_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's metrics per airline, to expose weak segments that aggregates hide."""
    group_cols = ["model_name", "airline"]
    scores = _load_labeled_scores(spark, data_dir).withColumnRenamed(
        "op_unique_carrier", "airline"
    )
    metrics_df = ScoreCurve(scores, group_cols).metrics_at()
    return metrics_df.select(
        *group_cols, "scored_flights", "prevalence", "precision", "recall", "roc_auc"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix at the default and tuned thresholds."""
    thresholds = {"default": metric_reports.DEFAULT_THRESHOLD, "tuned": None}
    counts = ScoreCurve(_load_labeled_scores(spark, data_dir)).metrics_by_cut(
        thresholds
    )
    return metrics.build_confusion_matrix(
        counts, "model_name", "cut", "threshold"
    ).select(
        "model_name", "cut", "actual_class", "predicted_class", "threshold", "flights"
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact precision-recall curve."""
    return ScoreCurve(_load_labeled_scores(spark, data_dir)).pr_curve()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall and F1 at every candidate threshold."""
    return ScoreCurve(_load_labeled_scores(spark, data_dir)).threshold_sweep()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC curve."""
    return ScoreCurve(_load_labeled_scores(spark, data_dir)).roc_curve()


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC and PR AUC."""
    return ScoreCurve(_load_labeled_scores(spark, data_dir)).areas()


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1, subject to at least 40% recall."""
    return ScoreCurve(_load_labeled_scores(spark, data_dir)).best_thresholds()


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest ROC AUC, write the metric report and read it back."""
    comparison = mark_best(
        ScoreCurve(_load_labeled_scores(spark, data_dir)).tuned_metrics()
    )
    report_dir = new_scratch_path(spark, "report")
    metric_reports.write_report(comparison, report_dir)
    return metric_reports.parse_report_metrics(
        metric_reports.read_report(spark, report_dir)
    ).drop("run_id")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's weekly ROC AUC to within 0.002, to monitor large logs cheaply."""
    weekly_scores = _load_labeled_scores(spark, data_dir).withColumn(
        "week_start", get_week_start("flight_date")
    )
    return metrics.approximate_roc_auc(weekly_scores, ["model_name", "week_start"])


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much each model overestimates risk in each of ten equal-width score bins."""
    return calibration.build_reliability_table(_load_labeled_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration (Platt scaling) for each model and report the improvement."""
    return calibration.fit_sigmoids(_load_labeled_scores(spark, data_dir))


def calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged score with its calibrated probability, including unlabeled rows."""
    scores = Inputs(spark, data_dir).table("flight_scores")
    sigmoids = calibration.fit_sigmoids(metrics.get_labeled_scores(scores))
    return calibration.apply_sigmoids(scores, sigmoids, "predicted_delay_probability")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression from score to observed delay rate for each model."""
    return calibration.fit_isotonic_steps(_load_labeled_scores(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reports of all training runs into one table, rounded to four decimal places."""
    reports = Inputs(spark, data_dir).table("metric_reports")
    return metric_reports.parse_report_metrics(reports, places=4)


def resolve_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the scoring threshold from each training run's report."""
    return metric_reports.resolve_thresholds(
        Inputs(spark, data_dir).table("metric_reports")
    )


def _load_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_labeled_scores(Inputs(spark, data_dir).table("flight_scores"))
