"""Read and write a training run's JSON report: the best model's name and six metrics per model."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, lit, try_element_at
from pyspark.sql.types import MapType

from tarmac.functions.documents import parse_json_document
from tarmac.runtime import collect_summary, create_local_df
from tarmac.schemas import DOUBLE, LONG, STRING, make_struct
from tarmac.sources.storage import HadoopFolder

DEFAULT_THRESHOLD = 0.5
REPORT_FILE = "metrics.json"
REPORTED_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "threshold")

_REPORT_SCHEMA = make_struct(
    best_model=STRING,
    metrics=MapType(STRING, make_struct(**dict.fromkeys(REPORTED_METRICS, DOUBLE))),
)


def write_report(comparison: DataFrame, folder: str) -> None:
    """Write a comparison (one row per ``model_name``, with ``is_best``) as the JSON report."""
    models = sorted(
        collect_summary(comparison, "models"), key=lambda model: model.model_name
    )
    report = {
        "best_model": next(
            (model.model_name for model in models if model.is_best), None
        ),
        "metrics": {
            m.model_name: {name: m[name] for name in REPORTED_METRICS} for m in models
        },
    }
    HadoopFolder(comparison.sparkSession, folder).create_text(
        REPORT_FILE, json.dumps(report, indent=2)
    )


def read_report(spark: SparkSession, folder: str, run_id: int = 1) -> DataFrame:
    """Return one row with ``run_id`` and ``report_json``, which is null if the file is missing."""
    report_dir = HadoopFolder(spark, folder)
    report_json = (
        report_dir.read_text(REPORT_FILE) if report_dir.contains(REPORT_FILE) else None
    )
    return create_local_df(
        spark, [(run_id, report_json)], make_struct(run_id=LONG, report_json=STRING)
    )


def parse_report_metrics(reports: DataFrame, places: int | None = None) -> DataFrame:
    """Return the metrics per run and model, optionally rounded. Malformed reports yield no rows."""
    entries = parse_json_document(reports, "report_json", _REPORT_SCHEMA).select(
        "run_id",
        "document.best_model",
        explode_outer("document.metrics").alias("model_name", "numbers"),
    )
    metrics = {name: col("numbers")[name] for name in REPORTED_METRICS}
    if places is not None:
        metrics = {name: F.round(metric, places) for name, metric in metrics.items()}
    return entries.filter(col("model_name").isNotNull()).select(
        "run_id",
        "model_name",
        *(metric.alias(name) for name, metric in metrics.items()),
        col("model_name").eqNullSafe(col("best_model")).alias("is_best"),
    )


def resolve_thresholds(reports: DataFrame) -> DataFrame:
    """Return the best model's tuned threshold per run, or the default if the report has none."""
    report = col("document")
    tuned_threshold = try_element_at(report.metrics, report.best_model).threshold
    return parse_json_document(reports, "report_json", _REPORT_SCHEMA).select(
        "run_id",
        report.best_model.alias("best_model"),
        coalesce(tuned_threshold, lit(DEFAULT_THRESHOLD)).alias("threshold"),
        tuned_threshold.isNull().alias("is_default"),
    )
