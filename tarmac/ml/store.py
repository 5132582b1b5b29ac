"""Versioned storage for the current model and its metric report."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarmac.ml.classifiers import DelayModel
from tarmac.sources.metric_reports import read_report, resolve_thresholds, write_report
from tarmac.sources.storage import VersionLog


class NoSavedModelError(FileNotFoundError):
    """Raised when loading from an empty store; a model must be trained first."""


@dataclass(frozen=True)
class SavedModel:
    """A loaded model and the metric report from its training run."""

    model: DelayModel
    report: DataFrame

    def threshold(self) -> float:
        """Return the tuned threshold of the report's best model, or the default if there is none."""
        return resolve_thresholds(self.report).first().threshold


class ModelStore:
    """Stores each model version in its own directory and publishes it atomically.

    A scoring job therefore never pairs one run's model with another run's threshold, and a failed
    training run leaves the previous model in service.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = VersionLog(spark, f"{self.path}/_versions")

    def save(self, model: DelayModel, metrics: DataFrame | None = None) -> None:
        """Save ``model`` as the current version, with its model comparison metrics if given."""
        version = self._versions.current()[0] + 1
        folder = f"model-{version}-{uuid.uuid4().hex[:12]}"
        model.save(f"{self.path}/{folder}")
        if metrics is not None:
            write_report(metrics, f"{self.path}/{folder}")
        self._versions.publish(version, {"model_name": model.name, "folder": folder})

    def load(self) -> SavedModel:
        version, metadata = self._versions.current()
        if metadata is None:
            raise NoSavedModelError(f"No saved model in {self.path}; train one first")
        folder = f"{self.path}/{metadata['folder']}"
        model = DelayModel.load(self.spark, metadata["model_name"], folder)
        return SavedModel(model, read_report(self.spark, folder, run_id=version))
