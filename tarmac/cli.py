"""Command-line interface. Run ``python -m tarmac WAREHOUSE COMMAND``, or use spark-submit."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.parsing import DATE_FORMATS
from tarmac.ml.classifiers import (
    MAX_TREE_ROWS,
    MODEL_KINDS,
    STANDARD_KINDS,
    MissingClassError,
)
from tarmac.ml.experiments import Candidates
from tarmac.ml.scoring import RECENT_FLIGHTS_LIMIT
from tarmac.ml.store import ModelStore
from tarmac.plans import flights, modelling, publishing, warehouse
from tarmac.plans.load_report import load_with_report
from tarmac.plans.weather import WeatherWindow
from tarmac.schemas import DASHBOARD_AIRPORTS
from tarmac.sources.flight_files import HEADER_ALIASES, CsvFormat, FlightDelivery
from tarmac.sources.tables import Batch
from tarmac.sources.warehouse import Warehouse
from tarmac.streaming.batches import Progress
from tarmac.streaming.flights import load_files

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_ARGUMENTS = {
    "folder": {"help": "folder of flight CSV files"},
    "delivery": {
        "help": "a name for this delivery; the same name is never loaded twice"
    },
    "statement_file": {"type": Path, "help": "local file with one Spark SQL statement"},
    "database": {"help": "catalog database in which to keep views of the five tables"},
    "travel_date": {"type": date.fromisoformat, "help": "the day to predict for"},
    "--delivery": {
        "help": "a name for this delivery; the same name is never loaded twice"
    },
    "--pages": {"help": "Parquet table of saved weather pages"},
    "--stations": {"help": "Parquet table of airports and their weather stations"},
    "--start": {
        "type": date.fromisoformat,
        "help": "load weather from this day's month on",
    },
    "--end": {"type": date.fromisoformat, "help": "load weather up to this day"},
    "--airports": {
        "nargs": "+",
        "default": (),
        "help": "load weather for these airports only",
    },
    "--shown-airports": {
        "help": "Parquet table of the airports that each sheet may show"
    },
    "--database": {"help": "catalog database in which to keep views of the results"},
    "--interval": {"help": 'keep watching at this interval, such as "5 minutes"'},
    "--models": {"nargs": "+", "choices": MODEL_KINDS, "default": STANDARD_KINDS},
    "--max-tree-rows": {
        "type": int,
        "default": MAX_TREE_ROWS,
        "help": "fit tree ensembles on at most this many training rows; 0 for all",
    },
    "--header-aliases": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME=COLUMN",
        "help": "further header names for landing columns, such as flightdate=fl_date",
    },
    "--date-formats": {
        "nargs": "+",
        "default": DATE_FORMATS,
        "help": "such as dd.MM.yyyy",
    },
    "--limit": {
        "type": int,
        "default": RECENT_FLIGHTS_LIMIT,
        "help": "how many flights to score",
    },
}
_FILE_ARGUMENTS = ("folder", "--header-aliases", "--date-formats")
_WEATHER_ARGUMENTS = ("--pages", "--stations", "--start", "--end", "--airports")


class Commands:
    """One method per command. Models and published tables are stored under the warehouse root."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.tables = Warehouse(spark, options.warehouse)
        self.models = ModelStore(spark, self._path("models"))

    def create_tables(self) -> None:
        """Recreate the five warehouse tables as empty tables."""
        self.tables.create_empty()

    def expose(self) -> None:
        """Register catalog views of the five tables that reflect later loads and rebuilds."""
        self.tables.expose(self.options.database)

    def audit(self) -> DataFrame:
        """Show each file's row count and missing columns without loading it."""
        return FlightDelivery.in_folder(
            self.spark, self.options.folder, self._csv()
        ).audit()

    def ingest(self) -> DataFrame:
        """Append CSV files to the landing table."""
        batch_id = Batch(self.options.delivery) if self.options.delivery else None
        return flights.append_delivery(
            self.options.folder, self.tables.raw, batch_id, self._csv()
        )

    def load(self) -> DataFrame:
        """Append CSV files and weather, and report what each file and airport-month added."""
        return load_with_report(self.tables, self._load_input())

    def watch(self) -> None:
        """Append the CSV files added to a folder since the last checkpoint."""
        config = Progress(self._path("_watch"), self.options.interval)
        query = load_files(
            self.options.folder, self.tables.raw, config, csv=self._csv()
        )
        query.awaitTermination()

    def diagnose(self) -> DataFrame:
        """Count the landing rows that pass each cleaning rule."""
        return flights.diagnose(self.tables.raw.read())

    def repair(self) -> None:
        """Recover missing dates in the landing table."""
        flights.repair_dates(self.tables.raw.read(), self.tables.raw)

    def clean(self) -> None:
        """Rebuild the clean and quarantine tables."""
        warehouse.rebuild_clean(self.tables)
        flights.rebuild_quarantine(self.tables.raw.read(), self.tables.quarantine)

    def weather(self) -> DataFrame | None:
        """Backfill missing airport-months in the weather table, and show those still missing."""
        return warehouse.load_weather(self.tables, self._weather_input(required=True))

    def features(self) -> None:
        """Rebuild the feature table."""
        warehouse.rebuild_features(self.tables)

    def build(self) -> DataFrame:
        """Run a full load from empty tables, or resume an interrupted one."""
        return warehouse.build_warehouse(self.tables, self._load_input())

    def refresh(self) -> None:
        """Incrementally load a delivery and late-arriving weather data without a rebuild."""
        batch_id = Batch(self.options.delivery)
        warehouse.refresh_incrementally(self.tables, self._load_input(), batch_id)

    def sql(self) -> DataFrame:
        """Run a custom SQL statement against the five tables."""
        statement = self.options.statement_file.read_text(encoding="utf-8")
        readers = {name: table.read for name, table in self.tables.tables.items()}
        return warehouse.run_sql(self.spark, readers, statement)

    def reports(self) -> DataFrame:
        """Publish the ten standard reports."""
        features = self.tables.features.read()
        database = self.options.database
        return publishing.publish_reports(features, self._path("reports"), database)

    def explore(self) -> DataFrame:
        """Publish the exploratory summaries, the drill-down cube and the delay patterns."""
        features = self.tables.features.read()
        database = self.options.database
        return publishing.publish_exploration(
            features, self._path("exploration"), database
        )

    def check(self) -> DataFrame:
        """Publish duplicate, consistency and completeness checks for flight and weather data."""
        return publishing.publish_checks(
            self.tables, self._path("checks"), self.options.database
        )

    def dashboard(self) -> None:
        """Refresh the dashboard's data."""
        path = self.options.shown_airports
        output_path = self._path("dashboard")
        airports_df = (
            self.spark.read.schema(DASHBOARD_AIRPORTS).parquet(path) if path else None
        )
        features = self.tables.features.read()
        predictions = self.tables.predictions.read()
        publishing.refresh_dashboard(
            features, predictions, airports_df, output_path, self.options.database
        )

    def train(self) -> DataFrame:
        """Train the candidate models and save the best one."""
        features = self.tables.features.read()
        max_tree_rows = self.options.max_tree_rows
        return modelling.train(features, self.models, self._candidates(), max_tree_rows)

    def evaluate(self) -> DataFrame:
        """Publish the saved model's confusion matrix and most important features."""
        features = self.tables.features.read()
        return modelling.evaluate(features, self.models, self._path("evaluation"))

    def review(self) -> DataFrame:
        """Publish the saved model's evaluation curves and its metrics at the tuned threshold."""
        features = self.tables.features.read()
        return modelling.review(features, self.models, self._path("review"))

    def score(self) -> None:
        """Score the most recent flights and overwrite the predictions table."""
        features = self.tables.features.read()
        predictions = self.tables.predictions
        modelling.refresh_predictions(
            features, self.models, predictions, self.options.limit
        )

    def risk_lookup(self) -> None:
        """Publish the saved model's delay risk by airline, origin and hour for a travel date."""
        features = self.tables.features.read()
        path = self._path("delay_risk")
        travel_date = self.options.travel_date
        database = self.options.database
        modelling.publish_risk_lookup(
            features, self.models, travel_date, path, database
        )

    def run_all(self) -> DataFrame:
        """Build, train and score, then show the riskiest routes."""
        load_input = self._load_input()
        candidates = self._candidates()
        return modelling.run_route_risk_pipeline(
            self.tables, self.models, load_input, candidates, self.options.max_tree_rows
        )

    def _path(self, name: str) -> str:
        return f"{self.tables.root}/{name}"

    def _candidates(self) -> Candidates:
        return {name: {} for name in self.options.models}

    def _load_input(self) -> warehouse.LoadInput:
        weather = self._weather_input(required=False)
        return warehouse.LoadInput(self.options.folder, weather, self._csv())

    def _csv(self) -> CsvFormat:
        aliases = dict(pair.split("=", 1) for pair in self.options.header_aliases)
        return CsvFormat(HEADER_ALIASES | aliases, tuple(self.options.date_formats))

    def _weather_input(self, required: bool) -> warehouse.WeatherInput | None:
        options = self.options
        weather_args = (options.pages, options.stations, options.start, options.end)
        if not required and not any(weather_args):
            return None
        if not all(weather_args):
            raise SystemExit(
                "Loading weather needs --pages, --stations, --start and --end"
            )
        window = WeatherWindow(options.start, options.end, tuple(options.airports))
        return warehouse.WeatherInput(options.pages, options.stations, window)


_COMMAND_ARGUMENTS = {
    Commands.create_tables: (),
    Commands.expose: ("database",),
    Commands.audit: _FILE_ARGUMENTS,
    Commands.ingest: (*_FILE_ARGUMENTS, "--delivery"),
    Commands.load: (*_FILE_ARGUMENTS, *_WEATHER_ARGUMENTS),
    Commands.watch: (*_FILE_ARGUMENTS, "--interval"),
    Commands.diagnose: (),
    Commands.repair: (),
    Commands.clean: (),
    Commands.weather: _WEATHER_ARGUMENTS,
    Commands.features: (),
    Commands.build: (*_FILE_ARGUMENTS, *_WEATHER_ARGUMENTS),
    Commands.refresh: (*_FILE_ARGUMENTS, "delivery", *_WEATHER_ARGUMENTS),
    Commands.sql: ("statement_file",),
    Commands.reports: ("--database",),
    Commands.explore: ("--database",),
    Commands.check: ("--database",),
    Commands.dashboard: ("--shown-airports", "--database"),
    Commands.train: ("--models", "--max-tree-rows"),
    Commands.evaluate: (),
    Commands.review: (),
    Commands.score: ("--limit",),
    Commands.risk_lookup: ("travel_date", "--database"),
    Commands.run_all: (
        *_FILE_ARGUMENTS,
        *_WEATHER_ARGUMENTS,
        "--models",
        "--max-tree-rows",
    ),
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tarmac", description="Airline punctuality on Spark"
    )
    parser.add_argument("warehouse", help="root folder of the tables")
    parser.add_argument(
        "--output", help="write the result to this new Parquet folder, not as CSV"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, arg_names in _COMMAND_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        subparser.set_defaults(method=method)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("tarmac").config(map=_SESSION_CONFIG).getOrCreate()
    )
    # CSV columns are read by position, so Spark would otherwise warn about every header.
    spark.sparkContext.setLogLevel("ERROR")
    try:
        result = options.method(Commands(spark, options))
    except (FileNotFoundError, MissingClassError) as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        _output_result(result, options.output)


def _output_result(df: DataFrame, output_path: str | None) -> None:
    """Write the result as Parquet, or stream it to stdout as CSV one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
        return
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
