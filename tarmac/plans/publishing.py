"""Publish reports and dashboard data as tables for downstream consumers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tarmac.operators import exploration, patterns, quality
from tarmac.operators.dashboard import build_dashboard_sheets
from tarmac.operators.reports import build_standard_reports
from tarmac.operators.weather import find_weather_gaps
from tarmac.runtime import run_concurrently, union_by_name
from tarmac.sources.tables import publish
from tarmac.sources.warehouse import Warehouse


def publish_all(
    results: Mapping[str, DataFrame], output_dir: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite one table per result under ``output_dir`` and return the written tables by name."""
    spark = next(iter(results.values())).sparkSession
    published_dfs = run_concurrently(
        spark,
        lambda name: publish(results[name], f"{output_dir}/{name}", database).read(),
        results,
    )
    return dict(zip(results, published_dfs, strict=True))


def publish_reports(
    flights: DataFrame, output_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the ten standard reports and return the row count and flights covered for each."""

    def summarize_report(name: str, report: DataFrame) -> DataFrame:
        has_flight_count = "total_flights" in report.columns
        flights_covered = (
            coalesce(F.sum("total_flights"), lit(0)) if has_flight_count else lit(None)
        )
        return report.agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            flights_covered.cast("long").alias("flights_covered"),
        )

    published = publish_all(build_standard_reports(flights), output_dir, database)
    return union_by_name(
        summarize_report(name, report) for name, report in published.items()
    )


def publish_exploration(
    features: DataFrame, output_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the exploratory analyses of the feature table and return their row counts."""
    analyses = {
        "delay_summaries": exploration.explore_delays(features),
        "delay_drilldown": exploration.build_delay_cube(features),
        "delay_by_weather": exploration.summarize_delay_by_weather(features),
        "delay_distribution": patterns.compute_delay_distribution(features),
        "delay_correlations": patterns.compute_delay_correlations(features),
        "delay_by_hub_size": patterns.summarize_delay_by_hub_size(features),
        "disrupted_days": patterns.detect_disrupted_days(features),
    }
    return _count_table_rows(publish_all(analyses, output_dir, database))


def publish_checks(
    warehouse: Warehouse, output_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the duplicate, consistency and completeness checks and return their row counts."""
    clean_df = warehouse.clean.read()
    check_results = {
        "repeated_flights": quality.find_duplicate_rows(warehouse.raw.read()),
        "contradictory_flights": quality.count_inconsistencies_by_airline(clean_df),
        "reporting_gaps": quality.find_reporting_gaps(clean_df),
        "weather_gaps": find_weather_gaps(warehouse.weather.read()),
    }
    return _count_table_rows(publish_all(check_results, output_dir, database))


def refresh_dashboard(
    flights: DataFrame,
    predictions: DataFrame,
    dashboard_airports: DataFrame | None,
    path: str,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard data. All sheets share one table, so they update atomically."""
    return publish(
        build_dashboard_sheets(flights, predictions, dashboard_airports), path, database
    ).read()


def _count_table_rows(published: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in published.items()
    )
