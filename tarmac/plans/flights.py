"""Flight stages of the load pipeline. Each can run independently, and each write is atomic."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from tarmac.functions.dates import month_start
from tarmac.operators import cleaning, quality
from tarmac.operators.features import build_features
from tarmac.runtime import create_empty_df, union_by_name
from tarmac.sources.flight_files import CsvFormat, FlightDelivery
from tarmac.sources.tables import Batch, Table

log = logging.getLogger(__name__)


def ingest(
    folder: str,
    landing_table: Table,
    batch_id: Batch | None = None,
    csv_format: CsvFormat = CsvFormat(),
    *,
    repair: bool = False,
) -> DataFrame:
    """Append a folder of CSV files to the landing table and return the appended rows.

    Rows are not validated or deduplicated. With ``repair``, missing dates are recovered during
    ingestion, which avoids rewriting the table afterwards.
    """
    if landing_table.has(batch_id):
        log.info("%s is already loaded", batch_id)
        return create_empty_df(landing_table.spark, landing_table.schema)
    flights = FlightDelivery.in_folder(
        landing_table.spark, folder, csv_format
    ).flights()
    return landing_table.append(
        cleaning.repair_dates(flights) if repair else flights, batch_id
    )


def append_delivery(
    folder: str,
    landing_table: Table,
    batch_id: Batch | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Run :func:`ingest` and return monthly counts of landing rows before, added and after."""
    dfs_by_metric = {
        "rows_before": landing_table.read(),
        "rows_added": ingest(folder, landing_table, batch_id, csv_format),
        "rows_after": landing_table.read(),
    }
    tagged_df = union_by_name(
        df.select(month_start("fl_date"), lit(True).alias(name))
        for name, df in dfs_by_metric.items()
    )
    return tagged_df.groupBy("month_start").agg(
        *(count(name).alias(name) for name in dfs_by_metric)
    )


def repair_dates(raw_df: DataFrame, landing_table: Table) -> DataFrame:
    """Recover missing dates in ``raw_df`` and overwrite the landing table with the result.

    ``raw_df`` may be read from the landing table itself.
    """
    landing_table.replace(cleaning.repair_dates(raw_df))
    stored_df = landing_table.read()
    log.info(
        "%d landing rows have a date",
        stored_df.filter(col("fl_date").isNotNull()).count(),
    )
    return stored_df


def rebuild_clean(
    raw_df: DataFrame, clean_table: Table, batch_ids: Collection[Batch] = ()
) -> DataFrame:
    """Clean ``raw_df``, which holds the batches in ``batch_ids``, and overwrite the clean table."""
    return _rebuild(clean_table, cleaning.clean_flights(raw_df), batch_ids)


def rebuild_quarantine(raw_df: DataFrame, quarantine_table: Table) -> DataFrame:
    """Overwrite the quarantine table with the rows of ``raw_df`` rejected by cleaning."""
    return _rebuild(quarantine_table, cleaning.get_rejected_flights(raw_df))


def rebuild_features(
    clean_df: DataFrame,
    weather: DataFrame,
    feature_table: Table,
    batch_ids: Collection[Batch] = (),
) -> DataFrame:
    """Overwrite the feature table with the given batches' clean flights, joined to weather."""
    return _rebuild(feature_table, build_features(clean_df, weather), batch_ids)


def diagnose(raw_df: DataFrame) -> DataFrame:
    """Log the landing table's columns and a few rows, and count the rows passing each rule."""
    log.info("Landing columns: %s", ", ".join(raw_df.columns))
    for row in quality.get_example_rows(raw_df).collect():
        log.info("Example row: %s", row.asDict())
    return quality.count_rule_passes(raw_df)


def _rebuild(
    table: Table, df: DataFrame, batch_ids: Collection[Batch] = ()
) -> DataFrame:
    observation = Observation()
    table.replace(df, covers=batch_ids, tally=observation)
    log.info("%s now holds %d rows", table.path, observation.get["row_count"])
    return table.read()
