"""Read and parse saved weather API responses: JSON pages of up to 1,000 long-format records."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode_outer, when
from pyspark.sql.types import ArrayType

from tarmac.functions.documents import parse_json_document
from tarmac.functions.parsing import (
    finite,
    is_timestamp,
    parse_decimal,
    extract_local_date,
    extract_local_hour,
)
from tarmac.runtime import repartition_small_scan
from tarmac.schemas import LONG, STRING, WEATHER_PAGES, make_struct

# Values parsed as zero: empty (nothing measured), or "T" for a trace of precipitation.
ZERO_VALUES = ("", "T")

# Beyond this many months, the substring prefilter costs about as much as parsing the page.
_MAX_MONTHS_SEARCHED = 24

_READINGS_SCHEMA = make_struct(
    results=ArrayType(make_struct(date=STRING, datatype=STRING, value=STRING))
)
_PAGE_PROGRESS_SCHEMA = make_struct(
    status=STRING,
    metadata=make_struct(resultset=make_struct(count=LONG)),
    results=ArrayType(make_struct(date=STRING)),
)


def read_pages(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the downloader's log of fetched pages from Parquet, ORC or JSON Lines."""
    # Pages compress about 30x, so even a single input split can be expensive to parse.
    return repartition_small_scan(
        spark.read.schema(WEATHER_PAGES).load(str(path), file_format)
    )


def filter_pages_by_months(pages_df: DataFrame, months: Collection[date]) -> DataFrame:
    """Keep pages that may contain records for ``months``, whichever month they were fetched for.

    A matching page contains the month's ``YYYY-MM-`` prefix unless it uses Unicode escapes.
    A substring search for both is much cheaper than parsing the JSON.
    """
    if len(months) > _MAX_MONTHS_SEARCHED:
        return pages_df
    body = col("response_body")
    is_candidate = body.contains("\\u")
    for month in months:
        is_candidate |= body.contains(month.isoformat()[:8])
    return pages_df.filter(is_candidate)


def page_records(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one typed reading per record with a valid timestamp.

    Unparseable pages produce no rows. ``record_no`` is the record's position in its page, assigned
    before invalid records are dropped.
    """
    # An inner explode would make Spark add a filter that parses every page a second time.
    records_df = parse_json_document(
        pages_df, "response_body", _READINGS_SCHEMA
    ).select(
        "page_id",
        "page_offset",
        "station_id",
        posexplode_outer("document.results").alias("record_no", "record"),
    )
    timestamp = col("record.date")
    value = col("record.value")
    parsed_value = when(value.isNull() | value.isin(*ZERO_VALUES), 0.0).otherwise(
        parse_decimal(value)
    )
    valid_df = records_df.filter(is_timestamp(timestamp)).withColumn(
        "number", parsed_value
    )
    return valid_df.select(
        "page_id",
        "page_offset",
        "record_no",
        "station_id",
        extract_local_date(timestamp).alias("obs_date"),
        extract_local_hour(timestamp).alias("obs_hour"),
        "record.datatype",
        finite(col("number")).alias("reading"),
    )


def parse_page_progress(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``is_readable`` flag, record count and reported station-month total.

    API error responses are valid JSON, so they are detected by their ``status`` field.
    """
    document = col("document")
    is_readable = document.isNotNull() & document.status.isNull()
    return parse_json_document(pages_df, "response_body", _PAGE_PROGRESS_SCHEMA).select(
        "station_id",
        "month_start",
        "page_offset",
        is_readable.alias("is_readable"),
        when(is_readable, col("document.metadata.resultset.count")).alias(
            "announced_records"
        ),
        coalesce(when(is_readable, array_size(document.results)), lit(0)).alias(
            "records"
        ),
    )
