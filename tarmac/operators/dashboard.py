"""Aggregations for the dashboard sheets. Rates are unrounded fractions from 0 to 1."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    concat,
    desc,
    lit,
    row_number,
)

from tarmac.operators.summaries import (
    avg_arr_delay,
    cancellation_rate,
    delay_rate,
    sum_minutes_by_cause,
    summarize,
    summarize_grouping_sets,
)
from tarmac.runtime import union_by_name

# The order in which the dashboard stacks the delay causes.
CAUSE_DISPLAY_ORDER = ("late_aircraft", "carrier", "nas", "weather", "security")


def compute_network_kpis(flights: DataFrame) -> DataFrame:
    """Return the four network-wide KPIs as a single row."""
    total_flights = coalesce("total_flights", lit(0)).alias("total_flights")
    return summarize(flights).select(
        total_flights, delay_rate(), cancellation_rate(), avg_arr_delay()
    )


def build_airline_scorecard(flights: DataFrame) -> DataFrame:
    """Compute each airline's delay rate, cancellation rate, and total and mean arrival delay."""
    return summarize(flights, "airline").select(
        "airline",
        "total_flights",
        delay_rate(),
        cancellation_rate(),
        "sum_arr_delay",
        avg_arr_delay(),
    )


def rank_airlines_by_arrival_delay(flights: DataFrame) -> DataFrame:
    """Rank airlines by total arrival delay, which scales with flight volume, unlike the mean."""
    delays = build_airline_scorecard(flights).select(
        "airline", "sum_arr_delay", "avg_arr_delay"
    )
    return delays.orderBy(desc("sum_arr_delay"), "airline")


def delay_causes(flights: DataFrame) -> DataFrame:
    """Return the unrounded delay minutes and ``display_order`` of each cause."""
    position = array_position(lit(list(CAUSE_DISPLAY_ORDER)), col("delay_cause"))
    return sum_minutes_by_cause(flights).withColumn(
        "display_order", position.cast("int")
    )


def find_worst_airline_and_airport(
    flights: DataFrame, min_airport_flights: int = 10, floor_first: bool = True
) -> DataFrame:
    """Return the airline and the origin with the highest delay rate, one row per ``kind``.

    If ``floor_first`` is false, the minimum flight count is applied after ranking, so a top airport
    with too few flights is omitted instead of being replaced by the next one.
    """
    # Both rankings start from this aggregate, so Spark reuses its shuffle and scans once.
    airline_origin_summary = summarize(flights, "airline", "origin")

    def find_worst(kind: str, dimension: str, min_flights: int) -> DataFrame:
        rates = _compute_delay_rates(airline_origin_summary, dimension, "code")
        worst_df = _get_top_n(
            rates, [desc("delay_rate"), "code"], 1, min_flights, floor_first
        )
        return worst_df.select(lit(kind).alias("kind"), *rates.columns)

    return find_worst("airline", "airline", 1).union(
        find_worst("airport", "origin", min_airport_flights)
    )


def get_most_delayed_airports(
    flights: DataFrame,
    side: str,
    shown_airports: DataFrame | None = None,
    min_flights: int = 100,
    count: int = 20,
    alphabetical: bool = False,
    floor_first: bool = True,
) -> DataFrame:
    """Return the busy airports with the highest delay rate by ``side`` (``origin`` or ``dest``).

    ``shown_airports`` is an allowlist of airport codes, filtered to the sheet named by ``side``.
    ``alphabetical`` selects by airport code instead of delay rate. If ``floor_first`` is false,
    ``min_flights`` is applied after the limit, so filtered airports still count towards ``count``.
    """
    rates = _compute_delay_rates(flights, side, "airport")
    if shown_airports is not None:
        sheet_airports = shown_airports.filter(col("sheet") == side)
        allowed_codes = sheet_airports.select(
            col("airport_code").alias("airport")
        ).distinct()
        rates = rates.join(allowed_codes, "airport")
    delay_rate_order = [desc("delay_rate"), "airport"]
    sort_cols = ["airport"] if alphabetical else delay_rate_order
    top_airports = _get_top_n(rates, sort_cols, count, min_flights, floor_first)
    return top_airports.withColumn(
        "delay_rank", row_number().over(Window.orderBy(*delay_rate_order))
    )


def compute_route_risk(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the number of scored flights and the mean delay probability per route."""
    return predictions.groupBy(*group_cols, "route").agg(
        F.count("*").alias("scored_flights"),
        avg("predicted_delay_probability").alias("avg_predicted_risk"),
    )


def get_top_risky_routes(
    predictions: DataFrame, *group_cols: str, count: int = 20
) -> DataFrame:
    """Return the routes with the highest mean predicted probability per ``group_cols`` group."""
    # Round the means to ten decimal places so that floating-point summation order cannot break ties.
    risk_order = [F.round("avg_predicted_risk", 10).desc(), "route"]
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*risk_order))
    # Spark also applies the rank filter within each task before the shuffle.
    ranked_df = compute_route_risk(predictions, *group_cols).withColumn(
        "risk_rank", rank
    )
    return ranked_df.filter(col("risk_rank") <= count)


def build_dashboard_sheets(
    flights: DataFrame, predictions: DataFrame, shown_airports: DataFrame | None = None
) -> DataFrame:
    """Build all 13 sheets as ``(sheet, item, amount, display_order)``, scanning flights once."""
    departures, arrivals = summarize_grouping_sets(
        flights, ["airline", "origin"], ["dest"]
    )
    first_position, amount = lit(1), col("amount")

    kpis = compute_network_kpis(departures)
    kpi_rows = kpis.unpivot([], kpis.columns, "sheet", "amount")

    airline_sheets = {
        "delay_rate": "airline_delay_rate",
        "cancellation_rate": "airline_cancellation_rate",
        "sum_arr_delay": "airline_arr_delay",
    }
    scorecard = build_airline_scorecard(departures).withColumnsRenamed(airline_sheets)
    airline_rows = scorecard.unpivot(
        "airline", list(airline_sheets.values()), "sheet", "amount"
    )
    sheet_window = Window.partitionBy("sheet").orderBy(amount.desc(), "airline")

    worst_df = find_worst_airline_and_airport(departures)
    origins = get_most_delayed_airports(departures, "origin", shown_airports)
    ascending_rank = row_number().over(Window.orderBy("delay_rate", "airport"))
    destinations = get_most_delayed_airports(arrivals, "dest", shown_airports)
    risky_routes = get_top_risky_routes(predictions)
    causes = delay_causes(departures)

    sheets = [
        _to_sheet_schema(kpi_rows, col("sheet"), lit("all"), amount, first_position),
        _to_sheet_schema(
            airline_rows,
            col("sheet"),
            "airline",
            amount,
            row_number().over(sheet_window),
        ),
        _to_sheet_schema(
            worst_df,
            concat(lit("worst_"), "kind"),
            "code",
            "delay_rate",
            first_position,
        ),
        _to_sheet_schema(
            origins, lit("top_origins"), "airport", "delay_rate", ascending_rank
        ),
        _to_sheet_schema(
            destinations, lit("top_destinations"), "airport", "delay_rate", "delay_rank"
        ),
        _to_sheet_schema(
            risky_routes,
            lit("top_risky_routes"),
            "route",
            "avg_predicted_risk",
            "risk_rank",
        ),
        _to_sheet_schema(
            causes, lit("delay_causes"), "delay_cause", "total_minutes", "display_order"
        ),
    ]
    return union_by_name(sheets)


def _compute_delay_rates(flights: DataFrame, dimension: str, alias: str) -> DataFrame:
    summary = summarize(flights, dimension)
    return summary.select(col(dimension).alias(alias), "total_flights", delay_rate())


def _get_top_n(
    rates: DataFrame,
    sort_cols: list[Column | str],
    count: int,
    min_flights: int,
    floor_first: bool,
) -> DataFrame:
    has_min_flights = col("total_flights") >= min_flights
    if floor_first:
        return rates.filter(has_min_flights).orderBy(*sort_cols).limit(count)
    return rates.orderBy(*sort_cols).limit(count).filter(has_min_flights)


def _to_sheet_schema(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(*columns).toDF("sheet", "item", "amount", "display_order")
