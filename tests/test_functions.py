from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tarmac.functions import dates, parsing, ratios
from tarmac.functions.documents import parse_json_document
from tarmac.schemas import LONG, STRING, make_struct
from tests.helpers import create_df, rows_of


def check(spark, column_fn, schema: str, cases: dict):
    """Assert that ``column_fn`` maps each input key in ``cases`` to its expected value."""
    input_df = create_df(
        spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
    )
    results = rows_of(input_df.select(column_fn(*map(col, input_df.columns))))
    assert dict(zip(cases, (value for (value,) in results))) == cases


def test_parses_integers(spark):
    valid = {
        "452": 452,
        "0452": 452,
        "452.0": 452,
        " -50 ": -50,
        "2147483647": 2**31 - 1,
    }
    invalid = dict.fromkeys(
        ["452.5", "2147483648", "1,204", "4:52", "", "NaN", "1e999", None]
    )
    check(
        spark,
        lambda t: parsing.whole(parsing.parse_decimal(t)),
        "t string",
        valid | invalid,
    )


def test_parses_decimals(spark):
    valid = {"-5.00": -5.0, "1e3": 1000.0, "+.5": 0.5, "7.": 7.0, " 2 ": 2.0}
    invalid = dict.fromkeys(
        ["1f", "2d", "0x1p3", "Infinity", "inf", "1e999", "--", ".", "1 2"]
    )
    check(
        spark,
        lambda t: parsing.finite(parsing.parse_decimal(t)),
        "t string",
        valid | invalid,
    )


def test_parses_flight_dates(spark):
    valid = ["2025-02-01", "2025-02-01 00:00:00", "2/1/2025 12:00:00 AM", "02/01/2025"]
    invalid = [
        "2025-02-30",
        "13/1/2025",
        "2025-2-1",
        "2025-02",
        "2/1/25",
        "2025-02-01T00:00:00",
    ]
    cases = dict.fromkeys(valid, date(2025, 2, 1)) | dict.fromkeys(
        [*invalid, "0000-01-01", ""]
    )
    check(spark, parsing.parse_flight_date, "t string", cases)


def test_extracts_local_hour_without_time_zone_conversion(spark):
    def parse_hour(text):
        return when(parsing.is_timestamp(text), parsing.extract_local_hour(text))

    suffixes = (
        "",
        "Z",
        "z",
        "-06:00",
        "+0530",
        " UTC",
        " EST",
        "-05:00[America/New_York]",
    )
    zone_cases = {f"2025-01-03T23:54:00{zone}": 23 for zone in suffixes}
    zone_cases["2025-01-03 01:00:00 PM"] = None
    invalid = [
        "2025-01-03",
        "2025-01-03T24:00:00",
        "2025-01-03T01:60:00",
        "2025-02-29T01:00:00",
    ]
    check(
        spark,
        parse_hour,
        "t string",
        zone_cases | {"2025-01-03 00:00:00": 0} | dict.fromkeys(invalid),
    )


def test_converts_hhmm_to_hour_and_minute_of_day(spark):
    hours = {5: 0, 959: 9, 2359: 23, 2400: 24, 2575: 25, -50: 0, -150: -1, None: 0}
    check(spark, dates.clock_hour, "t int", hours)
    minutes = {5: 5, 959: 599, 2400: 1440, 975: None, 2401: None, -50: None, None: None}
    check(spark, dates.minute_of_day, "t int", minutes)


def test_date_from_parts_matches_python_date(spark):
    def date_or_none(*parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    cases = {
        (year, month, day): date_or_none(year, month, day)
        for year in (None, 0, 1, 1900, 2000, 2024, 2025, 9999, 10_000)
        for month in (None, -1, 0, 2, 4, 12, 13, 101)
        for day in (None, -(2**31), -1, 0, 1, 28, 29, 30, 31, 32)
    }
    check(spark, dates.date_from_parts, "y int, m int, d int", cases)


@pytest.mark.parametrize("day", [date(1, 1, 1), date(1582, 10, 10), date(2025, 1, 6)])
def test_safe_lit_round_trips_dates(spark, day):
    assert rows_of(spark.range(1).select(dates.safe_lit(day))) == [(day,)]


def test_ties_are_rounded_away_from_zero(spark):
    check(
        spark,
        ratios.rounded_percent,
        "p long, w long",
        {(201, 20_000): 1.01, (1, 3): 33.33},
    )
    means = {
        (-1.0, 8): -0.13,
        (0.1 + 0.2 + 2.715, 3): 1.01,
        (None, 0): None,
        (1e300, 2): 5e299,
    }
    check(spark, ratios.rounded_ratio, "p double, w long", means)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 10**11), st.integers(1, 10**15)), min_size=20))
def test_rounding_is_exact_for_any_counts(spark, pairs):
    cases = {(p, w): int(Fraction(100 * p, w) + Fraction(1, 2)) / 100 for p, w in pairs}
    check(spark, ratios.rounded_ratio, "p long, w long", cases)


def test_parses_only_well_formed_json_objects(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": "x"',
        '{"a": "x"} x',
        '{"a": "x"}}',
        '{"a": "x"}{}',
        "{'a': 'x'}",
    ]
    malformed += ['{"a": "x"},"n":1', '{"a": "x"},{}', '{"a": "x"}],"n":[1']
    cases = dict.fromkeys([*malformed, '{"n": NaN}', "[]", "7", "null", "", None])
    cases['{"a": 1.5, "n": 2}'] = {"a": "1.5", "n": 2}
    cases[' {\n"a": "x",\n"n": [1]}\n'] = {"a": "x", "n": None}
    input_df = create_df(spark, zip(cases), "text string")
    parsed = rows_of(
        parse_json_document(input_df, "text", make_struct(a=STRING, n=LONG))
    )
    assert [document for (document,) in parsed] == list(cases.values())
