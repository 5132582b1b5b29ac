"""Small input tables that cover edge cases.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

import json
from datetime import date, datetime

from tests.helpers import prediction_log_row, weather_page, raw_flight, reading

MARCH_DATE_FIELDS = {"fl_date": date(2025, 3, 3), "month": 3, "day_of_month": 3}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

FLIGHTS = [
    *[raw_flight()] * 450,
    *[raw_flight(arr_delay=40.0, carrier_delay=10.5, late_aircraft_delay=29.5)] * 151,
    *[raw_flight(origin="BBB", dest="AAA", op_unique_carrier="YY", arr_delay=-7.25)]
    * 499,
    *[raw_flight(origin="A-B", dest="C", arr_delay=15.0, distance=80.0)] * 50,
    *[raw_flight(origin="A", dest="B-C", arr_delay=14.9, crs_dep_time=1030)] * 50,
    *[raw_flight(origin="CCC", cancelled=1.0, cancellation_code="B", arr_delay=None)]
    * 49,
    raw_flight(cancelled=1.0, arr_delay=None),
    raw_flight(cancelled=2.0, cancellation_code="A"),
    raw_flight(cancelled=None, diverted=None, arr_delay=None, dep_delay=None),
    *(
        raw_flight(crs_dep_time=time)
        for time in (None, -50, -150, 5, 959, 2359, 2400, 2575)
    ),
    *(
        raw_flight(op_unique_carrier=code)
        for code in ("", "zz", "ZZ ", "ZÖ", "it's", "infrequent")
    ),
    raw_flight(
        **MARCH_DATE_FIELDS, op_unique_carrier="NEW", dest="NEW", arr_delay=90.0
    ),
    raw_flight(**MARCH_DATE_FIELDS),
    raw_flight(fl_date=None),
    raw_flight(fl_date=None, year=2024, month=2, day_of_month=29),
    raw_flight(fl_date=None, year=1582, month=10, day_of_month=10),
    raw_flight(fl_date=None, year=1),
    raw_flight(fl_date=None, year=9999, month=12, day_of_month=31),
    *(
        raw_flight(fl_date=None, month=2, day_of_month=day)
        for day in (None, 0, 29, 30, 2**31 - 1)
    ),
    *(raw_flight(fl_date=None, year=year) for year in (None, 0, 10_000)),
    raw_flight(month=7, day_of_week=5),
    *(raw_flight(distance=distance) for distance in (None, 0.0, -1.0)),
    raw_flight(diverted=1.0),
    raw_flight(diverted=2.0, month=13, day_of_week=0, origin=None),
    {},
    {},
]

CSV_FILE_LINES = {
    "plain.csv": [
        "YEAR,MONTH,DAY_OF_MONTH,DAY_OF_WEEK,FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,DEST,DISTANCE,",
        "2025,2,3,1,2025-02-03,ZZ,AAA,BBB,500.00,",
        "2025,2,3,1,2025-02-03,ZZ,AAA,BBB,500.00,",
        "",
        "2025,01,6.0,1,1/6/2025 12:00:00 AM,ZZ ,BBB,AAA,1e3,surplus,fields",
        "2024,12,24,2,2025-02-30,YY,AAA,BBB, 80 ",
        '2025,2.5,NA,N/A,NULL,NaN,"NA","","1,204"',
        "2025,3",
        "YEAR,MONTH,DAY_OF_MONTH,DAY_OF_WEEK,FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,DEST,DISTANCE,",
    ],
    "_odd name, 100% [new]+ü.csv": [
        BYTE_ORDER_MARK
        + '"Dest","Remarks, all", Crs  Dep Time ,Reporting_Airline,ORIGIN,origin',
        '"B""B","late, ""very"" late",0452,ZZ,first,second',
        "BBB," + "x" * 10_000 + ",2147483648,,AAA",
    ],
    "header_only.csv": ["origin,dest"],
    "empty.csv": [""],
    "blank_header.csv": ["", "origin,dest", "AAA,BBB"],
    "unknown_columns.csv": ["FlightDate,Tail", "2025-01-01,N1"],
    "upper_case.CSV": ["origin", "AAA"],
    "unfinished.csv.tmp": ["origin", "AAA"],
}

_VALID_RESPONSE_BODY = weather_page(0, [reading("2025-01-20T01:00:00", 1)])[
    "response_body"
]
PAGES = [
    weather_page(
        1,
        [reading("2025-01-06T09:51:00", 9), reading("2025-01-06T09:10:00", 4)],
        count=1002,
    ),
    weather_page(
        2,
        [reading("2025-02-03 00:30:00", "T", "HourlyPrecipitation")],
        offset=1001,
        count=1002,
    ),
    weather_page(3, [reading("2025-02-03T00:54:00", 0.3, "HourlyPrecipitation")]),
    weather_page(
        4, [reading("2025-01-06T00:00:00Z", 7), reading("2025-03-11T00:00:00", 7)], "S2"
    ),
    weather_page(
        5, [reading("2025-01-07T23:59:59-06:00", "M"), 5, None, "text", {}], "S2"
    ),
    weather_page(
        6,
        [
            reading(f"2025-01-08T0{n}:00:00", v)
            for n, v in enumerate(["", None, "t", " 2 "])
        ],
    ),
    weather_page(
        7,
        [
            reading(f"2024-11-02T0{n}:00:00", v)
            for n, v in enumerate(["NaN", "1f", "1e999"])
        ],
    ),
    weather_page(
        8,
        [
            reading(timestamp, 1)
            for timestamp in ("2025-02-30T01:00:00", "2025-01-01T24:00:00", "")
        ],
    ),
    weather_page(
        9,
        [
            reading("2025-03-10T05:00:00", 1, datatype)
            for datatype in (None, "hourlywindspeed")
        ],
    ),
    weather_page(10, [reading("2025-01-06T09:00:00", 1)], "unmapped"),
    *(
        weather_page(11 + n, body, f"broken {n}")
        for n, body in enumerate([None, "", "{}", "[]", "<html>", '{"status": "429"}'])
    ),
    weather_page(20, _VALID_RESPONSE_BODY[:-1]),
    weather_page(21, _VALID_RESPONSE_BODY + " and more"),
    weather_page(22, _VALID_RESPONSE_BODY.replace('"', "'")),
]

_TEN_SCORES = [0.9, 0.9, 0.8, 0.6, 0.5, 0.5, 0.4, 0.3, 0.2, 0.1]
_TEN_LABELS = [True, False, True, False, True, False, False, True, False, False]
SCORES = [
    *(
        prediction_log_row(
            model, score, delayed, route=f"AAA-{'BBB' if score > 0.4 else 'ZZZ'}"
        )
        for model in ("boosted_trees", "random_forest", "another")
        for score, delayed in zip(_TEN_SCORES, _TEN_LABELS)
    ),
    *(
        prediction_log_row("constant", 0.5, delayed)
        for delayed in (True, False, False, None)
    ),
    *(
        prediction_log_row("backwards", score, score == 0.0)
        for score in (0.0, 1.0, 1.0)
    ),
    prediction_log_row("only delayed", 0.7, True),
    prediction_log_row("only on time", 0.2, False),
    prediction_log_row("no outcomes", 0.2, None),
]

_METRICS = {
    "a": {"accuracy": 0.61235, "f1": 1, "threshold": 0.5},
    "b": {"recall": None},
    "c": None,
}
REPORTS = [
    json.dumps({"best_model": "a", "metrics": _METRICS}, indent=2),
    json.dumps({"best_model": "b", "metrics": _METRICS}),
    json.dumps({"best_model": "A", "metrics": _METRICS}),
    json.dumps({"metrics": _METRICS}),
    json.dumps({"best_model": "a"}),
    json.dumps({"best_model": "a", "metrics": _METRICS})[:-2],
    "{}",
    "",
    None,
]

EDGE_CASE_TABLES = {
    "flights_raw": FLIGHTS,
    "flight_csv_lines": [
        (name, line_no, line)
        for name, lines in CSV_FILE_LINES.items()
        for line_no, line in enumerate(lines)
    ][::-1],
    "airport_weather": [
        ("AAA", date(2025, 1, 6), 9, 0.1, None, 12.0),
        ("AAA", date(2025, 1, 6), 0, None, None, None),
        ("A", date(2025, 1, 6), 10, 0.0, None, 8.0),
        ("BBB", date(2025, 3, 31), 23, 0.0, 0.0, 0.0),
        ("AAA", date(2025, 3, 3), 9, 0.0, 0.25, 99.0),
    ],
    "weather_stations": [("AAA", "S1"), ("CCC", "S1"), ("BBB", "S2"), ("DDD", "S3")],
    "weather_pages": PAGES,
    "weather_requests": [
        (1, date(2024, 12, 15), date(2025, 3, 10), None),
        (2, date(2024, 2, 20), date(2024, 2, 10), []),
        (3, date(2025, 3, 1), date(2025, 1, 31), ["AAA"]),
        (4, date(2025, 1, 31), date(2025, 2, 1), ["AAA", "AAA", "bbb", None, "???"]),
        (5, date(2025, 1, 1), date(2025, 2, 1), [None]),
    ],
    "flight_scores": SCORES,
    "metric_reports": [
        (n, datetime(2025, 4, 1), text) for n, text in enumerate(REPORTS)
    ],
    "dashboard_airports": [
        ("AAA", "origin"),
        ("AAA", "dest"),
        ("BBB", "dest"),
        ("CCC", "other"),
    ],
}
