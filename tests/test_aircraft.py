from datetime import date, datetime, timezone

import pytest

from tarmac.operators.aircraft import (
    HISTORY_DETAIL_COLUMNS,
    with_delay_history,
    get_flown_legs,
    trace_aircraft_cascades,
)
from tarmac.schemas import AIRPORTS, FLIGHT_LEGS
from tests.helpers import assert_same_rows, create_df

AIRPORT_TIME_ZONES = [
    ("EAST", "America/New_York"),
    ("WEST", "America/Los_Angeles"),
    ("ODD", "No/Where"),
]


def leg(leg_id, crs_dep_time, origin="EAST", day=date(2025, 1, 6), **overrides):
    times = {
        "fl_date": day,
        "crs_dep_time": crs_dep_time,
        "crs_elapsed_time": 60,
        "arr_delay": 0.0,
    }
    identifiers = {
        "leg_id": leg_id,
        "tail_number": "N1",
        "origin": origin,
        "dest": "EAST",
    }
    return identifiers | times | overrides


def run_flown_legs(spark, legs, **options):
    return get_flown_legs(
        create_df(spark, legs, FLIGHT_LEGS),
        create_df(spark, AIRPORT_TIME_ZONES, AIRPORTS),
        **options
    )


def test_flown_legs_keep_latest_version_and_drop_invalid_legs(spark):
    valid = [leg(1, 900), leg(2, 900, " east", tail_number="n1 "), leg(3, 2400)]
    valid.append(leg(4, 130, day=date(2024, 11, 3)))
    dropped = [
        leg(5, 700),
        leg(6, 700, cancelled=1.0),
        leg(7, 1275),
        leg(8, 800, "ODD"),
    ]
    dropped += [
        leg(9, 800, "NONE"),
        leg(10, 800, tail_number=" "),
        leg(11, 800, day=None),
    ]
    expected_utc = {
        2: (2025, 1, 6, 14, 0),
        3: (2025, 1, 7, 5, 0),
        4: (2024, 11, 3, 5, 30),
    }
    assert_same_rows(
        run_flown_legs(spark, valid + dropped).select("leg_id", "scheduled_departure"),
        [
            (leg_id, datetime(*parts, tzinfo=timezone.utc))
            for leg_id, parts in expected_utc.items()
        ],
    )


def test_delay_history_includes_only_arrivals_from_past_week(spark):
    legs = [
        leg(1, 900, arr_delay=30.5),
        leg(2, 715, "WEST", dep_delay=15.0, diverted=1.0),
    ]
    legs += [leg(3, 730, "WEST", arr_delay=-10.0), leg(4, 1030, day=date(2025, 1, 13))]
    assert_same_rows(
        with_delay_history(run_flown_legs(spark, legs)).drop(
            "tail_number", "scheduled_departure"
        ),
        [
            (1, 0, 0, None, None, None, False, False),
            (2, 0, 0, None, None, None, True, True),
            (3, 1, 1, 30.5, 30.5, 0, False, False),
            (4, 1, 0, -10.0, -10.0, 168 * 60 - 50, False, False),
        ],
    )


@pytest.mark.parametrize(
    "options", [{}, {"needed": HISTORY_DETAIL_COLUMNS}], ids=["all", "needed"]
)
def test_delay_history_handles_duplicate_ids_nulls_and_empty_input(spark, options):
    legs = [leg(1, 600, dest="WEST", arr_delay=5.0), leg(1, 600, arr_delay=40.0)]
    legs += [leg(2, 800, arr_delay=None, distance=miles) for miles in (1.0, 1.0, 2.0)]
    legs += [
        leg(None, 1000, arr_delay=15.0),
        leg(1, 1200),
        leg(3, 900, tail_number=None),
        {},
    ]
    assert_same_rows(
        with_delay_history(run_flown_legs(spark, legs, **options)).drop(
            "tail_number", "scheduled_departure"
        ),
        [
            (1, 0, 0, None, None, None, False, False),
            (2, 1, 0, 5.0, 5.0, 55, False, False),
            (None, 1, 0, 5.0, 5.0, 175, False, False),
            (1, 2, 1, 10.0, 15.0, 45, False, False),
        ],
    )
    assert with_delay_history(run_flown_legs(spark, [], **options)).isEmpty()


def test_cascade_requires_late_inbound_leg_at_same_airport(spark):
    delays = {"arr_delay": 20.0, "late_aircraft_delay": 25.0}
    legs = [
        leg(1, 600),
        leg(2, 800, **delays),
        leg(3, 1000, **delays),
        leg(4, 1200, **delays),
    ]
    cascades = trace_aircraft_cascades(
        run_flown_legs(spark, [*legs, leg(5, 1400, "WEST", **delays)])
    )
    assert_same_rows(
        cascades.select(
            "cascade_id", "leg", "leg_id", "inherited_minutes", "knock_on_minutes"
        ),
        [(2, 0, 2, None, 40.0), (2, 1, 3, 20.0, 40.0), (2, 2, 4, 20.0, 40.0)],
    )
