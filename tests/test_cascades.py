import random
from collections import Counter, defaultdict
from datetime import date

from tarmac.operators.cascades import summarize_cascades_by_airline, trace_cascades
from tarmac.operators.cleaning import clean_flights
from tarmac.queries import reports
from tarmac.schemas import FLIGHTS_RAW
from tests.helpers import assert_same_rows, create_df, raw_flight


def leg(
    origin, dest, crs_dep_time, crs_arr_time, delay, inherited_delay=0.0, **overrides
):
    times = {
        "crs_dep_time": crs_dep_time,
        "crs_arr_time": crs_arr_time,
        "dep_delay": delay,
        "arr_delay": delay,
    }
    return raw_flight(
        origin=origin,
        dest=dest,
        late_aircraft_delay=inherited_delay,
        **times | overrides,
    )


def run_trace_cascades(spark, legs):
    return trace_cascades(clean_flights(create_df(spark, legs, FLIGHTS_RAW)))


def test_traces_delay_across_same_day_legs(spark):
    cascade_legs = [
        *[leg("A", "B", 600, 800, 60.0)] * 2,
        leg("B", "C", 845, 1000, 50.0, 45.0),
        leg("C", "A", 1045, 1200, 30.0, 15.0),
    ]
    unrelated_legs = [
        leg("B", "D", 850, 1000, 60.0, 45.0),
        leg("B", "E", 840, 1000, 50.0, 45.0, op_unique_carrier="YY"),
        leg("B", "F", 840, 1000, 50.0, 45.0, fl_date=date(2025, 1, 7)),
        leg("B", "G", 840, 1000, 50.0, 45.0, cancelled=1.0),
        leg("B", "H", 840, 1000, 50.0, 45.0, dep_delay=None),
        leg("B", "I", None, 2575, 50.0, 45.0),
        leg("A", "J", 1900, 2000, 20.0, 20.0),
        leg("X", "Y", 2300, 500, 60.0),
        leg("Y", "Z", 600, 700, 30.0, 30.0),
        leg("Z", "X", 745, 900, 90.0, 90.0),
    ]
    cascades = run_trace_cascades(spark, cascade_legs + unrelated_legs)
    assert_same_rows(
        cascades.select(
            "cascade", "leg", "dest", "turnaround_minutes", "knock_on_minutes"
        ),
        [
            ("A-B 0600", 0, "B", None, 60.0),
            ("A-B 0600", 1, "C", 35, 60.0),
            ("A-B 0600", 2, "A", 25, 60.0),
        ],
    )
    assert_same_rows(
        summarize_cascades_by_airline(
            cascades,
            clean_flights(create_df(spark, cascade_legs + unrelated_legs, FLIGHTS_RAW)),
        ),
        [("ZZ", 1, 2.0, 2, 60.0, 1.0, 2, 7), ("YY", 0, None, None, None, None, 0, 1)],
    )


def test_traces_long_cascades_to_root_flight(spark):
    legs = [
        leg(f"A{n}", f"A{n + 1}", 100 * n, 100 * n + 30, 20.0, 20.0)
        for n in range(1, 22)
    ]
    actual = run_trace_cascades(spark, legs).select(
        "cascade", "leg", "origin", "downstream_flights"
    )
    assert_same_rows(actual, [("A1-A2 0100", n - 1, f"A{n}", 20) for n in range(1, 22)])


def test_pairing_matches_stack_based_reference(spark):
    def to_hhmm(minute):
        return minute // 60 * 100 + minute % 60

    rng = random.Random(7)
    flights = {
        (rng.randrange(300, 1200, 10), *rng.sample("ABC", 2)): (
            float(rng.randrange(0, 100, 5)),
            rng.choice([0.0, 20.0, 40.0]),
        )
        for _ in range(200)
    }
    events = []
    for flight, (delay, inherited_delay) in flights.items():
        dep_minute, origin, dest = flight
        if delay >= 15:
            events.append((dep_minute + 60 + delay + 15, "arrives", flight, dest))
        if inherited_delay:
            events.append((dep_minute + delay, "departs", flight, origin))
    arrival_stacks = defaultdict(list)
    inbound_by_flight = {}
    for minute, event_type, flight, airport in sorted(events):
        if event_type == "arrives":
            arrival_stacks[airport].append((minute - 15, flight))
        elif arrival_stacks[airport]:
            arr_minute, inbound = arrival_stacks[airport].pop()
            was_late_enough = flights[inbound][0] >= flights[flight][1]
            if (
                was_late_enough
                and minute - arr_minute <= 180
                and inbound[0] + 60 <= flight[0]
            ):
                inbound_by_flight[flight] = inbound

    expected = []
    for flight in {*inbound_by_flight, *inbound_by_flight.values()}:
        root, hops = flight, 0
        while root in inbound_by_flight:
            root, hops = inbound_by_flight[root], hops + 1
        cascade_name = f"{root[1]}-{root[2]} {to_hhmm(root[0]):04}"
        expected.append((cascade_name, hops, to_hhmm(flight[0]), *flight[1:]))

    legs = [
        leg(o, d, to_hhmm(t), to_hhmm(t + 60), *delays)
        for (t, o, d), delays in flights.items()
    ]
    actual = run_trace_cascades(spark, legs).select(
        "cascade", "leg", "crs_dep_time", "origin", "dest"
    )
    assert len(expected) > 50
    assert_same_rows(actual, expected)


def test_reported_cascades_are_connected_and_disjoint(spark, data_dir):
    pdf = reports.late_aircraft_cascades(spark, data_dir).toPandas().sort_values("leg")
    assert len(pdf) > 0
    assert not pdf.duplicated(
        ["flight_date", "airline", "origin", "dest", "crs_dep_time"]
    ).any()
    for _, legs in pdf.groupby(["flight_date", "airline", "cascade"]):
        assert list(legs.leg) == list(range(legs.downstream_flights.iloc[0] + 1))
        assert list(legs.dest)[:-1] == list(legs.origin)[1:]

    per_airline = reports.cascades_by_airline(spark, data_dir).select(
        "airline", "cascades"
    )
    per_airline = per_airline.where("cascades > 0")
    assert_same_rows(per_airline, Counter(pdf[pdf.leg == 0].airline).items())


def test_empty_input_returns_no_cascades(spark):
    assert run_trace_cascades(spark, []).isEmpty()
