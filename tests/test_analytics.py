"""Edge case tests for the analytics, using inputs small enough to verify by hand."""

from datetime import date, timedelta

from skytally.analytics import chains, delays, routes, scorecards, timetable, trends
from tests.support.compare import assert_rows_equal
from tests.support.tables import at, make_flight, make_df

START = at("2015-01-10 20:00")


def make_leg(
    offset_hours, origin, destination, arrival_delay, late_aircraft_delay, **columns
):
    return make_flight(
        scheduled_departure=START + timedelta(hours=offset_hours),
        origin_airport=origin,
        destination_airport=destination,
        arrival_delay=arrival_delay,
        late_aircraft_delay=late_aircraft_delay,
        **columns,
    )


def make_flight_on_day(day, **columns):
    return make_flight(scheduled_departure=at(f"2015-01-{day:02d} 08:00"), **columns)


def test_delay_chain_spans_multiple_days(spark):
    legs = [make_leg(9 * n, "AB"[n % 2], "BA"[n % 2], 30, 2.5) for n in range(40)]
    result = chains.delay_chains(make_df(spark, "flights", legs * 2))
    assert_rows_equal(result, [("T1", START, "A", "B", 30, 39, 97.5)])


def test_delay_chain_break_conditions(spark):
    def make_rotation(tail_number, *later_legs):
        return [
            row | {"tail_number": tail_number}
            for row in (make_leg(0, "A", "B", 30, None), *later_legs)
        ]

    flights = [
        *make_rotation("a day later", make_leg(24, "B", "C", 0, 20.0)),
        *make_rotation(
            "past a cancellation",
            make_leg(1, "B", "X", 0, None, cancellation_reason="A"),
            make_leg(6, "B", "C", 0, 20.0),
        ),
        *make_rotation("too much later", make_leg(24.1, "B", "C", 0, 20.0)),
        *make_rotation("elsewhere", make_leg(2, "X", "C", 0, 20.0)),
        *make_rotation(
            "punctual leg before midnight",
            make_leg(2, "B", "B", 0, None),
            make_leg(6, "B", "C", 0, 20.0),
        ),
        *make_rotation(
            "punctual leg after midnight",
            make_leg(5, "B", "B", 0, None),
            make_leg(6, "B", "C", 0, 20.0),
        ),
    ]
    result = chains.delay_chains(make_df(spark, "flights", flights))
    assert_rows_equal(
        result.select("tail_number"), [("a day later",), ("past a cancellation",)]
    )


def test_cancellation_spell_requires_20_percent_rate_and_ends_on_day_without_flights(
    spark,
):
    cancelled = [
        make_flight_on_day(day, cancellation_reason=reason)
        for day, reason in ((1, "B"), (2, "Bx"), (4, "A"), (5, "B"))
    ]
    result = trends.cancellation_spells(
        make_df(
            spark,
            "flights",
            cancelled + [make_flight_on_day(2)] * 4 + [make_flight_on_day(5)] * 5,
        )
    )
    assert_rows_equal(
        result,
        [
            ("XXA", date(2015, 1, 1), date(2015, 1, 2), 2, 6, 2, 1),
            ("XXA", date(2015, 1, 4), date(2015, 1, 4), 1, 1, 1, 0),
        ],
    )


def test_rolling_window_covers_seven_calendar_days(spark):
    flights = [
        make_flight_on_day(1, arrival_delay=5),
        make_flight_on_day(7),
        make_flight_on_day(7),
        make_flight_on_day(7),
        make_flight_on_day(8),
    ]
    result = trends.rolling_delay_rate(make_df(spark, "flights", flights))
    assert_rows_equal(
        result.select("flights_7d", "delay_rate_7d"), [(1, 1.0), (4, 0.25), (4, 0.0)]
    )


def test_punctuality_trend_does_not_forward_fill_missing_months(spark):
    flights = [
        make_flight(year=2014, month=3, arrival_delay=5),
        make_flight(year=2014, month=12),
        make_flight(year=2015, month=1, arrival_delay=5),
        make_flight(year=2015, month=3),
    ]
    result = trends.punctuality_trend(make_df(spark, "flights", flights)).filter(
        "year = 2015"
    )
    assert_rows_equal(
        result,
        [
            ("AA", 2015, 1, 1, 1.0, 0.0, None, 1.0),
            ("AA", 2015, 3, 1, 0.0, None, 1.0, 0.5),
        ],
    )


def test_percentiles_are_never_interpolated(spark):
    flights = make_df(
        spark,
        "flights",
        [make_flight(arrival_delay=delay) for delay in (None, *range(10, 101, 10))],
    )
    assert_rows_equal(
        delays.arrival_delay_percentiles(flights), [("AA", 2015, 10, 50, 90, 100, 100)]
    )


def test_route_changes_detects_reopenings_and_compares_only_consecutive_years(spark):
    years = {"AA": (2013, 2015, 2015), "BB": (2014, 2017)}
    flights = [
        make_flight(airline=airline, year=year)
        for airline in years
        for year in years[airline]
    ]
    result = routes.route_changes(make_df(spark, "flights", flights)).select(
        "year", "airline", "change", "flights"
    )
    assert_rows_equal(
        result,
        [
            (2014, "AA", "closed", 1),
            (2015, "AA", "opened", 2),
            (2014, "BB", "opened", 1),
            (2015, "BB", "closed", 1),
        ],
    )


def test_cube_counts_distinct_routes_and_distinguishes_null_keys_from_totals(spark):
    flights = [
        make_flight(),
        make_flight(airline=None),
        make_flight(airline=None, origin_airport=None),
    ]
    cube = scorecards.traffic_cube(make_df(spark, "flights", flights)).filter(
        "open_filters IN (13, 15)"
    )
    assert_rows_equal(
        cube.select("open_filters", "airline", "flights", "unique_routes"),
        [(13, "AA", 1, 1), (13, None, 2, 2), (15, None, 3, 2)],
    )


def test_adjusted_punctuality_ranks_airline_first_when_better_at_every_airport(spark):
    flight_counts = {
        ("AA", "CROWDED"): (10, 7),
        ("AA", "QUIET"): (1, 0),
        ("BB", "CROWDED"): (1, 1),
        ("BB", "QUIET"): (10, 2),
    }
    flights = [
        make_flight(
            airline=airline, origin_airport=origin, departure_delay=int(index < n_late)
        )
        for (airline, origin), (n_flights, n_late) in flight_counts.items()
        for index in range(n_flights)
    ]
    result = delays.adjusted_punctuality(make_df(spark, "flights", flights))
    assert_rows_equal(
        result.select("airline", "expected_late_flights", "position", "plain_position"),
        [("AA", 82 / 11, 1, 2), ("BB", 28 / 11, 2, 1)],
    )


def test_turnarounds_are_bucketed_by_scheduled_ground_time(spark):
    rotation = [
        make_leg(-10, "A", "B", 20, None),
        make_leg(-8.5, "B", "C", 5, None, departure_delay=10),
        make_leg(-6.8, "C", "D", 0, None),
        make_leg(-4, "D", "E", 9, None, departure_delay=10),
        make_leg(-2, "ELSEWHERE", "F", 9, None),
        make_leg(9, "F", "NEXT DAY", 0, None),
    ]
    result = timetable.turnaround_knock_on(make_df(spark, "flights", rotation * 2))
    assert_rows_equal(result, [("AA", 30, 2, 2, 1, 0.5), ("AA", 105, 1, 0, 0, None)])


def test_connections_require_same_airline_and_45_to_180_minute_layover(spark):
    inbound = [make_leg(-10, "A", "HUB", 0, None), make_leg(-2, "A", "HUB", 0, None)]
    outbound = [
        make_leg(-9 + minutes / 60, "HUB", "B", 0, None)
        for minutes in (44, 45, 180, 181)
    ]
    other_airline_leg = make_leg(-8, "HUB", "B", 0, None, airline="BB")
    result = timetable.hub_connectivity(
        make_df(spark, "flights", [*inbound, *outbound, other_airline_leg])
    )
    assert_rows_equal(
        result.filter("airport = 'HUB'"),
        [("AA", "HUB", 2, 4, 1, 1.0), ("BB", "HUB", 0, 1, 0, None)],
    )
