"""Tests for the data quality audits, using small hand-computed cases. The invalid values are synthetic."""

import pytest

from skytally.quality import codes, deliveries, flights
from skytally.schemas import FLIGHT_COLUMNS
from tests.support import golden
from tests.support.compare import assert_rows_equal
from tests.support.tables import at, make_flight, make_df, lookup, raw_flight


def test_audit_checks_lines_against_per_file_header(spark):
    files = {
        "quoted.csv": [",".join(f'"{name.upper()}"' for name in FLIGHT_COLUMNS)],
        "ragged.csv": [
            "YEAR,month,YEAR,GATE",
            '2015,"1,2",,',
            "",
            " ",
            "2015,1",
            "1,2,3,4,",
        ],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 5)
    ]
    assert_rows_equal(
        deliveries.audit_files(make_df(spark, "flight_lines", lines)),
        [
            ("quoted.csv", True, 0, 0, 0, 0, 0, 0),
            ("ragged.csv", False, 17, 2, 4, 1, 2, 1),
        ],
    )


def test_strict_validation_raises_only_on_fatal_values(spark):
    non_fatal_rows = [raw_flight(arrival_delay="NA", weather_delay="NA")]
    assert (
        deliveries.validate_raw_values(
            make_df(spark, "flights_raw", non_fatal_rows), strict=True
        ).count()
        == 2
    )
    fatal_rows = [
        *non_fatal_rows,
        raw_flight(departure_delay="", arrival_delay="7 min"),
    ]
    with pytest.raises(
        deliveries.FatalValueError, match="arrival_delay in jan.csv: '7 min'"
    ):
        deliveries.validate_raw_values(
            make_df(spark, "flights_raw", fatal_rows), strict=True
        )


def test_traffic_reconciliation_accounts_for_dropped_rows_and_join_fanout(spark):
    airlines_df = make_df(
        spark, "airlines", lookup("airline", [("AA", "Alpha")] * 2 + [(None, "Nobody")])
    )
    airports_df = make_df(spark, "airports", lookup("airport", [("XXA", "Ash")] * 3))
    rows = [
        make_flight(),
        make_flight(airline=None, origin_airport="10001"),
        make_flight(origin_airport="10001"),
    ]
    assert_rows_equal(
        codes.reconcile_traffic(
            make_df(spark, "flights", rows), airlines_df, airports_df
        ),
        [(2015, 1, 3, 1, 1, 5, 6)],
    )


def test_unmatched_airport_code_is_recovered_from_flight_numbers(spark):
    matched_rows = [
        make_flight(flight_number=1),
        make_flight(flight_number=2, origin_airport="XXC", destination_airport="XXA"),
    ]
    unmatched_rows = [
        *[make_flight(flight_number=1, origin_airport="10001")] * 2,
        make_flight(flight_number=2, origin_airport="XXC", destination_airport="10001"),
        make_flight(flight_number=2, origin_airport="10001", destination_airport="XXA"),
        make_flight(
            flight_number=3, origin_airport="10001", destination_airport="10002"
        ),
    ]
    result = codes.recover_airport_codes(
        make_df(spark, "flights", matched_rows + unmatched_rows),
        golden.lookups(spark)[1],
    )
    assert_rows_equal(
        result, [("10001", 5, "XXA", 3, 0.75), ("10002", 1, None, 0, None)]
    )


def test_reporting_lag_is_measured_from_month_end(spark):
    load_times = ("2015-01-10", "2015-02-01 23:00", "2015-02-02", "2015-06-01")
    result = flights.compute_reporting_lag(
        make_df(
            spark,
            "flights",
            [make_flight(loaded_at=at(timestamp)) for timestamp in load_times],
        )
    )
    assert_rows_equal(result, [(2015, 1, 4, 0.5, 0.75, 0.75, 0.75, 121)])
