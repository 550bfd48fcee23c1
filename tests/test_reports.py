"""Tests for the six standard reports under the raw and warehouse rule sets. The invalid values are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.operators.lookups import UNKNOWN_CODE_NAME, join_names, with_name
from skytally.reports import RAW, RAW_STRICT, REPORT_NAMES, WAREHOUSE, Reports, queries
from skytally.sources.outputs import read_output
from skytally.sources.tables import read_tables
from tests.support import golden
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.tables import make_flight, make_df, lookup, raw_flight, write_tables


def build_raw_reports(spark, rows, rules=RAW):
    return Reports.of(
        make_df(spark, "flights_raw", rows), *golden.lookups(spark), rules
    )


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_raw_reports_match_golden_results(spark, name):
    assert_rows_equal(
        build_raw_reports(spark, golden.raw_rows()).report(name),
        golden.EXPECTED_RAW_REPORTS[name],
    )


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_warehouse_reports_match_golden_results(spark, name):
    reports = Reports.of(
        make_df(spark, "flights", golden.typed_rows()),
        *golden.lookups(spark),
        WAREHOUSE,
    )
    assert_rows_equal(reports.report(name), golden.EXPECTED_WAREHOUSE_REPORTS[name])


def test_warehouse_reports_accept_extra_columns_any_column_case_and_no_line_numbers(
    spark,
):
    flights_df = (
        make_df(spark, "flights", golden.typed_rows())
        .select(*golden.HEADER.split(","))
        .withColumn("DAY", F.lit(1))
    )
    airlines_df, airports_df = golden.lookups(spark)
    airports_df = airports_df.select(
        "AIRPORT", "IATA_CODE", F.lit("Springfield").alias("CITY")
    )
    reports = Reports.of(
        flights_df, airlines_df.select("AIRLINE", "IATA_CODE"), airports_df, WAREHOUSE
    ).summarized()
    for name in REPORT_NAMES:
        assert_rows_equal(reports.report(name), golden.EXPECTED_WAREHOUSE_REPORTS[name])


def test_summarized_reports_match_direct_reports_after_repartition(spark, awkward_dir):
    raw_df, *lookups = read_tables(
        spark, awkward_dir, "flights_raw", "airlines", "airports"
    )
    direct = Reports.of(raw_df, *lookups, RAW)
    summarized = Reports.of(raw_df.repartition(7), *lookups, RAW).summarized()
    for name in REPORT_NAMES:
        assert_rows_equal(summarized.report(name), to_tuples(direct.report(name)))
    assert summarized.monthly_flights().agg(F.sum("COUNT")).first()[0] == raw_df.count()


RAW_FLIGHT_STRATEGY = st.builds(
    raw_flight,
    airline=st.sampled_from(["AA", "BB", "", None]),
    origin_airport=st.sampled_from(["XXA", "10001", None]),
    departure_delay=st.sampled_from(["5", "0", "-5", "NA", "", None]),
    arrival_delay=st.sampled_from(["5", "0", "NA", None]),
    cancellation_reason=st.sampled_from(["A", "Bx", "D", "E", "", None]),
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(RAW_FLIGHT_STRATEGY, min_size=30, max_size=60))
def test_duplicating_input_doubles_counts_but_not_rates_or_routes(spark, rows):
    original = build_raw_reports(spark, rows)
    duplicated = build_raw_reports(spark, rows * 2)
    assert_rows_equal(duplicated.unique_routes(), to_tuples(original.unique_routes()))
    expected_rates = [
        (name, 2 * delayed, 2 * flights, delayed / flights)
        for name, delayed, flights, _ in to_tuples(original.delay_rate())
    ]
    assert_rows_equal(duplicated.delay_rate(), expected_rates)
    for _, total, *reason_counts in to_tuples(duplicated.cancellation_reasons()):
        assert total == sum(reason_counts) and total % 2 == 0


def test_delay_rate_accepts_specific_year_or_all_years(spark):
    reports = build_raw_reports(spark, golden.raw_rows())
    assert_rows_equal(reports.delay_rate(2014), [("Beta", 1, 1, 1.0)])
    assert ("Beta", 1, 5, 0.2) in to_tuples(reports.delay_rate("ALL"))


def test_unknown_report_name_raises(spark):
    with pytest.raises(ValueError, match="choose from monthly_flights"):
        build_raw_reports(spark, []).report("summarized")


def test_with_name_and_join_names_differ_on_duplicate_null_and_unmatched_keys(spark):
    flights_df = make_df(
        spark,
        "flights",
        [make_flight(airline=code) for code in ("AA", "NN", None, "aa")],
    ).select("airline")
    entries = [("AA", "Zed"), ("AA", "Alpha"), ("NN", None), (None, "Nobody")]
    airlines_df = make_df(spark, "airlines", lookup("airline", entries))
    assert_rows_equal(
        with_name(flights_df, "airline", airlines_df, "name"),
        [("AA", "Alpha"), ("NN", None), (None, "Nobody"), ("aa", UNKNOWN_CODE_NAME)],
    )
    assert_rows_equal(
        join_names(flights_df, "airline", airlines_df, "name"),
        [("AA", "Zed"), ("AA", "Alpha"), ("NN", None)],
    )


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    rows = [
        raw_flight(
            flight_number="1",
            departure_delay="5",
            arrival_delay="never read",
            cancellation_reason="Ax",
        ),
        raw_flight(flight_number="2", departure_delay="5.0"),
        raw_flight(
            flight_number="3", departure_delay="", arrival_delay="NA", year="2014"
        ),
        raw_flight(flight_number="4", cancellation_reason="E"),
    ]
    return write_tables(tmp_path_factory.mktemp("dirty"), flights_raw=rows)


@pytest.mark.parametrize(
    ("query", "report", "rejected"),
    [
        (
            queries.delay_rate,
            [(UNKNOWN_CODE_NAME, 1, 2, 0.5)],
            [("2", "departure_delay", "5.0")],
        ),
        (
            queries.delay_counts,
            [(UNKNOWN_CODE_NAME, 1)],
            [("2", "departure_delay", "5.0"), ("3", "arrival_delay", "NA")],
        ),
        (
            queries.cancellation_reasons,
            [(UNKNOWN_CODE_NAME, 1, 1, 0, 0, 0)],
            [("4", "cancellation_reason", "E")],
        ),
    ],
)
def test_rejected_rows_are_quarantined_or_raise_in_strict_mode(
    spark, dirty_dir, tmp_path, query, report, rejected
):
    assert_rows_equal(query(spark, dirty_dir, output=str(tmp_path)), report)
    rejected_df = read_output(spark, str(tmp_path), "rejected")
    assert_rows_equal(
        rejected_df.select("flight_number", "bad_column", "bad_value"), rejected
    )

    _, column, value = rejected[0]
    with pytest.raises(Exception, match=f"unreadable {column}: '{value}'"):
        query(spark, dirty_dir, strict=True).collect()


def test_strict_report_ignores_invalid_values_it_does_not_read(spark, tmp_path):
    rows = [
        raw_flight(
            departure_delay="5",
            arrival_delay="NA",
            cancellation_reason="E",
            weather_delay="7,5",
        ),
        raw_flight(departure_delay="NA", year="2014"),
    ]
    tables = read_tables(
        spark,
        write_tables(tmp_path, flights_raw=rows),
        "flights_raw",
        "airlines",
        "airports",
    )
    reports = Reports.of(*tables, RAW_STRICT)
    assert_rows_equal(reports.delay_rate(), [(UNKNOWN_CODE_NAME, 1, 1, 1.0)])
    assert_rows_equal(
        reports.delay_causes(), [(UNKNOWN_CODE_NAME, None, None, None, None, None)]
    )
