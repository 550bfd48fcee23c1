"""Tests for the CSV and warehouse jobs that write all six reports. The malformed line is synthetic."""

import pytest

from skytally.plans.csv_reports import run_csv_reports
from skytally.plans.warehouse_reports import (
    INPUT_TABLES,
    REPORT_TABLES,
    read_report,
    run_warehouse_reports,
)
from skytally.sources.catalog import register_data_folder
from skytally.sources.outputs import read_output
from tests.support import golden
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.conditions import stopped_before_publishing
from tests.support.tables import lookup, write_tables

MALFORMED_LINE = "2015,1,AA,XXA,XXB,soon,,E,,,,,"


def test_csv_job_writes_reports_choices_and_views(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    totals = run_csv_reports(
        spark,
        golden.write_csv_folder(tmp_path / "in"),
        output_dir,
        year="2015",
        airline="Beta",
    )

    assert_rows_equal(
        totals,
        [
            ("monthly_flights", 10, 12),
            ("delay_rate", 5, 4),
            ("delay_counts", 3, 5),
            ("cancellation_reasons", 4, 5),
            ("delay_causes", 5, None),
            ("unique_routes", 5, 11),
        ],
    )
    for name, expected in golden.EXPECTED_RAW_REPORTS.items():
        assert_rows_equal(read_output(spark, output_dir, name), expected)
    assert read_output(spark, output_dir, "choices").count() == 19
    expected_row_counts = {
        "monthly_view": 3,
        "airline_drilldown": 3,
        "airport_drilldown": 0,
        "punctuality_ranking": 5,
        "delay_counts_view": 1,
        "delay_ranking": 3,
        "cancellation_view": 4,
        "delay_causes_view": 5,
        "route_ranking": 5,
    }
    assert {
        name: read_output(spark, output_dir, f"views/{name}").count()
        for name in expected_row_counts
    } == expected_row_counts


def test_csv_job_rerun_after_failure_publishes_and_quarantines_bad_rows(
    spark, tmp_path
):
    input_dir = golden.write_csv_folder(tmp_path / "in", MALFORMED_LINE, MALFORMED_LINE)
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="unreadable"):
        run_csv_reports(spark, input_dir, output_dir, strict=True)
    with stopped_before_publishing():
        run_csv_reports(spark, input_dir, output_dir)
    with pytest.raises(FileNotFoundError):
        read_output(spark, output_dir, "delay_rate")

    assert ("monthly_flights", 10, 14) in to_tuples(
        run_csv_reports(spark, input_dir, output_dir)
    )
    assert_rows_equal(
        read_output(spark, output_dir, "delay_rate"),
        golden.EXPECTED_RAW_REPORTS["delay_rate"],
    )
    assert_rows_equal(
        read_output(spark, output_dir, "rejected").select(
            "file_name", "airline", "bad_column", "bad_value"
        ),
        [
            ("first.csv", "AA", "departure_delay", "soon"),
            ("first.csv", "AA", "cancellation_reason", "E"),
        ]
        * 2,
    )


def test_warehouse_job_overwrites_all_report_tables(spark, tmp_path, small_dir):
    data_dir = write_tables(
        tmp_path,
        flights=golden.typed_rows(),
        airlines=lookup("airline", golden.AIRLINES),
        airports=lookup("airport", golden.AIRPORTS),
    )
    target = register_data_folder(spark, data_dir)
    run_warehouse_reports(
        spark, register_data_folder(spark, small_dir, *INPUT_TABLES), target
    )
    totals = run_warehouse_reports(
        spark, register_data_folder(spark, data_dir, *INPUT_TABLES), target
    )

    expected_totals = [(6, 8.0), (3, 10.0), (3, 4.0), (3, 3.0), (3, 78.0), (3, 9.0)]
    assert_rows_equal(
        totals,
        [
            (table, *pair)
            for table, pair in zip(REPORT_TABLES.values(), expected_totals, strict=True)
        ],
    )
    assert {table.name.upper() for table in spark.catalog.listTables(target)} == set(
        REPORT_TABLES.values()
    )
    for name, expected in golden.EXPECTED_WAREHOUSE_REPORTS.items():
        assert_rows_equal(read_report(spark, target, name), expected)


def test_warehouse_job_validates_target_namespace_before_reading(spark):
    with pytest.raises(ValueError, match="no namespace mistyped"):
        run_warehouse_reports(spark, "unread", "mistyped")
