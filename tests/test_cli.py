"""Tests for the CLI, run on the shared test SparkSession."""

import pytest

from skytally.cli import main
from skytally.plans.corrections import CorrectedFlights
from skytally.plans.monthly_loads import MonthlyTrafficTable
from skytally.plans.stored_views import VIEWS, serve_view
from skytally.queries import discover_queries
from skytally.sources.catalog import register_data_folder
from skytally.sources.outputs import read_output
from skytally.sources.tables import read_tables, table_path
from skytally.streaming.traffic import MonthlyFlights
from tests.support import golden
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_flight, make_df, lookup, update, write_tables


@pytest.fixture
def data_dir(spark, tmp_path):
    tables = {
        "flights": [make_flight()] * 2,
        "flight_updates": [update(1)],
        "airlines": lookup("airline", golden.AIRLINES),
    }
    return write_tables(tmp_path / "data", **tables)


@pytest.fixture
def output(spark, tmp_path):
    return str(tmp_path / "out")


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_unknown_query_raises_usage_error():
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--data", "anywhere"])


def test_query_prints_or_publishes_result(spark, data_dir, output, capsys):
    main(["query", "named_airline_traffic", "--data", data_dir])
    assert "Alpha" in capsys.readouterr().out
    main(["query", "named_airline_traffic", "--data", data_dir, "--output", output])
    assert_rows_equal(
        read_output(spark, output, "named_airline_traffic"), [("AA", 2015, 2, "Alpha")]
    )


def test_csv_reports_applies_filters(spark, tmp_path, output):
    main(
        [
            "csv-reports",
            "--input",
            golden.write_csv_folder(tmp_path / "in"),
            "--output",
            output,
            "--airport",
            "Birch",
        ]
    )
    assert read_output(spark, output, "views/airport_drilldown").count() == 2


def test_views_are_served_from_reports_built_with_custom_input_paths(
    spark, tmp_path, output
):
    input_dir = golden.write_csv_folder(tmp_path / "in")
    path_args = [
        "--flights-csv",
        "in/flights/first*",
        "--airlines-csv",
        "in/airlines.csv",
        "--output",
        output,
    ]
    main(
        [
            "csv-reports",
            "--input",
            str(tmp_path),
            *path_args,
            "--airports-csv",
            f"{input_dir}/airports.csv",
        ]
    )
    files_before = sorted((tmp_path / "out").rglob("*"))

    main(
        [
            "view",
            "monthly_view",
            "--reports",
            output,
            "--airline",
            "Beta",
            "--output",
            f"{tmp_path}/served",
        ]
    )
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/served", "monthly_view"),
        [(0, "Beta", "Birch", "2015", "2", 2, 1)],
    )
    for name in VIEWS:
        view = serve_view(spark, output, name)
        assert all(output in path for path in view.inputFiles())
        assert_rows_equal(view, read_output(spark, output, f"views/{name}").collect())
    assert sorted((tmp_path / "out").rglob("*")) == files_before


def test_query_accepts_only_supported_options(spark, small_dir, output):
    command = [
        "query",
        "warehouse_monthly_flights",
        "--data",
        small_dir,
        "--output",
        output,
    ]
    main([*command, "--set", "year=2014", "--set", "month=7"])
    months = read_output(spark, output, "warehouse_monthly_flights").select(
        "YEAR", "MONTH"
    )
    assert_rows_equal(months.distinct(), [(2014, 7)])
    with pytest.raises(SystemExit, match="does not take strict"):
        main([*command, "--set", "strict=true"])
    with pytest.raises(Exception, match="unreadable"):
        main(["query", "delay_counts", "--data", small_dir, "--set", "strict=true"])


def test_history_and_as_of(spark, data_dir, output):
    input_args = [
        "--flights",
        table_path(data_dir, "flights"),
        "--updates",
        table_path(data_dir, "flight_updates"),
    ]
    main(["history", *input_args, "--output", f"{output}/history"])
    main(
        [
            "as-of",
            "--history",
            f"{output}/history",
            "--time",
            "2016-01-01",
            "--output",
            f"{output}/then",
        ]
    )
    assert_rows_equal(
        read_output(spark, f"{output}/then", "flights"),
        make_df(spark, "flights", [make_flight()]).collect(),
    )


def test_warehouse_reports_prints_totals(spark, data_dir, capsys):
    namespace = register_data_folder(spark, data_dir, "flights", "airlines", "airports")
    main(["warehouse-reports", "--source", namespace, "--target", namespace])
    assert "AIRLINES_DISTINCT_ROUTES" in capsys.readouterr().out


def test_ingest_reads_csv_files(spark, tmp_path, output):
    main(
        [
            "ingest",
            "--input",
            golden.write_csv_folder(tmp_path / "in") + "/flights/*.csv",
            "--output",
            output,
        ]
    )
    typed_df = read_output(spark, output, "flights")
    assert_rows_equal(
        typed_df.groupBy("source_file").sum("departure_delay"),
        [("first.csv", 17), ("second.csv", 48)],
    )


def test_dedup_merge_and_add_load(spark, data_dir, output):
    flights_args = ["--flights", table_path(data_dir, "flights")]
    main(["dedup", *flights_args, "--output", f"{output}/dedup"])
    main(
        [
            "merge",
            *flights_args,
            "--updates",
            table_path(data_dir, "flight_updates"),
            "--output",
            f"{output}/merge",
        ]
    )
    main(
        [
            "add-load",
            *flights_args,
            "--name",
            "january",
            "--output",
            f"{output}/monthly",
        ]
    )
    assert read_output(spark, f"{output}/dedup", "flights").first().copies == 2
    assert_rows_equal(
        CorrectedFlights(spark, f"{output}/merge/flights").read().select("update_id"),
        [(1,)],
    )
    assert MonthlyTrafficTable(spark, f"{output}/monthly").read().first().flights == 2


def test_stream_processes_available_files_in_landing_folder(
    spark, tmp_path, data_dir, output
):
    make_df(spark, "flights", [make_flight()] * 3).write.parquet(
        str(tmp_path / "landing" / "first")
    )
    main(
        [
            "stream",
            "monthly-flights",
            "--landing",
            f"{tmp_path}/landing",
            "--lookups",
            data_dir,
            "--output",
            output,
        ]
    )
    report = MonthlyFlights(
        spark, output, *read_tables(spark, data_dir, "airlines", "airports")
    ).result()
    assert_rows_equal(report.select("airline_name", "flights"), [("Alpha", 3)])
