"""Entry points that run the batch jobs on a directory of Parquet tables and write to shared storage."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import corrections
from skytally.plans.csv_reports import CsvInputs, run_csv_reports, store_csv_reports
from skytally.plans.dedup import run_dedup
from skytally.plans.history import run_history
from skytally.plans.monthly_loads import MonthlyTrafficTable
from skytally.plans.stored_views import compute_view_totals
from skytally.plans.typed_ingest import run_typed_ingest
from skytally.plans.warehouse_reports import (
    INPUT_TABLES,
    publish_report,
    run_warehouse_reports,
)
from skytally.reports.queries import monthly_flights
from skytally.schemas import FLIGHT_COLUMNS
from skytally.sources.catalog import (
    register_data_folder,
    read_catalog_table,
    replace_table,
    count_table_rows,
)
from skytally.sources.csv_files import read_csv_by_header
from skytally.sources.line_archive import archived_name, restore_files, restore_lookup
from skytally.sources.shared import new_job_path, scratch_folder
from skytally.sources.tables import read_table, read_tables


def csv_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files and read them into one string-typed table, matching columns by header."""
    input_dir = new_job_path(spark, "deliveries")
    restore_files(read_table(spark, data_dir, "flight_lines"), f"{input_dir}/flights")
    return read_csv_by_header(
        spark, f"{input_dir}/*", (*FLIGHT_COLUMNS, "remarks"), archived_name
    )


def csv_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files, build all reports from them and return the control totals."""
    with scratch_folder(spark) as input_dir:
        _restore_inputs(spark, data_dir, input_dir, keep_blank_lines=True)
        return run_csv_reports(spark, input_dir, new_job_path(spark, "csv-reports"))


def stored_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reports from CSV files once, then serve every selection's views from them and return their totals."""
    reports_dir = new_job_path(spark, "stored-reports")
    with scratch_folder(spark) as input_dir:
        store_csv_reports(
            spark,
            _restore_inputs(spark, data_dir, input_dir, keep_blank_lines=False),
            reports_dir,
        )
    return compute_view_totals(
        spark, reports_dir, read_table(spark, data_dir, "selections")
    )


def warehouse_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six reports as catalog tables and return their control totals."""
    namespace = register_data_folder(spark, data_dir, *INPUT_TABLES)
    return run_warehouse_reports(spark, namespace, namespace)


def published_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish flight counts per airline, origin airport and month, for codes in the lookup tables."""
    return _publish_single_report(spark, data_dir, "monthly_flights")


def published_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the share of flights that departed or arrived late for each airline in the lookup table."""
    return _publish_single_report(spark, data_dir, "delay_rate")


def published_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the count of flights that departed or arrived late per airline in the lookup table, highest first."""
    return _publish_single_report(spark, data_dir, "delay_counts")


def published_cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cancellations per origin airport in the lookup table, in total and by exact reason code."""
    return _publish_single_report(spark, data_dir, "cancellation_reasons")


def published_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total minutes for each of the five delay causes per origin airport in the lookup table."""
    return _publish_single_report(spark, data_dir, "delay_causes")


def published_unique_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the count of distinct directed routes per airline in the lookup table, highest first."""
    return _publish_single_report(spark, data_dir, "unique_routes")


def published_raw_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly traffic from the raw rows as a catalog table, including codes missing from the lookups."""
    namespace = register_data_folder(spark, data_dir)
    table = "RAW_MONTHLY_FLIGHTS"
    replace_table(monthly_flights(spark, data_dir), namespace, table)
    return read_catalog_table(spark, namespace, table)


def catalog_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the three input tables, for reconciliation with the published control totals."""
    return count_table_rows(
        spark, register_data_folder(spark, data_dir, *INPUT_TABLES), *INPUT_TABLES
    )


def delay_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure and arrival delay of every flight in the catalog table."""
    flights = read_catalog_table(
        spark, register_data_folder(spark, data_dir, "flights"), "flights"
    )
    return flights.select("departure_delay", "arrival_delay").toDF(
        "DEPARTURE_DELAY", "ARRIVAL_DELAY"
    )


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw string rows into a typed table, quarantining those that fail to parse."""
    return run_typed_ingest(
        read_table(spark, data_dir, "flights_raw"), new_job_path(spark, "typed-ingest")
    )


def flight_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the flights, keeping the most recently loaded row per key and its `copies` count."""
    return run_dedup(
        read_table(spark, data_dir, "flights"), new_job_path(spark, "dedup")
    )


def flight_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flights, merge the updates into them and return the merged table."""
    flights, updates = read_tables(spark, data_dir, "flights", "flight_updates")
    return corrections.run_merge(flights, updates, new_job_path(spark, "merge"))


def flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each flight with its validity period (SCD Type 2)."""
    return run_history(
        *read_tables(spark, data_dir, "flights", "flight_updates"),
        new_job_path(spark, "history"),
    )


def delay_rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly delay rates that the pending updates would change."""
    return corrections.delay_rate_restatement(
        *read_tables(spark, data_dir, "flights", "flight_updates")
    )


def monthly_flights_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored monthly traffic report incrementally, with one load per year of `loaded_at`."""
    report = MonthlyTrafficTable(spark, new_job_path(spark, "monthly-traffic"))
    report.catch_up(read_table(spark, data_dir, "flights"))
    return report.read()


def _restore_inputs(
    spark: SparkSession, data_dir: str, target_dir: str, keep_blank_lines: bool
) -> CsvInputs:
    inputs = CsvInputs().below(target_dir)
    lines, airlines, airports = read_tables(
        spark, data_dir, "flight_lines", "airlines", "airports"
    )
    restore_files(lines, inputs.flights, keep_blank_lines=keep_blank_lines)
    restore_lookup(airlines, inputs.airlines)
    restore_lookup(airports, inputs.airports)
    return inputs


def _publish_single_report(
    spark: SparkSession, data_dir: str, report_name: str
) -> DataFrame:
    namespace = register_data_folder(spark, data_dir, *INPUT_TABLES)
    return publish_report(spark, namespace, namespace, report_name)
