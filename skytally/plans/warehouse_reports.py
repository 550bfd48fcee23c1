"""Build and publish six report tables from the catalog tables `flights`, `airlines` and `airports`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.reports import REPORT_NAMES, WAREHOUSE, Reports
from skytally.reports.totals import compute_warehouse_control_totals
from skytally.session import run_concurrently
from skytally.sources.catalog import read_catalog_table, replace_table

INPUT_TABLES = ("flights", "airlines", "airports")

# Report table names that downstream dashboards depend on.
REPORT_TABLES = {
    "monthly_flights": "FLIGHTS_BY_AIRLINE_AIRPORT_MONTHLY",
    "delay_rate": "ON_TIME_PERCENTAGE_PER_AIRLINE",
    "delay_counts": "AIRLINES_MOST_DELAYS",
    "cancellation_reasons": "CANCELLATION_REASONS_BY_AIRPORT",
    "delay_causes": "DELAY_REASONS_BY_AIRPORT",
    "unique_routes": "AIRLINES_DISTINCT_ROUTES",
}

_DESCENDING_SORT_COLUMNS = {
    "delay_counts": "NumDelays",
    "unique_routes": "UniqueRoutes",
}


def run_warehouse_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish all six reports from namespace `source` to `target`, scanning the flights once.

    Returns each table's `row_count` and control `total`, computed from the published tables.
    """
    if not spark.catalog.databaseExists(target):
        raise ValueError(f"there is no namespace {target} to publish in")
    reports = _build_reports(spark, source).summarized()
    run_concurrently(
        spark,
        lambda name: replace_table(reports.report(name), target, REPORT_TABLES[name]),
        REPORT_NAMES,
    )
    totals = compute_warehouse_control_totals(
        {name: read_report(spark, target, name) for name in REPORT_NAMES}
    )
    return totals.replace(REPORT_TABLES, subset="report").withColumnRenamed(
        "report", "table_name"
    )


def publish_report(
    spark: SparkSession, source: str, target: str, name: str
) -> DataFrame:
    """Publish one report from namespace `source` to `target` and read back the result."""
    replace_table(
        _build_reports(spark, source).report(name), target, REPORT_TABLES[name]
    )
    return read_report(spark, target, name)


def read_report(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a published report. The two ranking reports are sorted by their metric in descending order."""
    report = read_catalog_table(spark, namespace, REPORT_TABLES[name])
    return (
        report.orderBy(F.desc(_DESCENDING_SORT_COLUMNS[name]))
        if name in _DESCENDING_SORT_COLUMNS
        else report
    )


def _build_reports(spark: SparkSession, source: str) -> Reports:
    return Reports.of(
        *(read_catalog_table(spark, source, table) for table in INPUT_TABLES), WAREHOUSE
    )
