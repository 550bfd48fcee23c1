"""Entry points that run the raw-data reports and views on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession

from skytally.operators.rejects import (
    check_delay,
    check_cancellation_reason,
    get_rejected_rows,
)
from skytally.operators.selections import ALL, build_filter_choices, selection_filter
from skytally.reports import RAW, RAW_STRICT, REPORT_NAMES, Reports, Rules, views
from skytally.reports.totals import compute_raw_control_totals
from skytally.sources.outputs import publish
from skytally.sources.shared import new_job_path
from skytally.sources.tables import read_table, read_tables


def monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline, origin airport and month, using a fallback name for unmatched codes."""
    return _build_reports(spark, data_dir).monthly_flights()


def delay_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None
) -> DataFrame:
    """Compute each airline's share of late flights in the report year; departure delay takes precedence.

    Rows with a malformed delay are written to the `rejected` table in `output`, or fail the job if `strict`.
    """
    if not strict:
        _publish_rejected_rows(spark, data_dir, output, check_delay(), RAW.rate_year)
    return _build_reports(spark, data_dir, RAW_STRICT if strict else RAW).delay_rate()


def delay_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None
) -> DataFrame:
    """Count late flights per airline name across all years; departure delay takes precedence.

    Rows with a malformed delay are written to the `rejected` table in `output`, or fail the job if `strict`.
    """
    if not strict:
        _publish_rejected_rows(spark, data_dir, output, check_delay())
    return _build_reports(spark, data_dir, RAW_STRICT if strict else RAW).delay_counts()


def cancellation_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None
) -> DataFrame:
    """Count cancellations per origin airport, classified by the first character of the reason.

    Rows with an unknown reason are written to the `rejected` table in `output`, or fail the job if `strict`.
    """
    if not strict:
        _publish_rejected_rows(spark, data_dir, output, check_cancellation_reason())
    return _build_reports(
        spark, data_dir, RAW_STRICT if strict else RAW
    ).cancellation_reasons()


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the minutes of the five delay causes per origin airport, skipping non-numeric values."""
    return _build_reports(spark, data_dir).delay_causes()


def unique_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct directed routes per airline."""
    return _build_reports(spark, data_dir).unique_routes()


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for all six reports with a single scan of the raw flights."""
    reports = _build_reports(spark, data_dir).summarized()
    return compute_raw_control_totals(
        {name: reports.report(name) for name in REPORT_NAMES}
    )


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values of the four report filters, with ALL first."""
    return build_filter_choices(
        *read_tables(spark, data_dir, "flights_raw", "airlines", "airports")
    )


def monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted monthly traffic report for each stored selection."""
    return views.monthly_view(
        monthly_flights(spark, data_dir), read_table(spark, data_dir, "selections")
    )


def airline_drilldown(
    spark: SparkSession, data_dir: str, *, apply_choice: bool = True
) -> DataFrame:
    """Return the selected airline's monthly traffic by origin airport, for each airline selection."""
    selections = read_table(spark, data_dir, "selections")
    return views.airline_drilldown(
        monthly_flights(spark, data_dir), selections, apply_choice
    )


def airport_drilldown(
    spark: SparkSession, data_dir: str, *, apply_choice: bool = True
) -> DataFrame:
    """Return the selected airport's monthly traffic by airline, for each airport selection."""
    selections = read_table(spark, data_dir, "selections")
    return views.airport_drilldown(
        monthly_flights(spark, data_dir), selections, apply_choice
    )


def punctuality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by share of late flights in the report year, ascending."""
    return views.punctuality_ranking(_build_reports(spark, data_dir).delay_rate())


def delay_counts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late flight counts filtered by the airline of each stored selection."""
    return views.delay_counts_view(
        _build_reports(spark, data_dir).delay_counts(),
        read_table(spark, data_dir, "selections"),
    )


def delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airline names by late flight count, descending."""
    return views.delay_ranking(_build_reports(spark, data_dir).delay_counts())


def cancellation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations by reason, filtered by the airport of each stored selection."""
    report = _build_reports(spark, data_dir).cancellation_reasons()
    return views.airport_view(report, read_table(spark, data_dir, "selections"))


def delay_causes_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay minutes by cause, filtered by the airport of each stored selection."""
    return views.airport_view(
        delay_causes(spark, data_dir), read_table(spark, data_dir, "selections")
    )


def route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by number of distinct directed routes, descending."""
    return views.route_ranking(unique_routes(spark, data_dir))


def _build_reports(spark: SparkSession, data_dir: str, rules: Rules = RAW) -> Reports:
    return Reports.of(
        *read_tables(spark, data_dir, "flights_raw", "airlines", "airports"), rules
    )


def _publish_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    validation_error: Column,
    year: str = ALL,
) -> None:
    raw_flights = read_table(spark, data_dir, "flights_raw").filter(
        selection_filter({"year": year})
    )
    publish(
        spark,
        output or new_job_path(spark, "rejected"),
        {"rejected": get_rejected_rows(raw_flights, validation_error)},
    )
