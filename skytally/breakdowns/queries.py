"""Drill-down queries built from the same operators as the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.counts import count_flights
from skytally.functions.flights import (
    cancellation_category,
    is_cancelled,
    reason_initial,
)
from skytally.operators.lookups import join_names, with_name
from skytally.operators.selections import ALL, selection_filter
from skytally.operators.tallies import (
    count_cancellations_by,
    count_late_flights_by,
    compute_delay_rates,
    count_unique_routes,
    sum_measures_by,
    tally_raw,
    tally_typed,
)
from skytally.reports import WAREHOUSE, Reports
from skytally.reports.rules import REPORT_YEAR
from skytally.schemas import CAUSES, ROUTE_KEY
from skytally.sources.tables import read_table, read_tables


def flights_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline and day of the week (Monday is 0)."""
    with_weekday = _tally_typed_flights(spark, data_dir).withColumn(
        "weekday", F.weekday("scheduled_departure")
    )
    return sum_measures_by(with_weekday, ["airline", "weekday"], ["flights"])


def delay_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flights that departed or arrived late, per origin airport."""
    return compute_delay_rates(
        _tally_typed_flights(spark, data_dir), ["origin_airport"]
    )


def delay_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flights that departed or arrived late, per scheduled departure hour."""
    return compute_delay_rates(
        _tally_typed_flights(spark, data_dir).withColumn(
            "hour", F.hour("scheduled_departure")
        ),
        ["hour"],
    )


def delay_rate_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate per raw source file, using departure delay with arrival delay as fallback."""
    return compute_delay_rates(
        tally_raw(read_table(spark, data_dir, "flights_raw")), ["source_file"]
    )


def late_flights_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late flights per route, omitting routes with none."""
    return count_late_flights_by(
        _tally_typed_flights(spark, data_dir), ROUTE_KEY, keep_zeros=False
    )


def late_flights_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late flights per aircraft, including aircraft with none."""
    return count_late_flights_by(
        _tally_typed_flights(spark, data_dir), ["tail_number"], keep_zeros=True
    )


def cancellations_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations for every airline, in total and by exact reason code."""
    return count_cancellations_by(
        _tally_typed_flights(spark, data_dir), ["airline"], keep_zeros=True
    )


def cancellations_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled flights per calendar month and category, based on the reason's first character."""
    cancelled = read_table(spark, data_dir, "flights").filter(is_cancelled())
    return cancelled.groupBy(
        "month", cancellation_category(reason_initial()).alias("category")
    ).agg(count_flights())


def delay_causes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes per airline for each of the five delay causes."""
    return sum_measures_by(_tally_typed_flights(spark, data_dir), ["airline"], CAUSES)


def routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct directed routes served in each month."""
    return count_unique_routes(
        read_table(spark, data_dir, "flights"), ["year", "month"]
    )


def arrivals_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per destination and add its name, using the fallback name for unmatched codes."""
    arrivals = sum_measures_by(
        _tally_typed_flights(spark, data_dir), ["destination_airport"], ["flights"]
    )
    return with_name(
        arrivals,
        "destination_airport",
        read_table(spark, data_dir, "airports"),
        "destination_name",
    )


def arrivals_by_listed_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per destination, returning one row per matching airport lookup row."""
    arrivals = sum_measures_by(
        _tally_typed_flights(spark, data_dir), ["destination_airport"], ["flights"]
    )
    return join_names(
        arrivals,
        "destination_airport",
        read_table(spark, data_dir, "airports"),
        "destination_name",
    )


def departures_by_listed_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights across all years per airline and origin, inner-joining both lookups for names."""
    airlines, airports = read_tables(spark, data_dir, "airlines", "airports")
    station_counts = sum_measures_by(
        _tally_typed_flights(spark, data_dir),
        ["airline", "origin_airport"],
        ["flights"],
    )
    with_airline = join_names(station_counts, "airline", airlines, "airline_name")
    return join_names(with_airline, "origin_airport", airports, "origin_name")


def named_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per route and add the origin and destination names."""
    airports = read_table(spark, data_dir, "airports")
    routes = with_name(
        sum_measures_by(_tally_typed_flights(spark, data_dir), ROUTE_KEY, ["flights"]),
        "origin_airport",
        airports,
        "origin_name",
    )
    return with_name(routes, "destination_airport", airports, "destination_name")


def named_airline_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline and year and add the airline name."""
    yearly = sum_measures_by(
        _tally_typed_flights(spark, data_dir), ["airline", "year"], ["flights"]
    )
    return with_name(
        yearly, "airline", read_table(spark, data_dir, "airlines"), "airline_name"
    )


def warehouse_delay_rate(
    spark: SparkSession, data_dir: str, *, year: int | str = REPORT_YEAR
) -> DataFrame:
    """Compute one year's delay rate under the warehouse rules, for comparison with the raw report."""
    return _build_warehouse_reports(spark, data_dir).delay_rate(year)


def warehouse_monthly_flights(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | str = REPORT_YEAR,
    month: int | str = ALL,
    airline: str = ALL,
    airport: str = ALL,
) -> DataFrame:
    """Compute monthly traffic under the warehouse rules, with the filters pushed down to the scans."""
    predicate = selection_filter(
        {"YEAR": year, "MONTH": month, "AIRLINE": airline, "ORIGIN_AIRPORT": airport}
    )
    return _build_warehouse_reports(spark, data_dir).monthly_flights().filter(predicate)


def _tally_typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tally_typed(read_table(spark, data_dir, "flights"))


def _build_warehouse_reports(spark: SparkSession, data_dir: str) -> Reports:
    return Reports.of(
        *read_tables(spark, data_dir, "flights", "airlines", "airports"), WAREHOUSE
    )
