"""Entry points that run the analytics queries on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import (
    chains,
    delays,
    extracts,
    rebooking,
    routes,
    scorecards,
    timetable,
    trends,
)
from skytally.reports.rules import REPORT_YEAR
from skytally.sources.tables import read_table, read_tables


def flights_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flights with airline and origin airport names."""
    return extracts.flights_with_names(
        *read_tables(spark, data_dir, "flights", "airlines", "airports")
    )


def late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report year's late flights, indicating which of the two lateness rules each matches."""
    return extracts.late_flights(read_table(spark, data_dir, "flights"), REPORT_YEAR)


def cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled flights with the reason categorized by first character and by exact match."""
    return extracts.cancelled_flights(read_table(spark, data_dir, "flights"))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, punctuality, cancellation and route metrics, with a rank, per airline and year."""
    return scorecards.airline_scorecard(
        *read_tables(spark, data_dir, "flights", "airlines")
    )


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure, arrival, delay and cancellation metrics per airport."""
    return scorecards.airport_scorecard(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights, delays, cancellations and routes for every combination of year, month, airline and origin."""
    return scorecards.traffic_cube(read_table(spark, data_dir, "flights"))


def punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's monthly delay rate with its prior-month, prior-year and year-to-date rates."""
    return trends.punctuality_trend(read_table(spark, data_dir, "flights"))


def rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic and the trailing seven-day delay rate per origin airport."""
    return trends.rolling_delay_rate(read_table(spark, data_dir, "flights"))


def cancellation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which at least 20% of an airport's departures were cancelled."""
    return trends.cancellation_spells(read_table(spark, data_dir, "flights"))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of arrival delay per airline and year."""
    return delays.arrival_delay_percentiles(read_table(spark, data_dir, "flights"))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes per origin airport, year and cause, flagging the main cause."""
    return delays.delay_cause_shares(read_table(spark, data_dir, "flights"))


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by late flight count per airline and year."""
    return delays.top_delayed_routes(read_table(spark, data_dir, "flights"))


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each airline's distinct routes with flight counts and first and last departures."""
    return routes.route_catalogue(read_table(spark, data_dir, "flights"))


def airport_airline_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's share of an airport's yearly departures and the airport's market concentration."""
    return routes.airport_airline_shares(read_table(spark, data_dir, "flights"))


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of directed routes for each airline pair with a shared route."""
    return routes.route_overlap(read_table(spark, data_dir, "flights"))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes each airline opened or closed year over year."""
    return routes.route_changes(read_table(spark, data_dir, "flights"))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays back through each aircraft's legs to the originating flight."""
    return chains.delay_chains(read_table(spark, data_dir, "flights"))


def adjusted_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by delay rate, adjusted for origin airport and departure hour."""
    return delays.adjusted_punctuality(read_table(spark, data_dir, "flights"))


def turnaround_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a late arrival delays the aircraft's next departure, by airline and ground time."""
    return timetable.turnaround_knock_on(read_table(spark, data_dir, "flights"))


def hub_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the connecting flights available to arriving passengers, per airline and airport."""
    return timetable.hub_connectivity(read_table(spark, data_dir, "flights"))


def cancellation_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled flight to the next actual departure on its route and compute the wait time."""
    return rebooking.cancellation_rebooking(read_table(spark, data_dir, "flights"))
