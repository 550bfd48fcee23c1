"""Queries that replay Parquet tables through the streaming jobs, writing output to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.shared import new_job_path
from skytally.sources.tables import read_table, read_tables
from skytally.streaming.feeds import (
    assign_batches_by_arrival,
    assign_batches_by_source_file,
    replay,
)
from skytally.streaming.ingest import FlightUpdates, RawIngest
from skytally.streaming.job import StreamJob
from skytally.streaming.punctuality import CancellationAlerts, DailyDelayRate
from skytally.streaming.traffic import MonthlyFlights, NewRoutes


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw rows and return the accepted and quarantined row counts per source file."""
    raw_df = read_table(spark, data_dir, "flights_raw")
    return replay(
        raw_df,
        assign_batches_by_source_file(),
        RawIngest(spark, new_job_path(spark, "raw-ingest")),
    )


def stream_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly traffic report incrementally, enriched with airline and airport names."""
    flights, airlines, airports = read_tables(
        spark, data_dir, "flights", "airlines", "airports"
    )
    return _replay_in_arrival_order(
        flights,
        MonthlyFlights(
            spark, new_job_path(spark, "monthly-flights"), airlines, airports
        ),
    )


def stream_daily_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily delay rate per airline, excluding duplicate and overdue rows."""
    job = DailyDelayRate(spark, new_job_path(spark, "daily-delay-rate"))
    return _replay_in_arrival_order(read_table(spark, data_dir, "flights"), job)


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding 24-hour windows in which an airport's cancellations reach the alert thresholds."""
    job = CancellationAlerts(spark, new_job_path(spark, "cancellation-alerts"))
    return _replay_in_arrival_order(read_table(spark, data_dir, "flights"), job)


def stream_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's routes with their first load time and a running route count."""
    return _replay_in_arrival_order(
        read_table(spark, data_dir, "flights"),
        NewRoutes(spark, new_job_path(spark, "new-routes")),
    )


def stream_flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each updated flight."""
    job = FlightUpdates(spark, new_job_path(spark, "flight-updates"))
    return _replay_in_arrival_order(read_table(spark, data_dir, "flight_updates"), job)


def _replay_in_arrival_order(df: DataFrame, job: StreamJob) -> DataFrame:
    return replay(df, assign_batches_by_arrival(df), job)
