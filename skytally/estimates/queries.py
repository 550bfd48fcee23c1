"""Approximate queries over a directory of Parquet tables, with outputs written to shared storage."""

from pyspark.sql import DataFrame, SparkSession

from skytally.estimates import sampling, sketches
from skytally.sources.outputs import publish
from skytally.sources.shared import new_job_path
from skytally.sources.tables import read_table


def approx_unique_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per airline."""
    return sketches.approx_unique_routes(read_table(spark, data_dir, "flights"))


def approx_route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly route and aircraft sketches, then roll them up to year and network level."""
    monthly = sketches.build_monthly_sketches(read_table(spark, data_dir, "flights"))
    published = publish(spark, new_job_path(spark, "sketches"), {"monthly": monthly})
    return sketches.roll_up_sketches(published["monthly"])


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay per origin airport."""
    return sketches.approx_delay_percentiles(read_table(spark, data_dir, "flights"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes with at least 0.1% of all flights, with estimated counts."""
    return sketches.approx_busiest_routes(read_table(spark, data_dir, "flights"))


def sampled_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of each airline's flights and estimate its delay rate from the stored sample."""
    sample = sampling.sample_per_airline(read_table(spark, data_dir, "flights"))
    published = publish(spark, new_job_path(spark, "sample"), {"flights": sample})
    return sampling.estimate_delay_rate(published["flights"])
