"""Entry points that train and apply models on a directory of Parquet tables and save them to shared storage."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skytally.models import anomalies, clusters, forecast, outcomes
from skytally.sources.outputs import publish
from skytally.sources.shared import new_job_path
from skytally.sources.tables import read_table

# Models are trained on data before this year and score data from this year onward.
HOLDOUT_YEAR = 2016


def late_flight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout flight's probability of being late, using schedule features only."""
    return _train_and_score(
        spark, data_dir, outcomes.train_lateness, outcomes.score_lateness
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout flight's probability of being cancelled, using schedule features only."""
    return _train_and_score(
        spark, data_dir, outcomes.train_cancellation, outcomes.score_cancellation
    )


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout flight's arrival delay as of its departure."""
    return _train_and_score(
        spark, data_dir, outcomes.train_arrival_delay, outcomes.score_arrival_delay
    )


def airport_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group origin airports into four clusters by their delay cause shares."""
    return clusters.cluster_airports(read_table(spark, data_dir, "flights"))


def monthly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly flight counts per airline and origin for the holdout year."""
    return forecast.forecast_traffic(
        read_table(spark, data_dir, "flights"), HOLDOUT_YEAR
    )


def unusual_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport's days against its seasonal baseline and flag anomalies."""
    return anomalies.unusual_airport_days(read_table(spark, data_dir, "flights"))


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    train_fn: Callable[[DataFrame], DataFrame],
    score_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    train_df, holdout_df = outcomes.split_by_date(
        read_table(spark, data_dir, "flights"), date(HOLDOUT_YEAR, 1, 1)
    )
    published = publish(
        spark, new_job_path(spark, "model"), {"model": train_fn(train_df)}
    )
    return score_fn(published["model"], holdout_df)
