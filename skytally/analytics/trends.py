"""Punctuality and cancellation time series. Missing periods are not filled in."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.counts import (
    count_cancelled,
    count_flights,
    count_late,
    sum_columns,
)
from skytally.functions.flights import all_not_null, cancellation_category

# An airport-day is disrupted if at least 1 in this many flights is cancelled.
DISRUPTION_RATE_DENOMINATOR = 5


def punctuality_trend(flights: DataFrame) -> DataFrame:
    """Compute each airline's monthly delay rate with previous-month, previous-year and year-to-date rates.

    Rows with a null year or an invalid month are excluded.
    """
    valid_flights = flights.filter(
        F.col("year").isNotNull() & F.col("month").between(1, 12)
    )
    monthly = valid_flights.groupBy("airline", "year", "month").agg(
        count_flights(), count_late()
    )

    rate = F.col("late_flights") / F.col("flights")
    month_window = Window.partitionBy("airline").orderBy(
        F.col("year").cast("bigint") * 12 + F.col("month")
    )
    ytd_window = Window.partitionBy("airline", "year").orderBy("month")
    return monthly.withColumns(
        {
            "delay_rate": rate,
            "previous_month_rate": F.max(rate).over(month_window.rangeBetween(-1, -1)),
            "previous_year_rate": F.max(rate).over(month_window.rangeBetween(-12, -12)),
            "year_to_date_rate": F.sum("late_flights").over(ytd_window)
            / F.sum("flights").over(ytd_window),
        }
    ).drop("late_flights")


def aggregate_by_airport_day(flights: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate the `flights` count and `measures` by non-null `origin_airport` and `flight_date`."""
    valid_flights = flights.filter(
        all_not_null(("origin_airport", "scheduled_departure"))
    )
    grouped = valid_flights.groupBy(
        "origin_airport", F.to_date("scheduled_departure").alias("flight_date")
    )
    return grouped.agg(count_flights(), *measures)


def rolling_delay_rate(flights: DataFrame) -> DataFrame:
    """Compute each airport's daily traffic, plus rolling traffic and delay rate over seven calendar days."""
    window_7d = (
        Window.partitionBy("origin_airport")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    flights_7d = F.sum("flights").over(window_7d)
    return aggregate_by_airport_day(flights, count_late()).withColumns(
        {
            "flights_7d": flights_7d,
            "delay_rate_7d": F.sum("late_flights").over(window_7d) / flights_7d,
        }
    )


def cancellation_spells(flights: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which at least 20% of an airport's departures were cancelled."""
    is_weather = cancellation_category(F.col("cancellation_reason")) == "weather"
    weather_count = F.count_if(is_weather).alias("weather_cancellations")
    daily = aggregate_by_airport_day(
        flights, count_cancelled("cancellations"), weather_count
    )
    disrupted_days = daily.filter(
        F.col("cancellations") * DISRUPTION_RATE_DENOMINATOR >= F.col("flights")
    )

    # Gaps and islands: date minus row number is constant within a streak, so it identifies the streak.
    date_window = Window.partitionBy("origin_airport").orderBy("flight_date")
    streak_id = F.unix_date("flight_date") - F.row_number().over(date_window)
    return (
        disrupted_days.withColumn("spell", streak_id)
        .groupBy("origin_airport", "spell")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            F.count("*").alias("days"),
            *sum_columns("flights", "cancellations", "weather_cancellations"),
        )
        .drop("spell")
    )
