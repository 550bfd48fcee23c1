"""Forecast of next year's monthly traffic per airline and origin airport."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.counts import sum_columns
from skytally.functions.flights import all_not_null
from skytally.sources.shared import checkpoint

MONTHS = range(1, 13)

# Weight of the year before last (last year = 1) when computing an airport's share of an airline's traffic.
OLDER_YEAR_WEIGHT = 0.6


def forecast_traffic(flights: DataFrame, year: int) -> DataFrame:
    """Return 12 monthly rows for each airline and origin with flights in the two years before `year`.

    Each row has `last_year_flights`, the `actual_flights` of `year` and a `forecast` based only on the
    two prior years. Monthly counts for a single airline and origin are too noisy to extrapolate, so
    each factor is estimated at an aggregation level where it is stable:

        the airline's flights last year x the origin's share of the airline over both years
        x the month's share of the network x the network's growth
    """
    group_cols = ("airline", "origin_airport")
    years = {"older": year - 2, "last": year - 1, "actual": year}
    is_valid = (
        all_not_null(group_cols)
        & F.col("month").between(1, 12)
        & F.col("year").between(year - 2, year)
    )
    counts = (
        F.count_if(F.col("year") == year_value).alias(name)
        for name, year_value in years.items()
    )
    monthly_counts = checkpoint(
        flights.filter(is_valid).groupBy(*group_cols, "month").agg(*counts)
    )

    weighted_count = F.col("last") + F.col("older") * OLDER_YEAR_WEIGHT
    airline_window = Window.partitionBy("airline")
    level = (
        F.sum("last").over(airline_window)
        * weighted_count
        / F.sum(weighted_count).over(airline_window)
    )
    levels = (
        monthly_counts.groupBy(*group_cols)
        .agg(*sum_columns("older", "last"))
        .filter(weighted_count > 0)
        .select(*group_cols, level.alias("level"))
    )
    return (
        levels.withColumn("month", F.explode(F.lit(list(MONTHS))))
        .join(monthly_counts, [*group_cols, "month"], "left")
        .select(
            *group_cols,
            "month",
            F.coalesce("last", F.lit(0)).alias("last_year_flights"),
            F.coalesce("actual", F.lit(0)).alias("actual_flights"),
            (F.col("level") * _network_factor(monthly_counts)).alias("forecast"),
        )
    )


def _network_factor(monthly_counts: DataFrame) -> Column:
    """Return the month's share of network traffic times network growth, computed from 12 monthly totals.

    Growth is measured only on months in which an airline flew in both years, so that data gaps and
    airlines entering or leaving the network are not mistaken for a trend.
    """
    airline_months = monthly_counts.groupBy("airline", "month").agg(
        *sum_columns("older", "last")
    )
    in_both_years = (F.col("older") > 0) & (F.col("last") > 0)
    comparable_sums = (
        F.sum(F.when(in_both_years, F.col(name)).otherwise(0)).alias(name)
        for name in ("older", "last")
    )
    flight_count = F.sum(F.col("older") + F.col("last")).alias("flights")
    month_totals = (
        airline_months.groupBy("month").agg(flight_count, *comparable_sums).collect()
    )
    total, older_total, last_total = (
        sum(row[name] for row in month_totals) for name in ("flights", "older", "last")
    )
    factors = {
        row.month: row.flights
        / total
        * (last_total / older_total if older_total else 1)
        for row in month_totals
        if row.flights
    }
    return F.element_at(
        F.lit([factors.get(month, 0.0) for month in MONTHS]), F.col("month")
    )
