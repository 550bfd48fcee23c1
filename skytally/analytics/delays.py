"""Delay percentiles, cause breakdowns, and route and airline rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.counts import count_flights, count_late, sum_columns
from skytally.functions.flights import all_not_null
from skytally.operators.ranking import position
from skytally.schemas import CAUSES, ROUTE_KEY

PERCENTILES = (50, 90, 99)


def arrival_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay per airline and year.

    Uses the nearest-rank method: the smallest delay whose cumulative share of flights reaches the
    percentile. Delays are whole minutes, so a histogram of a few thousand rows avoids sorting the flights.
    """
    group_cols = ("airline", "year")
    histogram_df = (
        flights.filter(all_not_null(["arrival_delay"]))
        .groupBy(*group_cols, "arrival_delay")
        .agg(count_flights())
    )
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "within": F.sum("flights").over(window.orderBy("arrival_delay")),
            "total": F.sum("flights").over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = F.col("within") * 100 >= F.col("total") * percent
        return F.min(F.when(meets_threshold, F.col("arrival_delay"))).alias(
            f"p{percent}"
        )

    max_delay = F.max("arrival_delay").alias("worst")
    return cumulative_df.groupBy(*group_cols).agg(
        *sum_columns("flights"), *map(compute_percentile, PERCENTILES), max_delay
    )


def positive_delay_minutes(cause: str) -> Column:
    """Return the delay minutes for `cause` if positive, otherwise null."""
    return F.when(F.col(cause) > 0, F.col(cause))


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Sum delay minutes per origin, year and `cause`, with each cause's `share` and a `main_cause` flag.

    Only positive values are counted, and all causes tied for the most minutes are flagged. Causes
    are aggregated in wide format and then unpivoted into rows.
    """

    def aggregate_cause(cause: str) -> Column:
        minutes = positive_delay_minutes(cause)
        return F.struct(
            F.lit(cause).alias("cause"),
            F.count(minutes).alias("flights"),
            F.sum(minutes).alias("minutes"),
        )

    group_cols = ("origin_airport", "year")
    wide_df = flights.groupBy(*group_cols).agg(
        F.array(*map(aggregate_cause, CAUSES)).alias("causes")
    )
    causes_df = wide_df.select(*group_cols, F.inline("causes")).filter(
        F.col("flights") > 0
    )
    minutes = F.col("minutes")
    window = Window.partitionBy(*group_cols)
    return causes_df.withColumns(
        {
            "share": minutes / F.sum(minutes).over(window),
            "main_cause": minutes == F.max(minutes).over(window),
        }
    )


def top_delayed_routes(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` routes by late flight count per airline and year, breaking ties by airport code."""
    key_cols = ("airline", "year", *ROUTE_KEY)
    routes_df = (
        flights.filter(all_not_null(key_cols))
        .groupBy(*key_cols)
        .agg(count_flights(), count_late())
    )
    rank_window = Window.partitionBy("airline", "year").orderBy(
        F.desc("late_flights"), *ROUTE_KEY
    )
    ranked_df = routes_df.filter(F.col("late_flights") > 0).withColumn(
        "position", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("position") <= top_n).select(
        "airline",
        "year",
        F.col("position").cast("bigint"),
        *ROUTE_KEY,
        "flights",
        "late_flights",
        (F.col("late_flights") / F.col("flights")).alias("delay_rate"),
    )


def adjusted_punctuality(flights: DataFrame) -> DataFrame:
    """Compare actual and expected late flights per airline and year, adjusting for origin and departure hour.

    The raw delay rate penalizes evening flights from congested airports. `expected_late_flights`
    applies the all-airline rate for the same year, origin and hour to the airline's own departures;
    a `lateness_ratio` below 1 is better than expected. The ratio is rounded to six decimals so that
    airlines with equal performance tie on `position`; `plain_position` ranks by the unadjusted rate.
    """
    slot_cols = ("year", "origin_airport", "hour")
    valid_df = flights.filter(
        all_not_null(("airline", "year", "origin_airport", "scheduled_departure"))
    )
    grouped_by_slot = valid_df.withColumn(
        "hour", F.hour("scheduled_departure")
    ).groupBy(*slot_cols, "airline")
    slot_window = Window.partitionBy(*slot_cols)
    expected_late = F.col("flights") * (
        F.sum("late_flights").over(slot_window) / F.sum("flights").over(slot_window)
    )
    ratio = F.try_divide("late_flights", "expected_late_flights")
    return (
        grouped_by_slot.agg(count_flights(), count_late())
        .withColumn("expected_late_flights", expected_late)
        .groupBy("airline", "year")
        .agg(*sum_columns("flights", "late_flights", "expected_late_flights"))
        .withColumn("lateness_ratio", F.round(F.coalesce(ratio, F.lit(1.0)), 6))
        .withColumn("position", position(["year"], "lateness_ratio"))
        .withColumn(
            "plain_position",
            position(["year"], F.col("late_flights") / F.col("flights")),
        )
    )
