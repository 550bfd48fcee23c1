"""Summary metrics: airline and airport scorecards and a traffic cube."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.counts import (
    count_cancelled,
    count_flights,
    count_late,
    sum_columns,
)
from skytally.functions.flights import cause_minutes
from skytally.operators.lookups import with_name
from skytally.operators.ranking import position
from skytally.schemas import MONTHLY_KEY, ROUTE_KEY


def airline_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute traffic, punctuality, cancellation and route metrics per airline and year, ranked by delay rate."""
    per_route_df = flights.groupBy("airline", "year", *ROUTE_KEY).agg(
        count_flights(),
        count_late(),
        count_cancelled(),
        F.sum("arrival_delay").alias("arrival_minutes"),
        F.count("arrival_delay").alias("arrivals"),
    )
    metrics = {
        "flights": F.sum("flights"),
        "delay_rate": F.sum("late_flights") / F.sum("flights"),
        "cancellation_rate": F.sum("cancelled_flights") / F.sum("flights"),
        "mean_arrival_delay": F.try_divide(F.sum("arrival_minutes"), F.sum("arrivals")),
        "unique_routes": F.count("*"),
    }
    per_year_df = per_route_df.groupBy("airline", "year").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return with_name(per_year_df, "airline", airlines, "airline_name").select(
        "airline",
        "year",
        "airline_name",
        *metrics,
        position(["year"], "delay_rate").alias("position")
    )


def airport_scorecard(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute departure and arrival metrics for every non-null airport code.

    Includes airports with no flights and codes missing from `airports`. Flights are scanned once:
    they are aggregated by airline and route, then exploded into origin and destination rows.
    """
    per_route_df = flights.groupBy("airline", *ROUTE_KEY).agg(
        count_flights(),
        count_cancelled(),
        F.count_if(F.col("departure_delay") > 0).alias("left_late"),
        F.count_if(F.col("arrival_delay") > 0).alias("arrived_late"),
        F.sum(cause_minutes()).alias("minutes"),
    )
    endpoints_df = per_route_df.select(
        "*", F.posexplode(F.array(*ROUTE_KEY)).alias("end", "airport")
    )
    airport_codes_df = airports.select(F.col("iata_code").alias("airport"))
    is_outbound = F.col("end") == 0
    is_inbound = F.col("end") == 1

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    metrics = {
        "departures": sum_if(is_outbound, "flights"),
        "late_departures": sum_if(is_outbound, "left_late"),
        "cancellations": sum_if(is_outbound, "cancelled_flights"),
        "airlines": F.count_distinct(F.when(is_outbound, F.col("airline"))),
        "destinations": F.count_distinct(
            F.when(is_outbound, F.col("destination_airport"))
        ),
        "cause_minutes": sum_if(is_outbound, "minutes"),
        "arrivals": sum_if(is_inbound, "flights"),
        "late_arrivals": sum_if(is_inbound, "arrived_late"),
    }
    per_airport_df = (
        endpoints_df.unionByName(airport_codes_df, allowMissingColumns=True)
        .filter(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return with_name(per_airport_df, "airport", airports, "airport_name").select(
        "airport", "airport_name", *metrics
    )


def traffic_cube(flights: DataFrame) -> DataFrame:
    """Compute exact counts of flights, late flights, cancellations and distinct routes for all 16 grouping sets.

    `open_filters` is the grouping ID: a bitmask of the rolled-up dimensions (year = 8, month = 4,
    airline = 2, origin = 1) that distinguishes subtotal nulls from nulls in the data.

    A plain cube would replicate every flight 16 times. Instead, flights are pre-aggregated by route,
    month and airline, and only the aggregates are expanded. The route stays in the grouping key until
    the final aggregation, where the row count equals the distinct route count.
    """
    metric_cols = ("flights", "late_flights", "cancelled_flights")
    key_cols = ("open_filters", *MONTHLY_KEY)
    routes_df = flights.groupBy(*MONTHLY_KEY, "destination_airport").agg(
        count_flights(), count_late(), count_cancelled()
    )
    routes_df = routes_df.withColumn("open_filters", F.lit(0))
    for dimension, bit in (("year", 8), ("month", 4), ("airline", 2)):
        routes_df = _expand_rollup_dimension(routes_df, dimension, bit)
    routes_df = routes_df.groupBy(*key_cols, "destination_airport").agg(
        *sum_columns(*metric_cols)
    )
    grouped = _expand_rollup_dimension(routes_df, "origin_airport", 1).groupBy(
        *key_cols
    )
    return grouped.agg(*sum_columns(*metric_cols), F.count("*").alias("unique_routes"))


def _expand_rollup_dimension(df: DataFrame, dimension: str, bit: int) -> DataFrame:
    """Emit each row twice: once unchanged, and once with `dimension` set to null and `bit` added to `open_filters`."""
    expanded_df = df.withColumn("bit", F.explode(F.lit([0, bit])))
    rollup_cols = {
        dimension: F.when(F.col("bit") == 0, F.col(dimension)),
        "open_filters": F.col("open_filters") + F.col("bit"),
    }
    return expanded_df.withColumns(rollup_cols).drop("bit")
