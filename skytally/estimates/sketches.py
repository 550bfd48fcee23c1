"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of input size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.counts import count_flights, sum_columns
from skytally.functions.flights import all_not_null
from skytally.schemas import ROUTE_KEY

# HyperLogLog with 2^14 registers: at most 16 KiB, and a standard error of 0.8 percent.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Routes are hash-partitioned across this many frequent-item sketches, so no single task merges them all.
ROUTE_SHARDS = 32


def _route_hash() -> Column:
    # xxhash64 skips nulls, so without the null flag (null, A) would collide with (A, null).
    return F.xxhash64(F.col("origin_airport").isNull(), *ROUTE_KEY)


def approx_unique_routes(flights: DataFrame) -> DataFrame:
    """Return each airline's exact `flights` count and estimated distinct routes, including null endpoints."""
    route_count = F.hll_sketch_estimate(F.hll_sketch_agg(_route_hash(), HLL_PRECISION))
    return flights.groupBy("airline").agg(
        count_flights(), route_count.alias("approx_routes")
    )


def build_monthly_sketches(flights: DataFrame) -> DataFrame:
    """Count `flights` and build `routes` and `aircraft` HLL sketches per non-null airline, year and month."""
    group_cols = ("airline", "year", "month")
    # Hash the tail number because the sketch ignores empty strings.
    aircraft_hash = F.when(F.col("tail_number").isNotNull(), F.xxhash64("tail_number"))
    return (
        flights.filter(all_not_null(group_cols))
        .groupBy(*group_cols)
        .agg(
            count_flights(),
            F.hll_sketch_agg(_route_hash(), HLL_PRECISION).alias("routes"),
            F.hll_sketch_agg(aircraft_hash, HLL_PRECISION).alias("aircraft"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up `build_monthly_sketches` output to 'month', 'year' (per airline) and 'network' (per year) levels.

    A route or aircraft that appears in multiple months or airlines is counted once.
    """
    level = (
        F.when(F.grouping("airline") == 1, "network")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    route_count, aircraft_count = (
        F.hll_sketch_estimate(F.hll_union_agg(name)) for name in ("routes", "aircraft")
    )
    grouping_sets = [("airline", "year", "month"), ("airline", "year"), ("year",)]
    return (
        sketches.groupingSets(grouping_sets, "airline", "year", "month")
        .agg(
            level.alias("level"),
            *sum_columns("flights"),
            route_count.alias("approx_routes"),
            aircraft_count.alias("approx_aircraft"),
        )
        .select(
            "level",
            "airline",
            "year",
            "month",
            "flights",
            "approx_routes",
            "approx_aircraft",
        )
    )


def approx_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay per origin. Each is an observed value, not interpolated."""
    quantiles = F.percentile_approx(
        "departure_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    percentiles = (
        quantiles[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    )
    return (
        flights.filter(all_not_null(["departure_delay"]))
        .groupBy("origin_airport")
        .agg(count_flights(), *percentiles)
    )


def approx_busiest_routes(flights: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find routes with at least `min_share` of the N flights with non-null endpoints, and estimate their counts.

    A Misra-Gries sketch that tracks k items has a count error of at most 3.5 N / k. Here that is 10%
    of the threshold, so every route above the threshold is returned, and none more than 20% below it.
    """
    max_items_tracked = math.ceil(35 / min_share)
    # The sketch takes one string per item. Prefixing the origin's length makes the encoding unambiguous.
    encoded_route = F.concat(
        F.length("origin_airport").cast("string"), F.lit(":"), *ROUTE_KEY
    )
    shards = (
        flights.filter(all_not_null(ROUTE_KEY))
        .select(encoded_route.alias("item"))
        .groupBy(F.pmod(F.hash("item"), F.lit(ROUTE_SHARDS)))
        .agg(
            count_flights(),
            F.expr(
                f"approx_top_k(item, {math.ceil(2 / min_share)}, {max_items_tracked})"
            ).alias("top"),
        )
    )
    with_total = shards.withColumn("total", F.sum("flights").over(Window.partitionBy()))
    candidates = with_total.select("total", F.inline("top"))

    length_prefix = F.substring_index("item", ":", 1)
    origin_start = F.length(length_prefix) + 2
    origin_length = length_prefix.cast("int")
    return candidates.filter(
        F.col("count") >= F.col("total") * (0.9 * min_share)
    ).select(
        F.substr("item", origin_start, origin_length).alias("origin_airport"),
        F.substr("item", origin_start + origin_length).alias("destination_airport"),
        F.col("count").alias("approx_flights"),
    )
