"""Topology of the route network between airports in the lookup table.

Flights are aggregated to routes in a single pass; the iterative algorithms run on the routes only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import all_not_null
from skytally.operators.graphs import connected_components, pagerank, shortest_paths
from skytally.operators.lookups import filter_by_lookup
from skytally.schemas import ROUTE_KEY


def route_edges(flights: DataFrame, airports: DataFrame, *group_cols: str) -> DataFrame:
    """Build `source` to `target` edges between distinct airports in the lookup, with flight count as `weight`."""
    valid_flights = flights.filter(
        all_not_null((*group_cols, *ROUTE_KEY))
        & (F.col("origin_airport") != F.col("destination_airport"))
    )
    routes = (
        valid_flights.groupBy(*group_cols, *ROUTE_KEY)
        .count()
        .toDF(*group_cols, "source", "target", "weight")
    )
    return filter_by_lookup(
        filter_by_lookup(routes, "source", airports), "target", airports
    )


def airport_pagerank(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the PageRank `score` of each `airport` across all airlines, weighted by flight count."""
    return pagerank(route_edges(flights, airports)).withColumnRenamed("node", "airport")


def airline_network_components(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Assign each `airport` to a connected component of the airline's route network, per airline and year.

    A `component` is identified by its smallest airport code.
    """
    group_cols = ("airline", "year")
    components = connected_components(
        route_edges(flights, airports, *group_cols), group_cols
    )
    component_size = F.count("*").over(Window.partitionBy(*group_cols, "component"))
    return components.withColumnRenamed("node", "airport").withColumn(
        "component_size", component_size
    )


def fewest_legs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the minimum number of `legs` from each airport to every other reachable one, per airline."""
    return shortest_paths(route_edges(flights, airports, "airline"), ["airline"]).toDF(
        "airline", *ROUTE_KEY, "legs"
    )
