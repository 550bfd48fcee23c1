"""Route network analytics: route catalogues, market shares, competition and network changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.counts import count_flights, sum_columns
from skytally.functions.flights import all_not_null
from skytally.operators.ranking import position
from skytally.schemas import ROUTE_KEY
from skytally.sources.shared import checkpoint


def route_catalogue(flights: DataFrame) -> DataFrame:
    """List each airline's directed routes with flight counts and first and last scheduled departures."""
    return flights.groupBy("airline", *ROUTE_KEY).agg(
        count_flights(),
        F.min("scheduled_departure").alias("first_departure"),
        F.max("scheduled_departure").alias("last_departure"),
    )


def airport_airline_shares(flights: DataFrame) -> DataFrame:
    """Compute each airline's market share and rank by departures per airport and year.

    `concentration` is the airport's Herfindahl index: the sum of the squared shares.
    """
    market_cols = ("origin_airport", "year")
    counts_df = (
        flights.filter(all_not_null((*market_cols, "airline")))
        .groupBy(*market_cols, "airline")
        .agg(count_flights())
    )
    market_window = Window.partitionBy(*market_cols)
    return counts_df.withColumn(
        "share", F.col("flights") / F.sum("flights").over(market_window)
    ).withColumns(
        {
            "position": position(market_cols, F.desc("flights")),
            "concentration": F.sum(F.col("share") * F.col("share")).over(market_window),
        }
    )


def route_overlap(flights: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of directed routes for each airline pair with a shared route.

    To avoid a self-join on route, routes are first counted by the set of airlines that serve them,
    and only the distinct sets are exploded into pairs. A set's size is bounded by the output size,
    since each of its pairs has an output row.
    """
    airline_routes_df = (
        flights.filter(all_not_null(("airline", *ROUTE_KEY)))
        .select("airline", *ROUTE_KEY)
        .distinct()
    )
    airline_sets_df = checkpoint(
        airline_routes_df.groupBy(*ROUTE_KEY)
        .agg(F.array_sort(F.collect_list("airline")).alias("airlines"))
        .groupBy("airlines")
        .agg(F.count("*").alias("shared_routes"))
    )
    exploded_df = airline_sets_df.select(
        "*", F.posexplode("airlines").alias("place", "airline_a")
    )
    route_counts_df = exploded_df.groupBy("airline_a").agg(
        F.sum("shared_routes").alias("routes_a")
    )
    remaining_airlines = F.slice("airlines", F.col("place") + 2, F.size("airlines"))
    pairs_df = exploded_df.withColumn("airline_b", F.explode(remaining_airlines))
    pair_counts_df = pairs_df.groupBy("airline_a", "airline_b").agg(
        *sum_columns("shared_routes")
    )

    shared_routes = F.col("shared_routes")
    overlap = shared_routes / (F.col("routes_a") + F.col("routes_b") - shared_routes)
    return (
        pair_counts_df.join(route_counts_df, "airline_a")
        .join(route_counts_df.toDF("airline_b", "routes_b"), "airline_b")
        .select(
            "airline_a",
            "airline_b",
            "routes_a",
            "routes_b",
            shared_routes,
            overlap.alias("overlap"),
        )
    )


def route_changes(flights: DataFrame) -> DataFrame:
    """Find the routes each airline 'opened' or 'closed' year over year.

    Consecutive years are compared only if both are present in the data. `flights` is the route's
    flight count in whichever of the two years it was active.
    """
    key_cols = ("airline", *ROUTE_KEY)
    yearly_df = checkpoint(
        flights.filter(all_not_null(("year", *key_cols)))
        .groupBy("year", *key_cols)
        .agg(count_flights())
    )
    year = F.col("year").cast("bigint")
    route_window = Window.partitionBy(*key_cols).orderBy("year")

    def get_inactive_year(adjacent_year: Column, nearest_active_year: Column) -> Column:
        return F.when(~nearest_active_year.eqNullSafe(adjacent_year), adjacent_year)

    # A route changed if it is inactive in an adjacent year that has data for other routes.
    inactive_years_df = yearly_df.withColumns(
        {
            "opened": get_inactive_year(year - 1, F.lag(year).over(route_window)),
            "closed": get_inactive_year(year + 1, F.lead(year).over(route_window)),
        }
    ).unpivot(yearly_df.columns, ["opened", "closed"], "change", "idle_year")
    changes_df = inactive_years_df.join(
        yearly_df.select(year.alias("idle_year")).distinct(), "idle_year"
    )
    return changes_df.select(
        F.greatest(year, "idle_year").cast("int").alias("year"),
        *key_cols,
        "change",
        "flights"
    )
