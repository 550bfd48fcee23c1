"""Same-day reachability from the busiest hub, based on the timetable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import (
    MIN_CONNECTION_MINUTES,
    is_operated,
    scheduled_arrival,
)
from skytally.functions.times import minutes
from skytally.operators.joins import broadcast_if_small
from skytally.sources.shared import checkpoint, keep_as_table

_STOP_KEY = ["travel_date", "airport"]


def same_day_reach(flights: DataFrame) -> DataFrame:
    """Return every `airport` reachable from the hub per `travel_date`, with its `earliest_arrival`.

    The hub is the origin with the most operated flights. An itinerary is any number of flights that
    depart on the same date, with a minimum connection time of 45 minutes. Cancelled flights are
    excluded and delays are ignored.

    All dates are searched together. Each iteration expands only the frontier (airports whose arrival
    time just improved) and stores one time per date and airport rather than full itineraries.
    """
    timetable = _build_timetable(flights)
    busiest_row = (
        timetable.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
    )
    hub = busiest_row.origin if busiest_row else None
    earliest_arrival = F.min("lands").alias("earliest_arrival")

    reached = checkpoint(
        timetable.filter(F.col("origin") == hub)
        .groupBy(*_STOP_KEY)
        .agg(earliest_arrival)
    )
    connections = keep_as_table(_prune_connections(timetable, hub, reached))
    frontier = reached
    while not frontier.isEmpty():
        earliest_departure = F.col("earliest_arrival") + minutes(MIN_CONNECTION_MINUTES)
        origins = frontier.select(
            "travel_date",
            F.col("airport").alias("origin"),
            earliest_departure.alias("ready"),
        )
        candidates = connections.join(
            broadcast_if_small(origins), ["travel_date", "origin"]
        )
        new_arrivals = candidates.filter(F.col("departs") >= F.col("ready")).select(
            *_STOP_KEY, "lands"
        )
        previous_arrivals = reached.selectExpr(
            *_STOP_KEY, "earliest_arrival AS lands", "earliest_arrival AS old"
        )
        arrivals = previous_arrivals.unionByName(new_arrivals, allowMissingColumns=True)
        reached = checkpoint(
            arrivals.groupBy(*_STOP_KEY).agg(
                earliest_arrival, F.min("old").alias("old")
            )
        )
        frontier = reached.filter(~F.col("earliest_arrival").eqNullSafe(F.col("old")))
    return reached.select(*_STOP_KEY, "earliest_arrival")


def _build_timetable(flights: DataFrame) -> DataFrame:
    return flights.filter(is_operated()).select(
        F.to_date("scheduled_departure").alias("travel_date"),
        F.col("origin_airport").alias("origin"),
        F.col("destination_airport").alias("airport"),
        F.col("scheduled_departure").alias("departs"),
        scheduled_arrival().alias("lands"),
    )


def _prune_connections(
    timetable: DataFrame, hub: str | None, direct_arrivals: DataFrame
) -> DataFrame:
    """Return deduplicated non-hub flights that arrive before any direct flight from the hub.

    No other flight can improve an arrival time. The denser the timetable, the fewer flights remain.
    """
    non_hub_flights = timetable.filter(
        (F.col("origin") != hub) & (F.col("airport") != hub)
    )
    improves_arrival = F.col("earliest_arrival").isNull() | (
        F.col("lands") < F.col("earliest_arrival")
    )
    candidates = non_hub_flights.join(
        broadcast_if_small(direct_arrivals), _STOP_KEY, "left"
    ).filter(improves_arrival)
    return candidates.groupBy(*_STOP_KEY, "origin", "departs").agg(
        F.min("lands").alias("lands")
    )
