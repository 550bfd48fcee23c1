"""Row-level flight extracts. None of them shuffles the flights table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import (
    cancellation_category,
    is_cancelled,
    is_late,
    is_late_departure_first,
    reason_initial,
)
from skytally.operators.lookups import with_name
from skytally.schemas import FLIGHT_KEY, ROUTE_KEY


def flights_with_names(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Enrich flights with airline and origin airport names, returning one row per input row."""
    with_airline_df = with_name(
        flights.select(*FLIGHT_KEY, *ROUTE_KEY), "airline", airlines, "airline_name"
    )
    return with_name(with_airline_df, "origin_airport", airports, "origin_name")


def late_flights(flights: DataFrame, year: int) -> DataFrame:
    """Return the late flights in `year`; `late_departure_first` is false for those that departed on time."""
    return flights.filter((F.col("year") == year) & is_late()).select(
        *FLIGHT_KEY,
        *ROUTE_KEY,
        "departure_delay",
        "arrival_delay",
        is_late_departure_first().alias("late_departure_first"),
    )


def cancelled_flights(flights: DataFrame) -> DataFrame:
    """Return cancelled flights, categorized both by the reason's first character and by its full value."""
    return flights.filter(is_cancelled()).select(
        *FLIGHT_KEY,
        "origin_airport",
        "cancellation_reason",
        cancellation_category(reason_initial()).alias("category_by_initial"),
        cancellation_category(F.col("cancellation_reason")).alias("category_exact"),
    )
