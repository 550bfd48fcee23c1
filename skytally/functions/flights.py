"""Column expressions that define late, cancelled and operated flights for typed rows."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.text import is_non_empty
from skytally.functions.times import minutes
from skytally.schemas import CAUSES

# Cancellation reason code -> category.
CANCELLATION_CATEGORIES = {
    "A": "carrier",
    "B": "weather",
    "C": "national_air_system",
    "D": "security",
}

# Minimum time a passenger needs to connect between flights.
MIN_CONNECTION_MINUTES = 45


def all_not_null(columns: Iterable[str]) -> Column:
    """True if none of the columns is null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_late() -> Column:
    """True if the flight departed or arrived late, with no grace period. Never null."""
    return F.greatest("departure_delay", "arrival_delay", F.lit(0)) > 0


def is_late_departure_first() -> Column:
    """True if the flight departed late, falling back to the arrival delay if the departure delay is null."""
    return F.coalesce("departure_delay", "arrival_delay", F.lit(0)) > 0


def is_cancelled() -> Column:
    """True if the flight has a non-empty cancellation reason, even an unrecognized one. Never null."""
    return is_non_empty(F.col("cancellation_reason"))


def is_operated() -> Column:
    """True if the flight was not cancelled, connects two different airports and has a valid schedule."""
    has_valid_schedule = F.col("scheduled_departure").isNotNull() & (
        F.col("scheduled_time") > 0
    )
    return (
        has_valid_schedule
        & (F.col("origin_airport") != F.col("destination_airport"))
        & ~is_cancelled()
    )


def scheduled_arrival() -> Column:
    """Return the scheduled arrival timestamp."""
    return F.col("scheduled_departure") + minutes(F.col("scheduled_time"))


def reason_initial() -> Column:
    """Return the first character of the cancellation reason."""
    return F.substring("cancellation_reason", 1, 1)


def is_reason_code(code: Column) -> Column:
    """True if the value exactly matches a cancellation reason code."""
    return code.isin(*CANCELLATION_CATEGORIES)


def cancellation_category(code: Column) -> Column:
    """Map a reason code to its category, or 'unknown'. The code is not trimmed or case-folded."""
    cases = (
        F.when(code == reason_code, category)
        for reason_code, category in CANCELLATION_CATEGORIES.items()
    )
    return F.coalesce(*cases, F.lit("unknown"))


def cause_minutes() -> Column:
    """Sum the row's five delay cause columns, treating nulls as 0."""
    return reduce(operator.add, (F.coalesce(cause, F.lit(0.0)) for cause in CAUSES))
