"""Common aggregate expressions for typed flights, with standard column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.flights import is_cancelled, is_late


def count_flights() -> Column:
    """Count all rows as `flights`, including duplicates and cancellations."""
    return F.count("*").alias("flights")


def count_late() -> Column:
    """Count flights that departed or arrived late as `late_flights`."""
    return F.count_if(is_late()).alias("late_flights")


def count_cancelled(alias: str = "cancelled_flights") -> Column:
    """Count rows with a cancellation reason."""
    return F.count_if(is_cancelled()).alias(alias)


def sum_columns(*columns: str) -> list[Column]:
    """Sum partial aggregates, preserving each column's name."""
    return [F.sum(name).alias(name) for name in columns]
