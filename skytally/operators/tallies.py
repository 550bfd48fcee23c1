"""Additive flight measures and their aggregations.

The columns in `MEASURES` are first computed per flight. Because they are additive, every aggregate
here gives the same result on flight-level and pre-aggregated rows, so a single scan of the flights
can feed all six reports. Catalyst prunes the measures that an aggregate does not use, along with
their parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.counts import sum_columns
from skytally.functions.flights import (
    CANCELLATION_CATEGORIES,
    is_cancelled,
    is_late,
    is_reason_code,
    reason_initial,
)
from skytally.functions.text import try_parse
from skytally.operators.rejects import (
    effective_delay_text,
    check_delay,
    raise_on_validation_error,
    check_cancellation_reason,
)
from skytally.schemas import CAUSES, MONTHLY_KEY, ROUTE_KEY

CANCELLATION_MEASURES = (
    "cancellations",
    *(f"{name}_cancellations" for name in CANCELLATION_CATEGORIES.values()),
)

# `rated_flights` counts flights with a known delay status; it is the denominator of the delay rate.
MEASURES = ("flights", "rated_flights", "late_flights", *CANCELLATION_MEASURES, *CAUSES)

# The finest grain that any report groups by.
SUMMARY_KEY = (*MONTHLY_KEY, "destination_airport")


def tally_typed(flights: DataFrame) -> DataFrame:
    """Add the measure columns to typed flights.

    A flight is late if its departure or arrival delay is above 0. Any cancellation reason counts
    as a cancellation, but only an exact code match counts toward a category.
    """
    return flights.withColumns(
        {
            "flights": F.lit(1),
            "rated_flights": F.lit(1),
            "late_flights": _one_if(is_late()),
            **_cancellations(is_cancelled(), F.col("cancellation_reason")),
        }
    )


def tally_raw(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Add the measure columns to raw, string-typed flights.

    Lateness is based on the departure delay, and the cancellation category on the first character
    of the reason. A row with an invalid value is excluded from the measures that depend on it or,
    if `strict`, fails any job that evaluates them. Unparseable delay cause minutes are always ignored.
    """
    delay = try_parse(effective_delay_text(), "int")
    reason_code = reason_initial()
    if strict:
        delay = raise_on_validation_error(check_delay(), delay)
        reason_code = raise_on_validation_error(
            check_cancellation_reason(), reason_code
        )
    measures = {
        "flights": F.lit(1),
        "rated_flights": _one_if(F.col("_delay").isNotNull()),
        "late_flights": _one_if(F.col("_delay") > 0),
        **_cancellations(is_reason_code(F.col("_initial")), F.col("_initial")),
        **{cause: try_parse(F.col(cause), "double") for cause in CAUSES},
    }
    return (
        raw.withColumns({"_delay": delay, "_initial": reason_code})
        .withColumns(measures)
        .drop("_delay", "_initial")
    )


def _cancellations(is_cancellation: Column, reason_code: Column) -> dict[str, Column]:
    conditions = (
        is_cancellation,
        *(reason_code == code for code in CANCELLATION_CATEGORIES),
    )
    return {
        name: _one_if(condition)
        for name, condition in zip(CANCELLATION_MEASURES, conditions, strict=True)
    }


def _one_if(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def sum_measures_by(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures per key. Null keys form their own group, and an all-null measure sums to null."""
    return df.groupBy(*keys).agg(*sum_columns(*measures))


def summarize(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate measures by month, airline and route, so the row count does not scale with flight volume."""
    return sum_measures_by(df, (*SUMMARY_KEY, *extra_keys), MEASURES)


def compute_delay_rates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `late_flights`, `rated_flights` and their ratio `delay_rate` for each key with a rated flight."""
    counts = sum_measures_by(df, keys, ("late_flights", "rated_flights")).filter(
        F.col("rated_flights") > 0
    )
    return counts.withColumn(
        "delay_rate", F.try_divide("late_flights", "rated_flights")
    )


def count_late_flights_by(
    df: DataFrame, keys: Sequence[str], keep_zeros: bool
) -> DataFrame:
    """Count `late_flights` per key, dropping keys with none unless `keep_zeros` is set."""
    return _sum_counts(df, keys, ("late_flights",), keep_zeros)


def count_cancellations_by(
    df: DataFrame, keys: Sequence[str], keep_zeros: bool
) -> DataFrame:
    """Count total and per-category cancellations per key, dropping keys with none unless `keep_zeros` is set."""
    if not keep_zeros and "cancellation_reason" in df.columns:
        df = df.filter(is_cancelled())
    return _sum_counts(df, keys, CANCELLATION_MEASURES, keep_zeros)


def _sum_counts(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], keep_zeros: bool
) -> DataFrame:
    counts = sum_measures_by(df, keys, measures)
    return counts if keep_zeros else counts.filter(F.col(measures[0]) > 0)


def count_unique_routes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact distinct route count per key as `unique_routes`.

    Unlike `count_distinct`, this includes routes with a null origin or destination. The first
    shuffle key includes the full route, which avoids skew from large airlines.
    """
    return (
        df.select(*keys, *ROUTE_KEY)
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("unique_routes"))
    )
