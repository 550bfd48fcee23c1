"""Data quality audits of the typed flights table. Each needs one scan and one aggregation."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.counts import count_flights
from skytally.functions.flights import (
    cause_minutes,
    is_cancelled,
    is_late,
    is_late_departure_first,
    is_reason_code,
    reason_initial,
)
from skytally.functions.text import is_non_empty
from skytally.schemas import CAUSES, ROUTE_KEY

# Delay cause minutes may be fractional, while the arrival delay is in whole minutes.
CAUSE_TOLERANCE = 0.5

# Days after month end at which completeness is measured.
LAG_DAYS = (1, 7, 30, 90)


def reconcile_rules(flights: DataFrame) -> DataFrame:
    """Compare the results of the raw and warehouse rules per airline and year.

    `disputed_share` is the share of flights that departed on time and arrived late. Cancellation
    reasons are split into exact codes, values that only the raw rules classify (by first character),
    and unknown values.
    """
    late_either_count = F.count_if(is_late())
    late_departure_first_count = F.count_if(is_late_departure_first())
    exact_count = F.count_if(is_reason_code(F.col("cancellation_reason")))
    classified_count = F.count_if(is_reason_code(reason_initial()))
    return flights.groupBy("airline", "year").agg(
        count_flights(),
        late_either_count.alias("late_either"),
        late_departure_first_count.alias("late_departure_first"),
        ((late_either_count - late_departure_first_count) / F.count("*")).alias(
            "disputed_share"
        ),
        exact_count.alias("reasons_exact"),
        (classified_count - exact_count).alias("reasons_by_initial"),
        (F.count_if(is_cancelled()) - classified_count).alias("reasons_unknown"),
    )


def build_consistency_checks() -> dict[str, Column]:
    """Return named, non-null predicates that flag rows with inconsistent values or missing grouping keys."""
    year = F.col("year")
    month = F.col("month")
    arrival_delay = F.col("arrival_delay")
    period_mismatch = (year != F.year("scheduled_departure")) | (
        month != F.month("scheduled_departure")
    )
    delay_mismatch = arrival_delay.isNull() | (
        F.abs(arrival_delay - cause_minutes()) > CAUSE_TOLERANCE
    )
    checks = {
        "missing_codes": ~reduce(
            operator.and_,
            (is_non_empty(F.col(column)) for column in ("airline", *ROUTE_KEY)),
        ),
        "bad_period": year.isNull()
        | month.isNull()
        | ~month.between(1, 12)
        | period_mismatch,
        "cancelled_but_arrived": is_cancelled() & arrival_delay.isNotNull(),
        "negative_cause": F.least(*CAUSES) < 0,
        "causes_mismatch": F.coalesce(*CAUSES).isNotNull() & delay_mismatch,
    }
    return {name: check.eqNullSafe(True) for name, check in checks.items()}


def audit_consistency(flights: DataFrame) -> DataFrame:
    """Count the rows that fail each check in `build_consistency_checks`, and the `clean` rows, per airline."""
    checks = build_consistency_checks()
    is_clean = ~reduce(operator.or_, map(F.col, checks))
    failure_counts = (F.count_if(name).alias(name) for name in checks)
    return (
        flights.withColumns(checks)
        .groupBy("airline")
        .agg(count_flights(), *failure_counts, F.count_if(is_clean).alias("clean"))
    )


def compute_reporting_lag(flights: DataFrame) -> DataFrame:
    """Measure data completeness after month end, per month of scheduled departure.

    `loaded_by_day_N` is the share of the month's rows loaded within N days of month end, and
    `days_until_complete` is the number of days from month end until the last row was loaded.
    """
    month_end = F.last_day("scheduled_departure")
    with_lag = flights.filter(month_end.isNotNull()).withColumn(
        "lag", F.datediff("loaded_at", month_end)
    )
    shares = (
        (F.count_if(F.col("lag") <= days) / F.count("*")).alias(f"loaded_by_day_{days}")
        for days in LAG_DAYS
    )
    return with_lag.groupBy(
        F.year(month_end).alias("year"), F.month(month_end).alias("month")
    ).agg(
        count_flights(),
        *shares,
        F.greatest(F.max("lag"), F.lit(0)).alias("days_until_complete"),
    )
