"""Validation of raw rows, with the reason for each rejection.

Reports on raw text determine lateness from a single delay column and classify a cancellation by the
first character of its reason. A row is rejected if that value is invalid; malformed values in columns
that the report does not use are ignored.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import is_cancelled, is_reason_code, reason_initial
from skytally.functions.text import empty_to_null, is_non_empty, try_parse


def effective_delay_text() -> Column:
    """Return the raw departure delay, falling back to the arrival delay and then '0' if null or empty."""
    departure_delay = F.col("departure_delay")
    arrival_delay = F.col("arrival_delay")
    return F.coalesce(
        empty_to_null(departure_delay), empty_to_null(arrival_delay), F.lit("0")
    )


def check_delay() -> Column:
    """Return a (`bad_column`, `bad_value`) struct if the effective delay is not a 32-bit integer, else null."""
    delay_text = effective_delay_text()
    column_name = F.when(
        is_non_empty(F.col("departure_delay")), "departure_delay"
    ).otherwise("arrival_delay")
    return _build_validation_error(
        try_parse(delay_text, "int").isNull(), column_name, delay_text
    )


def check_cancellation_reason() -> Column:
    """Return a (`bad_column`, `bad_value`) struct if a cancellation's reason starts with an unknown code, else null."""
    has_unknown_reason = is_cancelled() & ~is_reason_code(reason_initial())
    return _build_validation_error(
        has_unknown_reason, F.lit("cancellation_reason"), F.col("cancellation_reason")
    )


def _build_validation_error(
    condition: Column, column_name: Column, value: Column
) -> Column:
    return F.when(
        condition, F.struct(column_name.alias("bad_column"), value.alias("bad_value"))
    )


def has_validation_error(*errors: Column) -> Column:
    """Return a predicate that is true if the row has any of the validation errors."""
    return reduce(operator.or_, (error.isNotNull() for error in errors))


def raise_on_validation_error(error: Column, value: Column) -> Column:
    """Return `value`, or fail the job with the invalid column and value if `error` is not null."""
    message = F.format_string(
        "unreadable %s: '%s'", error["bad_column"], error["bad_value"]
    )
    return F.when(error.isNull(), value).otherwise(F.raise_error(message))


def get_rejected_rows(raw_df: DataFrame, *errors: Column) -> DataFrame:
    """Return each invalid row once per error, with its original columns plus `bad_column` and `bad_value`."""
    return raw_df.filter(has_validation_error(*errors)).select(
        "*", F.inline(F.array_compact(F.array(*errors)))
    )
