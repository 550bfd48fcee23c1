"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_YEAR_RANGE = (1970, 2069)


def timestamp_literal(value: str) -> Column:
    """Create a TIMESTAMP_NTZ literal from a string such as '2015-03-09' or '2015-03-09 17:05:00'."""
    return F.lit(value).cast("timestamp_ntz")


def minutes(amount: Column | int) -> Column:
    """Return an interval of `amount` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * amount


def hours_interval(amount: int) -> Column:
    """Return an interval of `amount` hours."""
    return minutes(60 * amount)


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01 in wall-clock time, with no daylight saving adjustment."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def period_label(year: Column, month: Column, *extra_parts: Column) -> Column:
    """Build a partition label such as '2015-3'. Null and out-of-range periods are labelled 'unknown'."""
    is_valid = year.between(*_VALID_YEAR_RANGE) & month.between(1, 12)
    return F.when(is_valid, F.concat_ws("-", year, month, *extra_parts)).otherwise(
        "unknown"
    )


def month_label(time_col: str) -> Column:
    """Return the monthly `period_label` of a date or timestamp column."""
    return period_label(F.year(time_col), F.month(time_col))


def date_label(time_col: str) -> Column:
    """Like `month_label`, but at day granularity, such as '2015-3-9'."""
    return period_label(F.year(time_col), F.month(time_col), F.day(time_col))
