"""Strict parsers for string columns.

Spark's casts are lenient: they accept ' 7' as an integer, 'NaN' as a number and a bare date as a
timestamp. These parsers validate the format first and return null for invalid input, whether or
not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPE_PATTERNS = {
    "double": r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def is_non_empty(text: Column) -> Column:
    """True if the string is neither null nor empty. Never null."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def try_parse(text: Column, data_type: str) -> Column:
    """Parse a string as int, bigint, double or timestamp_ntz, returning null if it is missing or invalid.

    Integers are an optional sign followed by ASCII digits, within the range of the type. Doubles may
    also have a fractional part and surrounding spaces. Timestamps must be valid and formatted like
    '2015-03-09 17:05:00'.
    """
    if data_type in ("int", "bigint"):
        # The cast is only lenient about surrounding whitespace, and checking both ends is cheaper than a regex.
        is_well_formed = text.between("+", ":") & F.substring(text, -1, 1).between(
            "0", "9"
        )
    else:
        is_well_formed = text.rlike(_TYPE_PATTERNS[data_type])
    return F.when(is_well_formed, text.try_cast(data_type))


def is_malformed(text: Column, data_type: str) -> Column:
    """True if `try_parse` rejects a non-empty string. Null and empty values are not malformed."""
    return is_non_empty(text) & try_parse(text, data_type).isNull()
