"""Expressions for parsing a CSV line: comma-delimited, double-quoted, with quotes escaped by doubling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"[^"]*+"'


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones, without splitting it."""
    without_quoted_text = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_PATTERN, "")
    ).otherwise(line)
    return (
        F.octet_length(without_quoted_text)
        - F.octet_length(F.replace(without_quoted_text, F.lit(",")))
        + 1
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"((?:{_QUOTED_PATTERN}|[^,])*+),")
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    return F.replace(unquoted, F.lit('""'), F.lit('"'))
