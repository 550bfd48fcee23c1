"""Data quality checks to run on a delivery before it is loaded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.csv_lines import field_count, split_fields
from skytally.functions.text import is_non_empty, is_malformed
from skytally.operators.rejects import has_validation_error, check_cancellation_reason
from skytally.schemas import CAUSES, FLIGHT_COLUMNS
from skytally.sources.line_archive import mark_headers
from skytally.sources.shared import checkpoint


class FatalValueError(ValueError):
    """Raised when a raw value would fail the reports in strict mode."""


def audit_files(lines: DataFrame) -> DataFrame:
    """Check each archived file's header against the expected schema, and its field counts against the header."""
    line_text = F.col("line_text")
    # Pre-aggregate each file, however large, to one row per field count (0 for an empty line).
    width_counts = (
        mark_headers(lines)
        .groupBy(
            "file_name",
            F.when(F.col("is_header"), line_text).alias("header"),
            F.when(line_text == "", 0).otherwise(field_count(line_text)).alias("width"),
        )
        .count()
        .withColumn(
            "header_width",
            F.max(field_count(F.col("header"))).over(Window.partitionBy("file_name")),
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(
            F.when(F.col("header").isNull() & condition, F.col("count")).otherwise(0)
        )

    width = F.col("width")
    header_width = F.col("header_width")
    line_counts = {
        "data_lines": count_lines_where(width > 0),
        "empty_lines": count_lines_where(width == 0),
        "short_lines": count_lines_where((width > 0) & (width < header_width)),
        "long_lines": count_lines_where(width > header_width),
    }
    file_stats = width_counts.groupBy("file_name").agg(
        split_fields(F.max("header")).alias("names"),
        *(count.alias(name) for name, count in line_counts.items()),
    )

    actual_columns = F.col("names")
    expected_columns = F.lit([name.upper() for name in FLIGHT_COLUMNS])
    extra_columns = F.filter(
        actual_columns, lambda name: ~F.array_contains(expected_columns, name)
    )
    return file_stats.select(
        "file_name",
        (actual_columns == expected_columns).alias("standard_header"),
        F.size(F.array_except(expected_columns, actual_columns))
        .cast("bigint")
        .alias("missing_columns"),
        F.size(extra_columns).cast("bigint").alias("extra_columns"),
        *line_counts,
    )


def validate_raw_values(raw_flights: DataFrame, strict: bool = False) -> DataFrame:
    """Return the values that the reports would reject or skip, per `source_file` and column.

    `fatal` counts the `occurrences` that would fail a strict run. A malformed arrival delay is fatal
    only when the departure delay is missing, and malformed delay cause minutes are never fatal.
    If `strict` is set, any fatal value raises `FatalValueError`.
    """
    departure_delay = F.col("departure_delay")
    findings = [
        _build_finding(
            "departure_delay", is_malformed(departure_delay, "int"), F.lit(True)
        ),
        _build_finding(
            "arrival_delay",
            is_malformed(F.col("arrival_delay"), "int"),
            ~is_non_empty(departure_delay),
        ),
        _build_finding(
            "cancellation_reason", check_cancellation_reason().isNotNull(), F.lit(True)
        ),
        *(
            _build_finding(cause, is_malformed(F.col(cause), "double"), F.lit(False))
            for cause in CAUSES
        ),
    ]
    report = (
        raw_flights.filter(has_validation_error(*findings))
        .select("source_file", F.inline(F.array_compact(F.array(*findings))))
        .groupBy("source_file", "column_name", "bad_value")
        .agg(F.count("*").alias("occurrences"), F.count_if("is_fatal").alias("fatal"))
    )
    return _raise_on_fatal_values(checkpoint(report)) if strict else report


def _build_finding(column_name: str, is_invalid: Column, is_fatal: Column) -> Column:
    fields = (
        F.lit(column_name).alias("column_name"),
        F.col(column_name).alias("bad_value"),
        is_fatal.alias("is_fatal"),
    )
    return F.when(is_invalid, F.struct(*fields))


def _raise_on_fatal_values(report: DataFrame) -> DataFrame:
    first_fatal = (
        report.filter(F.col("fatal") > 0)
        .orderBy("source_file", "column_name", "bad_value")
        .first()
    )
    if first_fatal:
        raise FatalValueError(
            f"unreadable {first_fatal.column_name} in {first_fatal.source_file}: {first_fatal.bad_value!r}"
        )
    return report
