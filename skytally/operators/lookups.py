"""Resolve airline and airport codes to names.

A lookup table has an `iata_code`, a name column (`airline` or `airport`) and, where line order
matters, a `line_no`. Codes are not guaranteed to be unique.

The joins have no broadcast hint: Spark broadcasts a lookup table if its file size is below
`spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder name for codes that are missing from the lookup table.
UNKNOWN_CODE_NAME = "Invalid IATA Code"


def get_name_column(lookup: DataFrame) -> Column:
    """Return the lookup table's name column."""
    return F.col(
        "airline" if "airline" in map(str.lower, lookup.columns) else "airport"
    )


def normalize_lookup(lookup: DataFrame) -> DataFrame:
    """Project either lookup table to a common schema: `line_no`, `iata_code`, `name`."""
    return lookup.select("line_no", "iata_code", get_name_column(lookup).alias("name"))


def get_latest_names(lookup: DataFrame) -> DataFrame:
    """Deduplicate by `iata_code`, keeping the `name` with the highest `line_no`, even if it is null."""
    return (
        normalize_lookup(lookup)
        .groupBy("iata_code")
        .agg(F.max_by("name", "line_no").alias("name"))
    )


def with_name(rows: DataFrame, code: str, lookup: DataFrame, name: str) -> DataFrame:
    """Add the code's name as column `name`, preserving the row count.

    The join is null-safe. A code missing from the lookup resolves to `UNKNOWN_CODE_NAME`, whereas a
    matched code with a null name resolves to null.
    """
    entries = get_latest_names(lookup).select(
        F.struct("iata_code", "name").alias("_entry")
    )
    joined = rows.join(
        entries, F.col(code).eqNullSafe(F.col("_entry.iata_code")), "left"
    )
    resolved_name = F.when(F.col("_entry").isNull(), UNKNOWN_CODE_NAME).otherwise(
        F.col("_entry.name")
    )
    return joined.select(*rows.columns, resolved_name.alias(name))


def join_names(rows: DataFrame, code: str, lookup: DataFrame, name: str) -> DataFrame:
    """Add the code's name with an inner join: unmatched rows are dropped and duplicate lookup codes fan out."""
    entries = lookup.select(
        F.col("iata_code").alias(code), get_name_column(lookup).alias(name)
    )
    return rows.join(entries, code).select(*rows.columns, name)


def filter_by_lookup(rows: DataFrame, code: str, lookup: DataFrame) -> DataFrame:
    """Keep rows whose code is non-null and in the lookup table, using a semi join to avoid fan-out."""
    return rows.join(
        lookup.select(F.col("iata_code").alias(code)), code, "semi"
    ).select(*rows.columns)
