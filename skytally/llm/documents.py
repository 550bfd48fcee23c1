"""Helpers for the documents table: readers, text expressions, and keys for joining results back to its rows."""

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.tables import table_path

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Names of the columns returned by `key_columns`.
KEY = ("id", "tag")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`: `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled `doc_id`, with `good` true if all of its labels are positive. Nulls are ignored."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    valid_labels = labels.select(
        doc_id().alias("doc_id"), (F.col("quality").cast("int") == 1).alias("good")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.bool_and("good").alias("good"))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long")


def text() -> Column:
    """Return the `text` column, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text())


def find_all(value: Column, pattern: str) -> Column:
    """Return an array of the leftmost non-overlapping matches of `pattern`."""
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def lower_ascii(value: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def key_columns() -> list[Column]:
    """Return a composite key of two non-null longs that identifies a document even if `doc_id` is null or duplicated.

    The tag uses a full 64-bit hash because millions of different texts may share one placeholder id.
    """
    return [
        F.coalesce(doc_id(), F.xxhash64(text())).alias("id"),
        F.xxhash64(F.lit("tag"), text()).alias("tag"),
    ]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    docs: DataFrame,
    value: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from an expensive `value` expression, evaluating it only once per row."""
    temp_col = unused_column_name(docs, "_value")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_document_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    also_by: Sequence[Column] = (),
) -> DataFrame:
    """Left join `attributes` to `docs` and add the columns that `build_columns` derives from them.

    `build_columns` receives the matching row as a struct, or null if there is no match. `attributes`
    must be unique on the join key, which is `KEY` plus the named columns in `also_by`.
    """
    key_col = unused_column_name(docs, "_key")
    attributes_col = unused_column_name(docs, "_found")
    join_keys = [*key_columns(), *also_by]
    key_names = docs.select(*join_keys).columns
    value_names = [name for name in attributes.columns if name not in key_names]
    packed = attributes.select(
        F.struct(*key_names).alias(key_col),
        F.struct(*value_names).alias(attributes_col),
    )
    joined = docs.withColumn(key_col, F.struct(*join_keys)).join(
        packed, key_col, "left"
    )
    return joined.withColumns(dict(build_columns(F.col(attributes_col)))).drop(
        key_col, attributes_col
    )


def deduplicate_by(df: DataFrame, group_key: Column) -> DataFrame:
    """Deterministically keep one row per `group_key`. Partial aggregation reduces the rows before the shuffle."""
    row = F.struct("*")
    packed = df.select(
        group_key.alias("group"),
        row.alias("row"),
        F.sha1(F.to_json(row)).alias("order"),
    )
    return (
        packed.groupBy("group")
        .agg(F.min_by("row", "order").alias("row"))
        .select("row.*")
    )
