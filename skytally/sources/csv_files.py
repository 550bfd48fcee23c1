"""Readers for CSV files with a header. Values are read as strings, with no trimming, casting or schema inference."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from skytally.functions.csv_lines import split_fields
from skytally.operators.joins import broadcast_if_small
from skytally.schemas import to_ddl
from skytally.session import clone_session
from skytally.sources.shared import checkpoint

# Read each file in its own task, without splitting it.
_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "256g",
    "spark.sql.files.openCostInBytes": "256g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def read_csv(spark: SparkSession, pattern: str, **options: str) -> DataFrame:
    """Read CSV files that share a header. A mismatched header fails the job instead of being misread.

    Quoted values may contain line breaks, so each file is read by a single task. If none do, pass
    `multiLine="false"` to let Spark split large files.
    """
    return (
        _create_csv_reader(spark)
        .options(enforceSchema=False, multiLine=True)
        .options(**options)
        .csv(pattern)
    )


def read_lookup_csv(spark: SparkSession, path: str, name_column: str) -> DataFrame:
    """Read a lookup CSV with the columns IATA_CODE and `name_column` as (`line_no`, `iata_code`, `name_column`).

    Lines are numbered in file order unless there is a LINE_NO column, which is required if the lookup
    spans multiple files. An empty field is read as null, and a quoted empty field as an empty string.
    """
    df = read_csv(spark, path, nullValue="\0")
    if "LINE_NO" not in df.columns and len(df.inputFiles()) > 1:
        raise ValueError(
            f"the lookup {path} has several files, so its lines need a LINE_NO to put them in order"
        )
    line_no = (
        F.col("LINE_NO").cast("bigint")
        if "LINE_NO" in df.columns
        else F.monotonically_increasing_id()
    )
    return df.select(line_no, "IATA_CODE", name_column.upper()).toDF(
        "line_no", "iata_code", name_column
    )


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def base_name(path: Column) -> Column:
    """Return the decoded last segment of a file URI."""
    return decode_path(F.substring_index(path, "/", -1))


def read_csv_by_header(
    spark: SparkSession,
    pattern: str,
    columns: Sequence[str],
    name_of: Callable[[Column], Column] = base_name,
) -> DataFrame:
    """Read CSV files with different headers into one DataFrame of `file_name` and `columns`.

    Each column maps to the first field with its upper-case name in the file's own header, and is null
    if that field is empty or missing. Other fields and blank lines are dropped.
    `name_of` derives `file_name` from the file URI. The job fails if a header is not valid UTF-8 text,
    or if rows come from a file whose header was not read.

    Spark's reader applies one column order to all files. Fields are therefore parsed by position, in a
    single splittable scan regardless of the number of layouts, and selected by joining to each file's
    layout. Spark's warnings that the headers don't match the positional schema are expected.
    """
    headers_df = _read_first_lines(spark, pattern).select(
        "path",
        name_of(F.col("path")).alias("file_name"),
        split_fields(F.col("line")).alias("names"),
    )
    index_exprs = (
        f"int(array_position(names, '{name.upper()}')) - 1 AS at_{name}"
        for name in columns
    )
    layouts_df = checkpoint(headers_df.selectExpr("path", "file_name", *index_exprs))
    max_index = layouts_df.agg(
        F.greatest(F.lit(0), *(F.max(f"at_{name}") for name in columns))
    ).first()[0]
    fields = [f"field_{index}" for index in range(max_index + 1)]

    # With an unused column to prune, the parser pads short lines instead of handling an exception for each.
    raw_df = (
        _create_csv_reader(spark)
        .schema(to_ddl(dict.fromkeys([*fields, "unused"], "string")))
        .csv(pattern)
    )
    records_df = raw_df.select(
        F.col("_metadata.file_path").alias("path"), F.array(*fields).alias("fields")
    )
    joined_df = records_df.join(
        broadcast_if_small(layouts_df).withColumn("has_header", F.lit(True)),
        "path",
        "left",
    )
    output_columns = {"file_name": F.col("file_name")} | {
        name: F.get("fields", f"at_{name}") for name in columns
    }

    # Guard every column as well, because Spark may evaluate a caller's filter before this one.
    header_check = F.coalesce(
        "has_header",
        F.raise_error(F.format_string("the header of %s was not read", "path")),
    )
    return joined_df.filter(header_check).select(
        *(
            F.when(header_check, value).alias(name)
            for name, value in output_columns.items()
        )
    )


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    return _create_reader(spark).options(header=True, inferSchema=False, escape='"')


def _read_first_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` and first non-blank `line` of every file that has one.

    Files are opened by Spark's own reader, with its codecs and credentials, and closed after that line.
    If multiple files still share a task, e.g. on a platform with a fixed split size, the skipped
    files are read to the end of their first block as a fallback.
    """
    line = F.col("value")
    path = F.col("_metadata.file_path")
    lines_df = _create_reader(clone_session(spark, _FILE_PER_TASK)).text(pattern)
    first_block_df = lines_df.filter(
        (F.col("_metadata.file_block_start") == 0) & line.rlike(r"[^\x00- ]")
    )
    first_block_df = first_block_df.select(path.alias("path"), line)
    first_lines_df = checkpoint(_take_first_per_partition(first_block_df))
    if first_lines_df.count() < len(lines_df.inputFiles()):
        found_paths = [row.path for row in first_lines_df.select("path").collect()]
        remaining_df = first_block_df.filter(
            ~F.col("path").isin(found_paths)
        ).withColumn("order", F.monotonically_increasing_id())
        first_lines_df = first_lines_df.union(
            remaining_df.groupBy("path").agg(F.min_by(line, "order"))
        )
    error = F.raise_error(F.format_string("the header of %s is not UTF-8 text", "path"))
    validated_line = F.when(
        F.is_valid_utf8(line) & ~line.contains("\0"), line
    ).otherwise(error)
    return first_lines_df.select("path", validated_line.alias("line"))


def _take_first_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition, using the LocalLimit below a GlobalLimit. Spark has no API for this."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )
