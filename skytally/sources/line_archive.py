"""Source CSV files archived line by line as (`file_name`, `line_no`, `line_text`).

The line with the lowest `line_no` in each file is its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import broadcast_if_small
from skytally.sources.csv_files import decode_path
from skytally.sources.shared import checkpoint

# Target part size as a fraction of the total line count, clamped to the bounds below.
_LINE_FRACTION_PER_PART = 1 / 32
MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 1_000_000


def mark_headers(lines_df: DataFrame) -> DataFrame:
    """Add `is_header` and `file_lines` (the file's line count) without sorting any file."""
    return _join_file_stats(lines_df, _compute_file_stats(lines_df))


def restore_files(
    lines_df: DataFrame,
    output_dir: str,
    max_lines_per_part: int = MAX_LINES_PER_PART,
    keep_blank_lines: bool = False,
) -> None:
    """Write archived lines back out as CSV files under a new directory.

    Large files are split into parts that each include the header and are distributed round-robin,
    with one task per part's worth of lines. Use `archived_name` to get a part's original file name.
    Readers skip whitespace-only lines unless `keep_blank_lines` is set, which writes them as a quoted field.
    """
    file_stats_df = _compute_file_stats(lines_df)
    total_lines = file_stats_df.agg(F.sum("file_lines")).first()[0] or 0
    part_size = min(
        max(int(total_lines * _LINE_FRACTION_PER_PART), MIN_LINES_PER_PART),
        max_lines_per_part,
    )
    num_partitions = total_lines // part_size + 1
    partition_id = F.pmod(
        F.hash("file_name") + F.col("part"), F.lit(num_partitions)
    ).cast("int")
    (
        _join_file_stats(lines_df, file_stats_df)
        .withColumn("part", F.explode(_assign_part_ids(part_size)))
        .repartitionById(num_partitions, partition_id)
        .select(
            F.concat_ws("-", "part", "file_name").alias("delivery"),
            "line_no",
            _format_output_line(keep_blank_lines),
        )
        .sortWithinPartitions("delivery", "line_no")
        .drop("line_no")
        .write.partitionBy("delivery")
        .text(output_dir)
    )


def _compute_file_stats(lines_df: DataFrame) -> DataFrame:
    by_file = lines_df.groupBy("file_name")
    return checkpoint(
        by_file.agg(
            F.min("line_no").alias("header_no"), F.count("*").alias("file_lines")
        )
    )


def _join_file_stats(lines_df: DataFrame, file_stats_df: DataFrame) -> DataFrame:
    joined_df = lines_df.join(broadcast_if_small(file_stats_df), "file_name")
    return joined_df.withColumn(
        "is_header", F.col("line_no") == F.col("header_no")
    ).drop("header_no")


def _assign_part_ids(part_size: int) -> Column:
    """Return a line's part IDs: all parts of the file for a header, one hash-assigned part otherwise."""
    num_parts = F.ceil(F.col("file_lines") / part_size)
    hashed_part = F.array(F.pmod(F.xxhash64("line_no"), num_parts))
    return F.when(
        F.col("is_header"), F.sequence(F.lit(0).cast("bigint"), num_parts - 1)
    ).otherwise(hashed_part)


def _format_output_line(keep_blank_lines: bool) -> Column:
    """Quote blank headers, and optionally non-empty whitespace-only lines, so CSV readers don't skip them."""
    text = F.col("line_text")
    needs_quotes = text.rlike(r"\A[\x00- ]*\z") & (
        F.col("is_header") | (F.lit(keep_blank_lines) & (text != ""))
    )
    return (
        F.when(needs_quotes, F.concat(F.lit('"'), text, F.lit('"')))
        .otherwise(text)
        .alias("line_text")
    )


def archived_name(path: Column) -> Column:
    """Extract the original `file_name` from the URI of a restored part."""
    partition_value = decode_path(
        F.regexp_extract(path, r"/delivery=\d+-([^/]*)/[^/]*\z", 1)
    )
    return decode_path(partition_value)


def restore_lookup(lookup_df: DataFrame, path: str) -> None:
    """Write a lookup table as CSV with a header, so that it round-trips exactly through `read_lookup_csv`."""
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    lookup_df.toDF(*(name.upper() for name in lookup_df.columns)).write.csv(
        path, header=True, **options
    )
