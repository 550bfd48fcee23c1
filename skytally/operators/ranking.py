"""Ranking helpers with SQL RANK semantics: ties share a rank and leave a gap after it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.joins import join_null_safe


def position(group_cols: Sequence[str], *order_cols: Column | str) -> Column:
    """Return the row's rank: 1 plus the number of rows in its group that sort strictly before it.

    A single task sorts each group, so use this for small groups, such as one row per airline, airport or route.
    """
    return (
        F.rank()
        .over(Window.partitionBy(*group_cols).orderBy(*order_cols))
        .cast("bigint")
    )


def add_position_by_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a `position` rank, ascending by `block_cols` and then `order_cols`, for groups of any size.

    Rows are ranked within their block and offset by the row count of the preceding blocks, so no
    window partition is larger than a block.
    """
    block_key = [*group_cols, *block_cols]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(*block_cols)
    ) - F.col("count")
    offsets = (
        df.groupBy(*block_key)
        .count()
        .select(*block_key, preceding_count.alias("_offset"))
    )
    overall_rank = position(block_key, *order_cols) + F.col("_offset")
    return join_null_safe(df, offsets, block_key).select(
        *df.columns, overall_rank.alias("position")
    )
