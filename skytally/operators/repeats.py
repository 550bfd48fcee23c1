"""Deduplication helpers that minimize shuffling when most keys are unique."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.joins import fits_broadcast
from skytally.sources.shared import checkpoint

# Fewer rows than this do not justify the overhead of a separate task.
_SMALL_TASK_ROWS = 50_000


def split_unique_rows(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and possible duplicates, without shuffling either.

    Only key hashes are counted. If there are too many duplicate hashes to broadcast, all rows are
    returned as possible duplicates, so the caller must also handle unique rows in that output.
    """
    key_hash = F.xxhash64(*key)
    duplicate_hashes = checkpoint(
        df.groupBy(key_hash.alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if not fits_broadcast(duplicate_hashes):
        return df.limit(0), df
    broadcast_hashes = F.broadcast(duplicate_hashes)
    join_condition = key_hash == F.col("_repeated")
    return df.join(broadcast_hashes, join_condition, "anti"), df.join(
        broadcast_hashes, join_condition, "semi"
    )


def merge_duplicates_by_day(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `group_cols` and `order_cols`, keeping the maximum of every other column.

    `order_cols` must include `scheduled_departure`, whose date is added as `day`. Rows are partitioned
    by `group_cols` and `day` rather than the full key, so downstream windows over a group and day need
    no extra shuffle. Only hot keys, which would skew a partition, are pre-aggregated before that shuffle.
    """
    key = [*group_cols, *order_cols]
    day = F.to_date("scheduled_departure")
    value_cols = [name for name in df.columns if name not in key]
    num_partitions, is_hot_key = _plan_shuffle(df, key)
    pre_aggregated = (
        df.filter(is_hot_key)
        .groupBy(*key)
        .agg(*(F.max(name).alias(name) for name in value_cols))
    )
    partitioned = (
        df.filter(~is_hot_key)
        .unionByName(pre_aggregated)
        .repartition(num_partitions, *group_cols, day)
        .withColumn("day", day)
    )

    # A window needs only one sort, whereas an aggregate would hold a partial and a final hash table at once.
    key_window = Window.partitionBy(*group_cols, "day", *order_cols).orderBy(
        *value_cols
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_values = {name: F.max(name).over(unbounded_window) for name in value_cols}
    return (
        partitioned.withColumns(max_values | {"_copy": F.row_number().over(key_window)})
        .filter("_copy = 1")
        .drop("_copy")
    )


def _plan_shuffle(df: DataFrame, key: Sequence[str]) -> tuple[int, Column]:
    """Return the shuffle partition count and a predicate that matches every hot key.

    Uses twice the session's shuffle partitions, so that a task can fit two sorts in the memory of
    one, or fewer for small inputs if partition coalescing is enabled. Rows are counted in eight hash
    buckets per partition, and a bucket is hot if it exceeds a quarter of the average partition size.
    """
    conf = df.sparkSession.conf
    num_partitions = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*key), F.lit(8 * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower() == "true":
        num_partitions = min(num_partitions, total_rows // _SMALL_TASK_ROWS + 1)
    return num_partitions, bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > total_rows / num_partitions / 4
        ]
    )
