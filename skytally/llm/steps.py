"""Materialize the intermediate results of multi-step jobs in the cluster's shared storage."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skytally.operators.joins import broadcast_limit
from skytally.session import default_settings
from skytally.sources.outputs import write_and_read_back
from skytally.sources.shared import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

# A step's shuffle files are never read again once it is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that eagerly materializes a DataFrame. Results survive executor loss and last until exit."""
    step_ids = itertools.count()
    with scratch_folder(spark) as scratch_dir, default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda df: write_and_read_back(df, f"{scratch_dir}/step-{next(step_ids)}")


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's size, including nested values, is within the broadcast limit."""
    size_bytes = (
        df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )
    return size_bytes <= broadcast_limit(df.sparkSession)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized DataFrame: broadcast if it `is_broadcastable`, otherwise sort-merge."""
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            slot_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(value) + slot_bytes, slot_bytes)
    return slot_bytes
