"""Join helpers: null-safe joins, size-checked broadcasts and Bloom-filtered sparse joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_KEY = "spark.skytally.broadcastLimitBytes"

# If that config is unset, the broadcast limit is this fraction of the heap, capped at this size.
_HEAP_FRACTION = 1 / 32
_MAX_DEFAULT_LIMIT_BYTES = 512 * 1024 * 1024

# Spark caps the size of every Bloom filter at this config value, 8 MiB by default.
BLOOM_MAX_BITS_KEY = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

# Gives a false positive rate of about 2%. With fewer than half as many bits, the filter is not worth the extra scan.
_BLOOM_BITS_PER_KEY = 8

# Every task emits a full-size filter, so each should process many keys to amortize the cost.
_BLOOM_KEYS_PER_TASK = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_sparse(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with a checkpointed `right` table that matches only a few rows of `left`.

    If `right` is small, it is broadcast. Otherwise `left` is scanned twice: rows that pass a Bloom
    filter of the right-side keys are shuffled and joined, and the rest, which cannot match, skip the shuffle.
    """
    hinted_right = broadcast_if_small(right)
    right_keys = right.select(*keys)
    needs_shuffle = hinted_right is right
    key_types_match = left.select(*keys).dtypes == right_keys.dtypes
    may_match = (
        _build_bloom_filter_condition(right_keys)
        if needs_shuffle and key_types_match
        else F.lit(True)
    )
    joined = left.filter(may_match).join(hinted_right, list(keys), "left")
    return joined.unionByName(left.filter(~may_match), allowMissingColumns=True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if it passes `fits_broadcast`.

    Spark overestimates the size of an aggregate of a large table and corrects the estimate only after
    it has started shuffling the other side of the join. Measuring first avoids that shuffle. Above the
    limit, the join shuffles both sides and adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return True if the measured size of a flat, checkpointed DataFrame is within `broadcast_limit`."""
    string_lengths = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_lengths, F.lit(8 * (len(df.columns) + 1)))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= broadcast_limit(df.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that `broadcast_if_small` will broadcast."""
    configured_limit = spark.conf.get(BROADCAST_LIMIT_KEY, None)
    if configured_limit is not None:
        return int(configured_limit)
    executor_heap = spark._jsc.getConf().getSizeAsBytes("spark.executor.memory", "1g")
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(
        int(min(executor_heap, driver_heap) * _HEAP_FRACTION), _MAX_DEFAULT_LIMIT_BYTES
    )


def _build_bloom_filter_condition(keys_df: DataFrame) -> Column:
    """Build a non-null predicate that is false only for keys not in `keys_df`. Always true if there are too many keys."""
    spark = keys_df.sparkSession
    num_keys = keys_df.count()
    num_bits = num_keys * _BLOOM_BITS_PER_KEY
    if num_keys == 0:
        return F.lit(False)
    if int(spark.conf.get(BLOOM_MAX_BITS_KEY)) < num_bits / 2:
        return F.lit(True)

    key_hash = F.xxhash64(*keys_df.columns)
    size_args = (F.lit(size).cast("bigint") for size in (num_keys, num_bits))
    bloom_agg = _call_catalyst_expression(
        spark, "aggregate.BloomFilterAggregate", key_hash, *size_args
    )
    bloom_filter = (
        keys_df.coalesce(num_keys // _BLOOM_KEYS_PER_TASK + 1).agg(bloom_agg).scalar()
    )
    return _call_catalyst_expression(
        spark, "BloomFilterMightContain", bloom_filter, key_hash
    )


def _call_catalyst_expression(
    spark: SparkSession, name: str, *arguments: Column
) -> Column:
    """Call a built-in Catalyst expression that is not exposed as a PySpark or SQL function."""
    package = spark._jvm.org.apache.spark.sql
    children = (spark._jsparkSession.expression(argument._jc) for argument in arguments)
    return Column(
        package.classic.ExpressionUtils.column(
            getattr(package.catalyst.expressions, name)(*children)
        )
    )
