"""Reproducible fixed-size random sampling of flights, stratified by airline."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import is_late
from skytally.operators.joins import broadcast_if_small, join_null_safe
from skytally.schemas import FLIGHT_KEY
from skytally.sources.shared import checkpoint

SAMPLE_SIZE = 2000


def sample_per_airline(
    flights: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per airline without replacement, or all rows if the airline has fewer.

    Adds `airline_flights`, the airline's population size. `flights` must be read from Parquet: each
    row's sort key (`lot`) hashes its file name and row index along with the flight key. Unlike
    `rand`, this is stable across file splits and task retries, and unlike a hash of the values alone,
    it samples duplicate rows independently. The rows with the smallest sort keys are selected.
    """
    airline_counts = flights.groupBy("airline").agg(
        F.count("*").alias("airline_flights")
    )
    row_hash = F.xxhash64(
        F.lit(seed), "_metadata.file_name", "_metadata.row_index", *FLIGHT_KEY
    )
    with_sort_key = flights.withColumn("lot", row_hash.cast("double") / 2.0**64 + 0.5)

    # Only rank rows whose sort key is below a threshold. By the Chernoff bound, the probability that
    # fewer than `size` rows pass is under e^-50, regardless of the airline's row count.
    expected_candidates = size + 10 * math.sqrt(size) + 100
    candidates = join_null_safe(
        with_sort_key, broadcast_if_small(checkpoint(airline_counts)), ["airline"]
    ).filter(F.col("lot") * F.col("airline_flights") <= expected_candidates)
    sample_rank = F.row_number().over(Window.partitionBy("airline").orderBy("lot"))
    return (
        candidates.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= size)
        .drop("lot", "draw")
    )


def estimate_delay_rate(sample: DataFrame) -> DataFrame:
    """Return each airline's `flights`, `sample_rows` and the share of late flights in its sample."""
    return sample.groupBy("airline").agg(
        F.max("airline_flights").alias("flights"),
        F.count("*").alias("sample_rows"),
        (F.count_if(is_late()) / F.count("*")).alias("estimated_rate"),
    )
