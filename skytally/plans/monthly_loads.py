"""A persisted monthly traffic report that is updated incrementally with each load."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.counts import (
    count_cancelled,
    count_flights,
    count_late,
    sum_columns,
)
from skytally.functions.times import timestamp_literal, period_label
from skytally.schemas import MONTHLY_KEY
from skytally.sources.partitioned_table import PartitionedTable
from skytally.sources.shared import checkpoint

_SCHEMA = (
    "year int, month int, airline string, origin_airport string, "
    "flights bigint, late_flights bigint, cancelled_flights bigint, last_loaded_at timestamp_ntz"
)

_LOAD_RANGE_SEPARATOR = " up to "


class MonthlyTrafficTable:
    """Total, late and cancelled flight counts per month, airline and origin airport.

    A load updates only the month partitions that its rows belong to, including for late-arriving
    data. The counts and the load name are committed atomically, so loads are idempotent: one that
    is submitted twice or retried after an interruption is counted once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, path, _SCHEMA, period_label(F.col("year"), F.col("month"))
        )

    def add_load(self, name: str, flights: DataFrame) -> None:
        """Merge a load unless its name was already applied. A load named after a year covers that entire year."""
        if name not in self._loads():
            self.table.merge(
                _aggregate_flights(flights, MONTHLY_KEY), _merge_totals, name
            )

    def catch_up(
        self, flights: DataFrame, load_date_column: str | None = None
    ) -> list[str]:
        """Merge the `pending` flights as one load per calendar year of `loaded_at`, and return those years.

        The loads are aggregated in one pass and committed oldest first. Each commit records its
        maximum `loaded_at` as a high-water mark, so the next run can resume a partially loaded year.
        """
        load_year = F.year("loaded_at").alias("load")
        counts = checkpoint(
            _aggregate_flights(
                self.pending(flights, load_date_column), (load_year, *MONTHLY_KEY)
            )
        )
        watermarks = sorted(
            counts.groupBy("load").agg(F.max("last_loaded_at").cast("string")).collect()
        )
        for year, watermark in watermarks:
            self.table.merge(
                counts.filter(F.col("load") == year).drop("load"),
                _merge_totals,
                f"{year}{_LOAD_RANGE_SEPARATOR}{watermark}",
            )
        return [str(year) for year, _ in watermarks]

    def pending(
        self, flights: DataFrame, load_date_column: str | None = None
    ) -> DataFrame:
        """Return flights loaded since the last `catch_up`, using `loaded_at` range filters pushed down to the scan.

        Rows with the same `loaded_at` must become visible in the source together, and after all earlier rows.
        Spark's Parquet reader cannot skip row groups on a `timestamp_ntz` filter. For a Parquet table, set
        `load_date_column` to the column holding the date of `loaded_at` that the table is partitioned or sorted by.
        """
        loaded_at = F.col("loaded_at")
        for name, watermark in self._loads().items():
            if watermark:
                flights = flights.filter(loaded_at > timestamp_literal(watermark))
                flights = (
                    flights.filter(
                        F.col(load_date_column)
                        >= timestamp_literal(watermark).cast("date")
                    )
                    if load_date_column
                    else flights
                )
            elif re.fullmatch("[0-9]{4}", name):
                flights = flights.filter(
                    (loaded_at < timestamp_literal(name))
                    | (loaded_at >= timestamp_literal(f"{int(name) + 1:04}"))
                )
        return flights

    def read(self) -> DataFrame:
        """Return the report aggregated over all applied loads."""
        return self.table.read()

    def _loads(self) -> dict[str, str]:
        """Map each applied load name to its `catch_up` high-water mark, or to an empty string if added in full."""
        return dict(
            name.partition(_LOAD_RANGE_SEPARATOR)[::2]
            for name in self.table.manifest().applied
        )


def _aggregate_flights(flights: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    last_loaded_at = F.max("loaded_at").alias("last_loaded_at")
    return flights.groupBy(*keys).agg(
        count_flights(), count_late(), count_cancelled(), last_loaded_at
    )


def _merge_totals(stored: DataFrame, load: DataFrame) -> DataFrame:
    totals = sum_columns("flights", "late_flights", "cancelled_flights")
    return (
        stored.unionByName(load)
        .groupBy(*MONTHLY_KEY)
        .agg(*totals, F.max("last_loaded_at").alias("last_loaded_at"))
    )
