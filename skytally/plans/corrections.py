"""Apply corrections, late-arriving records and deletes to the flights table.

Each update contains a full row. For each flight key, the update with the highest `update_id` wins
regardless of arrival order: it deletes all rows with that key and, if it is an upsert, inserts its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.flights import all_not_null, is_late
from skytally.functions.times import date_label
from skytally.operators.joins import fits_broadcast, left_join_sparse
from skytally.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY, TABLE_TYPES, to_ddl
from skytally.sources.outputs import publish
from skytally.sources.partitioned_table import PartitionedTable
from skytally.sources.shared import checkpoint

UPSERT = "upsert"
DELETE = "delete"


def is_valid_update() -> Column:
    """True if the update has a complete flight key and a known change type; never null."""
    return all_not_null((*FLIGHT_KEY, "change_type")) & F.col("change_type").isin(
        UPSERT, DELETE
    )


def get_latest_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the valid update with the highest `update_id` for each flight key."""
    non_key_columns = [name for name in updates.columns if name not in FLIGHT_KEY]
    grouped = updates.filter(is_valid_update()).groupBy(*FLIGHT_SORT_KEY)
    return grouped.agg(
        F.max_by(F.struct(*non_key_columns), "update_id").alias("winner")
    ).select(*FLIGHT_KEY, "winner.*")


class CorrectedFlights:
    """A persisted flights table with idempotent, order-independent merges.

    Updated rows store their `update_id` and deleted flights are retained as tombstones, so stale
    updates that arrive out of order are ignored. The table is partitioned by departure date,
    which is part of the key, so a merge rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = to_ddl(TABLE_TYPES["flight_updates"])
        self.table = PartitionedTable(
            spark, folder, schema, date_label("scheduled_departure")
        )

    def initialize(self, flights: DataFrame) -> None:
        """Populate the table with `flights` if it does not already exist."""
        if not self.table.exists():
            null_update_columns = {
                "update_id": F.lit(None).cast("bigint"),
                "change_type": F.lit(None).cast("string"),
            }
            self.table.replace(flights.withColumns(null_update_columns))

    def merge(self, updates: DataFrame) -> None:
        """Atomically merge the valid rows of `updates` into the table."""
        self.table.merge(get_latest_valid_updates(updates), self._apply, gather=False)

    def read(self) -> DataFrame:
        """Return the current flights, each with its last applied `update_id` (null if never updated)."""
        active_flights = self.table.read().filter(
            ~F.col("change_type").eqNullSafe(DELETE)
        )
        return active_flights.select(*TABLE_TYPES["flights"], "update_id")

    def _apply(self, existing: DataFrame, latest_updates: DataFrame) -> DataFrame:
        is_updated = F.col("update_id").isNotNull()
        original_rows = existing.filter(~is_updated)
        update_keys = latest_updates.select(*FLIGHT_SORT_KEY)
        if fits_broadcast(update_keys):
            # Broadcast the keys so that unchanged rows are rewritten without a shuffle or sort.
            unchanged_rows = original_rows.join(
                F.broadcast(update_keys), update_keys.columns, "anti"
            )
        else:
            unchanged_rows = self.table.gathered(
                original_rows.join(update_keys, update_keys.columns, "anti")
            )
        updated_rows = get_latest_valid_updates(
            existing.filter(is_updated).unionByName(latest_updates)
        )
        return unchanged_rows.unionByName(self.table.gathered(updated_rows))


def run_merge(flights: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Merge updates into the table at `output`/flights and read back the result.

    The first run initializes the table from `flights`. Invalid updates are published as `updates` in
    `output`/quarantine.
    """
    spark = flights.sparkSession
    target = CorrectedFlights(spark, f"{output}/flights")
    target.initialize(flights)
    publish(
        spark, f"{output}/quarantine", {"updates": updates.filter(~is_valid_update())}
    )
    target.merge(updates)
    return target.read()


def delay_rate_restatement(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Return before and after metrics for airline months whose flight or late counts the updates would change.

    No merge is performed: each flight is flagged as retained or removed. Updates are first projected
    to the required columns, and only flights that may match an update are shuffled.
    """
    group_keys = ("airline", "year", "month")
    projected_updates = updates.select(
        "update_id",
        "change_type",
        *FLIGHT_KEY,
        "year",
        "month",
        is_late().alias("late"),
    )
    latest_updates = checkpoint(get_latest_valid_updates(projected_updates))
    # Keep the delay columns until after the join: without them, a skewed partition compresses too well to be split.
    existing = left_join_sparse(
        flights, latest_updates.select(*FLIGHT_KEY, "update_id"), FLIGHT_SORT_KEY
    ).select(
        *group_keys,
        is_late().alias("late"),
        F.lit(True).alias("before"),
        F.col("update_id").isNull().alias("after"),
    )
    upserts = latest_updates.filter(F.col("change_type") == UPSERT).select(
        *group_keys, "late", F.lit(False), F.lit(True)
    )

    exists_before = F.col("before")
    exists_after = F.col("after")
    late = F.col("late")
    counts = (
        existing.union(upserts)
        .groupBy(*group_keys)
        .agg(
            F.count_if(exists_before).alias("flights_before"),
            F.count_if(exists_after).alias("flights_after"),
            F.count_if(exists_before & late).alias("late_before"),
            F.count_if(exists_after & late).alias("late_after"),
        )
    )
    has_changed = (F.col("flights_before") != F.col("flights_after")) | (
        F.col("late_before") != F.col("late_after")
    )
    return counts.filter(has_changed).withColumns(
        {
            "rate_before": F.try_divide("late_before", "flights_before"),
            "rate_after": F.try_divide("late_after", "flights_after"),
        }
    )
