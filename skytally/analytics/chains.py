"""Delay propagation across an aircraft's consecutive legs.

Partitioning by tail number alone would cause data skew: a placeholder tail number can cover a large
share of the table and would be sorted in a single task. Chains are therefore built per aircraft and
day, and each day's first and last segments are then linked across midnight. A *segment* is a
sequence of legs from `first` to `last` in which every leg after the first has a propagated delay.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.functions.flights import all_not_null, is_cancelled
from skytally.functions.times import hours_interval
from skytally.operators.repeats import merge_duplicates_by_day
from skytally.schemas import ROUTE_KEY

# Must not exceed 24 hours, or legs two calendar days apart could be linked.
MAX_HOURS_BETWEEN_LEGS = 24

_LEG_ORDER_COLUMNS = ("scheduled_departure", *ROUTE_KEY)
_PARTITION_COLUMNS = ("tail_number", "day")


def delay_chains(flights: DataFrame) -> DataFrame:
    """Return the root leg of each delay chain with its `root_delay`, `later_legs` and `inherited_minutes`.

    A delay propagates to a leg if it reports late-aircraft delay and the aircraft's previous leg
    arrived late at this leg's origin and was scheduled to depart at most 24 hours earlier. Cancelled
    flights are excluded; duplicate rows are merged into one leg using their maximum delays.
    """
    segments_df = _merge_linked_segments(_link_within_days(_prepare_legs(flights)))
    chains_df = _merge_linked_segments(_link_across_midnight(segments_df))
    return chains_df.filter(F.col("later_legs") > 0).select(
        "tail_number",
        *(f"first.{name}" for name in _LEG_ORDER_COLUMNS),
        F.col("first.arrival_delay").alias("root_delay"),
        "later_legs",
        "inherited_minutes",
    )


def _prepare_legs(flights: DataFrame) -> DataFrame:
    """Return deduplicated legs, already partitioned and sorted for windows over aircraft and `day`."""
    key_cols = ("tail_number", *_LEG_ORDER_COLUMNS)
    delay_cols = ("arrival_delay", "late_aircraft_delay")
    valid_df = flights.filter(all_not_null(key_cols) & ~is_cancelled()).select(
        *key_cols, *delay_cols
    )
    legs_df = merge_duplicates_by_day(valid_df, ["tail_number"], _LEG_ORDER_COLUMNS)
    return legs_df.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in delay_cols}
    )


def _aircraft_day_window(*order_cols: str) -> WindowSpec:
    return Window.partitionBy(*_PARTITION_COLUMNS).orderBy(*order_cols)


def _is_propagated_delay(leg: Column, prev_leg: Column) -> Column:
    return (
        (leg["late_aircraft_delay"] > 0)
        & (prev_leg["arrival_delay"] > 0)
        & (prev_leg["destination_airport"] == leg["origin_airport"])
        & (
            leg["scheduled_departure"]
            <= prev_leg["scheduled_departure"] + hours_interval(MAX_HOURS_BETWEEN_LEGS)
        )
    )


def _link_within_days(legs_df: DataFrame) -> DataFrame:
    """Filter to the small subset of legs that can belong to a chain, each as a single-leg segment.

    `linked` marks a delay propagated from the previous segment. `open_start` marks a delay that may
    have propagated from the previous day, and `open_end` one that may propagate to the next day.
    """
    leg = F.struct(*_LEG_ORDER_COLUMNS, "arrival_delay", "late_aircraft_delay")
    day_window = _aircraft_day_window(*_LEG_ORDER_COLUMNS)
    prev_leg = F.col("before")
    next_leg = F.col("after")
    segments_df = legs_df.withColumns(
        {"before": F.lag(leg).over(day_window), "after": F.lead(leg).over(day_window)}
    ).select(
        *_PARTITION_COLUMNS,
        leg.alias("first"),
        leg.alias("last"),
        F.lit(0).alias("later_legs"),
        F.lit(0.0).alias("inherited_minutes"),
        _is_propagated_delay(leg, prev_leg).alias("linked"),
        _is_propagated_delay(next_leg, leg).alias("passes_on"),
        (prev_leg.isNull() & (F.col("late_aircraft_delay") > 0)).alias("open_start"),
        (next_leg.isNull() & (F.col("arrival_delay") > 0)).alias("open_end"),
    )
    return segments_df.filter("linked OR passes_on OR open_start OR open_end")


def _link_across_midnight(segments_df: DataFrame) -> DataFrame:
    """Link each aircraft's open segments (at most two per day) in one window partition; others keep their `day`."""
    regrouped_df = segments_df.withColumn(
        "day", F.when(~(F.col("open_start") | F.col("open_end")), F.col("day"))
    )
    prev_open_end = F.lag(F.when(F.col("open_end"), F.col("last"))).over(
        _aircraft_day_window("first")
    )
    is_linked = F.col("open_start") & _is_propagated_delay(
        F.col("first"), F.col("before")
    )
    return regrouped_df.withColumn("before", prev_open_end).withColumn(
        "linked", is_linked
    )


def _merge_linked_segments(segments_df: DataFrame) -> DataFrame:
    """Merge each `linked` segment into the preceding segment."""
    is_linked = F.col("linked").eqNullSafe(True)
    propagated_minutes = F.when(
        is_linked, F.col("first.late_aircraft_delay")
    ).otherwise(0)
    return (
        segments_df.withColumn(
            "piece", F.count_if(~is_linked).over(_aircraft_day_window("first"))
        )
        .groupBy(*_PARTITION_COLUMNS, "piece")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum(F.col("later_legs") + is_linked.cast("int")).alias("later_legs"),
            F.sum(F.col("inherited_minutes") + propagated_minutes).alias(
                "inherited_minutes"
            ),
            F.bool_or("open_start").alias("open_start"),
            F.bool_or("open_end").alias("open_end"),
        )
    )
