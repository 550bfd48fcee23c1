"""Rebooking wait times from a cancelled flight to the next actual departure on the same route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import all_not_null, is_cancelled
from skytally.functions.times import minutes
from skytally.operators.repeats import merge_duplicates_by_day
from skytally.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY, ROUTE_KEY
from skytally.sources.shared import keep_as_table

_FLIGHT = (*FLIGHT_KEY, *ROUTE_KEY)
_ROUTE_DAY = [*ROUTE_KEY, "day"]


def cancellation_rebooking(flights: DataFrame) -> DataFrame:
    """Match each cancelled flight to its route's first departure, on any airline, at or after its scheduled time.

    Rows are deduplicated by flight key and route. A flight is cancelled if any of its rows is;
    otherwise its departure time uses the maximum delay, and it is excluded if all delays are null.
    Ties on departure time are broken by the lowest airline code and flight number. `wait_minutes` is
    rounded down. If no later flight exists, it is null, as are `next_airline`, `next_flight_number`
    and `next_departure`.

    This as-of join avoids processing an entire route in one task. Flights are first sorted within
    each route and scheduled day. Those that departed on a different day are then compared with that
    day's cancellations. Without a same-day match, the earliest departure on a later day is used.
    """
    flagged_df = keep_as_table(_flag_flights_by_scheduled_day(flights))

    time_desc_window = Window.partitionBy(*_ROUTE_DAY).orderBy(F.desc("moment"))
    same_day_df = flagged_df.filter("cancelled OR moved").withColumn(
        "same_day", F.min("same_day").over(time_desc_window)
    )

    # Flights moved from another day can also set `opens_day`, so a day may have several rows. The single row
    # with `any_cancelled` sorts first within its day, so its window frame contains only later days.
    day_desc_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        F.desc("day"), F.desc("any_cancelled")
    )
    later_departure = F.min("same_day").over(
        day_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_df = (
        flagged_df.filter("opens_day")
        .withColumn("later", later_departure)
        .filter("any_cancelled")
        .select(*_ROUTE_DAY, "later")
    )

    scheduled_time = F.col("scheduled_departure")
    next_flight = F.coalesce("same_day", "later")
    return (
        same_day_df.filter("cancelled")
        .withColumnRenamed("moment", "scheduled_departure")
        .join(fallback_df, _ROUTE_DAY)
        .select(
            *_FLIGHT,
            next_flight["airline"].alias("next_airline"),
            next_flight["flight_number"].alias("next_flight_number"),
            next_flight["moment"].alias("next_departure"),
            F.floor((next_flight["moment"] - scheduled_time).cast("bigint") / 60).alias(
                "wait_minutes"
            ),
        )
    )


def _flag_flights_by_scheduled_day(flights: DataFrame) -> DataFrame:
    """Return flights that are `cancelled`, `moved` off their scheduled day, or first in their partition (`opens_day`).

    Windows are partitioned by route, scheduled day and actual `day`. `moment` is the actual departure
    time, or the scheduled time if cancelled. `same_day` is the partition's first departure at or after
    `moment`, and `any_cancelled` indicates whether it has a cancellation at or after `moment`.
    """
    valid_df = flights.filter(all_not_null(_FLIGHT)).select(
        *_FLIGHT, is_cancelled().alias("cancelled"), "departure_delay"
    )
    deduped_df = merge_duplicates_by_day(
        valid_df, ROUTE_KEY, FLIGHT_SORT_KEY
    ).withColumnRenamed("day", "planned_day")
    cancelled = F.col("cancelled")
    scheduled_time = F.col("scheduled_departure")
    event_time = F.when(cancelled, scheduled_time).otherwise(
        scheduled_time + minutes(F.col("departure_delay"))
    )
    events_df = deduped_df.withColumns(
        {"moment": event_time, "day": event_time.cast("date")}
    ).filter(F.col("moment").isNotNull())

    # Sort explicitly: the window's implicit sort would also carry the `departure` struct in every row.
    sorted_df = events_df.sortWithinPartitions(
        *_ROUTE_DAY, "planned_day", F.desc("moment")
    )
    time_desc_window = Window.partitionBy(*_ROUTE_DAY, "planned_day").orderBy(
        F.desc("moment")
    )
    departure = F.when(~cancelled, F.struct("moment", "airline", "flight_number"))
    derived_cols = {
        "same_day": F.min(departure).over(time_desc_window),
        "any_cancelled": F.bool_or(cancelled).over(time_desc_window),
        "opens_day": F.lead("moment").over(time_desc_window).isNull(),
        "moved": F.col("day") != F.col("planned_day"),
    }
    flagged_df = sorted_df.withColumns(derived_cols).filter(
        "cancelled OR moved OR opens_day"
    )
    return flagged_df.drop("scheduled_departure", "departure_delay", "planned_day")
