"""Schedule analytics: aircraft turnarounds and passenger connections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.counts import sum_columns
from skytally.functions.flights import (
    MIN_CONNECTION_MINUTES,
    all_not_null,
    is_operated,
    scheduled_arrival,
)
from skytally.functions.times import epoch_seconds
from skytally.schemas import ROUTE_KEY

GROUND_TIME_STEP_MINUTES = 15
MAX_CONNECTION_MINUTES = 180


def turnaround_knock_on(flights: DataFrame) -> DataFrame:
    """Compute how often a late arrival is followed by a late departure, by scheduled ground time.

    A turnaround is two consecutive legs of an airline's aircraft on the same date, where the second
    departs from the first's destination no earlier than its scheduled arrival. `ground_minutes` is
    the lower bound of a 15-minute bucket. Duplicate rows are merged into one leg with their maximum
    delays and latest scheduled arrival.
    """
    aircraft_key = ("airline", "tail_number")
    order_cols = ("scheduled_departure", *ROUTE_KEY)
    legs = (
        flights.filter(all_not_null(aircraft_key) & is_operated())
        .groupBy(*aircraft_key, *order_cols)
        .agg(
            F.max(scheduled_arrival()).alias("lands"),
            (F.max("departure_delay") > 0).alias("left_late"),
            (F.max("arrival_delay") > 0).alias("arrived_late"),
        )
    )
    day_window = Window.partitionBy(
        *aircraft_key, F.to_date("scheduled_departure")
    ).orderBy(*order_cols)
    with_inbound = legs.withColumn(
        "inbound",
        F.lag(F.struct("destination_airport", "lands", "arrived_late")).over(
            day_window
        ),
    )

    ground_minutes = (
        epoch_seconds(F.col("scheduled_departure"))
        - epoch_seconds(F.col("inbound.lands"))
    ) / 60
    bucket = (
        F.floor(ground_minutes / GROUND_TIME_STEP_MINUTES) * GROUND_TIME_STEP_MINUTES
    )
    is_inbound_late = F.col("inbound.arrived_late")
    return (
        with_inbound.filter(
            (F.col("inbound.destination_airport") == F.col("origin_airport"))
            & (ground_minutes >= 0)
        )
        .groupBy("airline", bucket.alias("ground_minutes"))
        .agg(
            F.count("*").alias("turnarounds"),
            F.count_if(is_inbound_late).alias("late_arrivals"),
            F.count_if(is_inbound_late & F.col("left_late")).alias("knock_ons"),
        )
        .withColumn("knock_on_rate", F.try_divide("knock_ons", "late_arrivals"))
    )


def hub_connectivity(flights: DataFrame) -> DataFrame:
    """Measure how well each airline's arrivals at an `airport` connect to its own departures.

    An arrival connects to departures on the same date that leave 45 to 180 minutes after it.
    `connected_arrivals` counts arrivals with at least one connection; `onward_choices` is the mean
    number of connections over all arrivals.

    To avoid a self-join, flights are counted per minute of the day, and a range window over at most
    1,440 rows sums the connecting departures for each minute.
    """
    movements = flights.filter(all_not_null(["airline"]) & is_operated()).select(
        "airline",
        F.stack(
            F.lit(2),
            *("origin_airport", "scheduled_departure", F.lit(False)),
            *("destination_airport", scheduled_arrival(), F.lit(True)),
        ).alias("airport", "moment", "is_arrival"),
    )
    station_key = ("airline", "airport")
    is_arrival = F.col("is_arrival")
    per_minute = movements.groupBy(
        *station_key, F.floor(epoch_seconds(F.col("moment")) / 60).alias("minute")
    ).agg(
        F.count_if(is_arrival).alias("arrivals"),
        F.count_if(~is_arrival).alias("departures"),
    )
    day_window = Window.partitionBy(
        *station_key, F.floor(F.col("minute") / (24 * 60))
    ).orderBy("minute")
    connection_count = F.sum("departures").over(
        day_window.rangeBetween(MIN_CONNECTION_MINUTES, MAX_CONNECTION_MINUTES)
    )

    arrivals = F.col("arrivals")
    choices = F.col("choices")
    return (
        per_minute.withColumn(
            "choices", F.coalesce(connection_count.cast("double"), F.lit(0.0))
        )
        .groupBy(*station_key)
        .agg(
            *sum_columns("arrivals", "departures"),
            F.sum(F.when(choices > 0, arrivals).otherwise(0)).alias(
                "connected_arrivals"
            ),
            F.try_divide(F.sum(arrivals * choices), F.sum(arrivals)).alias(
                "onward_choices"
            ),
        )
    )
