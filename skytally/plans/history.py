"""Slowly changing dimension (SCD) Type 2 flight history for point-in-time reporting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.flights import all_not_null
from skytally.functions.times import timestamp_literal
from skytally.operators.repeats import split_unique_rows
from skytally.plans.corrections import UPSERT, is_valid_update
from skytally.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_SORT_KEY
from skytally.sources.outputs import publish, read_output


def build_flight_history(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per flight and period of unchanged values, with `valid_from`, `valid_to` and a 1-based `version`.

    At any point in time, the update with the highest id received so far takes precedence, and a
    delete leaves a gap. Without an update, the most recently loaded row applies, with ties going to
    the greatest row. `valid_to` is exclusive, and is null for the current version.

    Flights with a single event are not shuffled. The rest are aggregated to one event per load
    before any window function runs, however many duplicates they have.
    """
    flight_values = F.struct(
        *(name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY)
    )
    load_events = _to_change_events(
        flights.filter(all_not_null(FLIGHT_KEY)),
        F.lit(None).cast("bigint"),
        flight_values,
    )
    upsert_values = F.when(F.col("change_type") == UPSERT, flight_values)
    update_events = _to_change_events(
        updates.filter(is_valid_update()), F.col("update_id"), upsert_values
    )
    unique_key_events, duplicate_key_events = split_unique_rows(
        load_events.union(update_events), FLIGHT_KEY
    )

    flight_window = Window.partitionBy(*FLIGHT_SORT_KEY).orderBy("valid_from")
    state = F.col("state")
    events_per_load = duplicate_key_events.groupBy(*FLIGHT_SORT_KEY, "valid_from").agg(
        F.max("claim").alias("claim")
    )
    states = events_per_load.select(
        *FLIGHT_KEY,
        "valid_from",
        F.max("claim").over(flight_window)["state"].alias("state")
    )
    changes = states.withColumn(
        "changed", ~state.eqNullSafe(F.lag(state).over(flight_window))
    ).filter("changed")
    periods = changes.withColumn(
        "valid_to", F.lead("valid_from").over(flight_window)
    ).filter(state.isNotNull())
    versioned_periods = periods.withColumn(
        "version", F.row_number().over(flight_window).cast("bigint")
    )

    single_versions = unique_key_events.withColumns(
        {"state": F.col("claim.state"), "valid_to": F.lit(None), "version": F.lit(1)}
    )
    return _flatten_state(single_versions.filter(state.isNotNull())).union(
        _flatten_state(versioned_periods)
    )


def run_history(flights: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Publish `history` and the excluded `unusable_flights` and `unusable_updates`, and return the history."""
    tables = {
        "history": build_flight_history(flights, updates),
        "unusable_flights": flights.filter(~all_not_null(FLIGHT_KEY)),
        "unusable_updates": updates.filter(~is_valid_update()),
    }
    return publish(flights.sparkSession, output, tables)["history"]


def read_flights_as_of(spark: SparkSession, output: str, as_of: str) -> DataFrame:
    """Return a snapshot of the flights at a timestamp such as '2015-07-01 12:00', using only the history in `output`.

    The result has the same columns as the flights table, so every report can run on it.
    """
    as_of_ts = timestamp_literal(as_of)
    valid_to = F.col("valid_to")
    snapshot = read_output(spark, output, "history").filter(
        (F.col("valid_from") <= as_of_ts) & (valid_to.isNull() | (valid_to > as_of_ts))
    )
    return snapshot.select(*FLIGHT_COLUMNS, F.col("valid_from").alias("loaded_at"))


def _to_change_events(df: DataFrame, update_id: Column, state: Column) -> DataFrame:
    """Convert rows to change events with a `claim` struct that sorts by precedence, so the maximum wins."""
    event = F.struct(update_id.alias("update_id"), "loaded_at", state.alias("state"))
    return df.select(
        *FLIGHT_KEY, F.col("loaded_at").alias("valid_from"), event.alias("claim")
    )


def _flatten_state(periods: DataFrame) -> DataFrame:
    return periods.select("*", "state.*").select(
        *FLIGHT_COLUMNS, "valid_from", "valid_to", "version"
    )
