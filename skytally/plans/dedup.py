"""Deduplicate flights so that redelivered records do not inflate the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import all_not_null
from skytally.operators.repeats import split_unique_rows
from skytally.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY
from skytally.sources.outputs import publish


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each flight key, with the key's row count as `copies`.

    Ties on `loaded_at` go to the greatest row, comparing columns in table order, so the result is
    deterministic. Only duplicated flights are sorted and shuffled. An aggregate is used instead of a
    window so that partial aggregation shuffles even a heavily duplicated key only once per task.
    """
    unique_rows, duplicate_rows = split_unique_rows(flights, FLIGHT_KEY)
    value_columns = [
        name for name in flights.columns if name not in (*FLIGHT_KEY, "loaded_at")
    ]
    latest_rows = duplicate_rows.groupBy(*FLIGHT_SORT_KEY).agg(
        F.max(F.struct("loaded_at", *value_columns)).alias("winner"),
        F.count("*").alias("copies"),
    )
    return unique_rows.withColumn("copies", F.lit(1)).unionByName(
        latest_rows.select(*FLIGHT_KEY, "winner.*", "copies")
    )


def run_dedup(flights: DataFrame, output: str) -> DataFrame:
    """Publish the deduplicated `flights` and the `incomplete_key` rows, and return the deduplicated flights."""
    has_key = all_not_null(FLIGHT_KEY)
    tables = {
        "flights": deduplicate_flights(flights.filter(has_key)),
        "incomplete_key": flights.filter(~has_key),
    }
    return publish(flights.sparkSession, output, tables)["flights"]
