"""Streaming ingestion of raw flight files and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions.text import empty_to_null, is_malformed
from skytally.operators.rejects import check_cancellation_reason
from skytally.plans.corrections import CorrectedFlights, is_valid_update
from skytally.schemas import FLIGHT_KEY, ROUTE_KEY, TABLE_TYPES, to_ddl
from skytally.streaming.job import StreamJob, create_change_sink

_DELAY_COLUMNS = ("departure_delay", "arrival_delay")


class RawIngest(StreamJob):
    """Appends valid raw rows, with delays cast to integers, to one table and invalid rows to a quarantine table."""

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        has_bad_delay = is_malformed(F.col("departure_delay"), "int") | is_malformed(
            F.col("arrival_delay"), "int"
        )
        reject_reason = F.when(has_bad_delay, "bad_delay").when(
            check_cancellation_reason().isNotNull(), "bad_reason"
        )
        parsed_delays = {
            name: empty_to_null(F.col(name)).try_cast("int") for name in _DELAY_COLUMNS
        }
        return {
            "accepted": self.append_to(
                "accepted",
                stream.filter(reject_reason.isNull()).withColumns(parsed_delays),
            ),
            "quarantine": self.append_to(
                "quarantine",
                stream.filter(reject_reason.isNotNull()).withColumn(
                    "cause", reject_reason
                ),
            ),
        }

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self.read_appended(
            "accepted",
            to_ddl(TABLE_TYPES["flights_raw"] | dict.fromkeys(_DELAY_COLUMNS, "int")),
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows unchanged, with a `cause` of 'bad_delay' (takes precedence) or 'bad_reason'."""
        return self.read_appended(
            "quarantine", to_ddl(TABLE_TYPES["flights_raw"] | {"cause": "string"})
        )

    def result(self) -> DataFrame:
        """Return the stored row counts per `source_file` for each validation status."""
        accepted_df = self.accepted().select(
            "source_file", F.lit("accepted").alias("cause")
        )
        combined_df = accepted_df.union(
            self.quarantine().select("source_file", "cause")
        )
        statuses = ("accepted", "bad_delay", "bad_reason")
        counts = (
            F.count_if(F.col("cause") == status).alias(f"{status}_rows")
            for status in statuses
        )
        return combined_df.groupBy("source_file").agg(*counts)


class FlightUpdates(StreamJob):
    """Maintains the latest state of each corrected flight, tolerating duplicate and out-of-order updates.

    State is kept in a table rather than the state store, because an update may target a flight
    of any age, so no state could ever be evicted.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.flights = CorrectedFlights(spark, f"{output}/flights")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "flights": create_change_sink(stream, self.flights.merge),
            "quarantine": self.append_to(
                "quarantine", stream.filter(~is_valid_update())
            ),
        }

    def quarantine(self) -> DataFrame:
        """Return the updates with an incomplete key or an unknown change type."""
        return self.read_appended("quarantine", to_ddl(TABLE_TYPES["flight_updates"]))

    def result(self) -> DataFrame:
        """Return the flights whose latest update is an upsert, with the values from that update."""
        return self.flights.read().select(
            *FLIGHT_KEY, "update_id", *ROUTE_KEY, *_DELAY_COLUMNS, "cancellation_reason"
        )
