"""Streaming jobs that compute traffic metrics from flight records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions.counts import count_flights
from skytally.functions.times import period_label
from skytally.operators.joins import join_null_safe
from skytally.operators.lookups import with_name
from skytally.schemas import MONTHLY_KEY, ROUTE_KEY, to_ddl
from skytally.sources.partitioned_table import PartitionedTable
from skytally.streaming.job import StreamJob, create_change_sink


class MonthlyFlights(StreamJob):
    """Maintains the monthly traffic report by upserting changed groups with their airline and airport names.

    There is no watermark because late-arriving rows must always count. The state is one count per
    month, airline and origin.
    """

    COLUMNS = MONTHLY_KEY

    def __init__(
        self, spark: SparkSession, output: str, airlines: DataFrame, airports: DataFrame
    ):
        super().__init__(spark, output)
        self.airlines, self.airports = airlines, airports
        schema = (
            "year int, month int, airline string, origin_airport string, "
            "airline_name string, origin_name string, flights bigint"
        )
        self.report = PartitionedTable(
            spark,
            f"{output}/report",
            schema,
            period_label(F.col("year"), F.col("month")),
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "report": create_change_sink(
                stream.groupBy(*MONTHLY_KEY).agg(count_flights()), self._upsert
            )
        }

    def result(self) -> DataFrame:
        """Return the report for all flights processed so far."""
        return self.report.read()

    def _upsert(self, counts_df: DataFrame) -> None:
        with_airline_df = with_name(counts_df, "airline", self.airlines, "airline_name")
        self.report.upsert(
            with_name(with_airline_df, "origin_airport", self.airports, "origin_name"),
            MONTHLY_KEY,
        )


class NewRoutes(StreamJob):
    """Emits each airline's routes exactly once. Flights must arrive in `loaded_at` order.

    Each micro-batch appends only its new routes, which are never rewritten. The output table also
    serves as the deduplication state, so routes never expire and replaying a batch is idempotent.
    """

    KEY = ("airline", *ROUTE_KEY)
    COLUMNS = (*KEY, "loaded_at")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = to_ddl(
            dict.fromkeys(self.KEY, "string")
            | {"first_loaded_at": "timestamp_ntz", "batch": "bigint"}
        )
        self.routes = PartitionedTable(
            spark, f"{output}/routes", schema, F.col("batch").cast("string")
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "routes": stream.select(*self.COLUMNS).writeStream.foreachBatch(
                self._announce
            )
        }

    def announcements(self, after_batch: int = -1) -> DataFrame:
        """Return the routes first seen after `after_batch`, with their batch ID in `batch`."""
        return self.routes.read().filter(F.col("batch") > after_batch)

    def result(self) -> DataFrame:
        """Return all routes, with `routes_so_far` counting the airline's routes up to and including that load.

        The count is computed at read time, so it is correct even if a load was split across two batches.
        """
        running_count = F.count("*").over(
            Window.partitionBy("airline").orderBy("first_loaded_at")
        )
        return (
            self.routes.read().drop("batch").withColumn("routes_so_far", running_count)
        )

    def _announce(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_routes_df = batch_df.groupBy(*self.KEY).agg(
            F.min("loaded_at").alias("first_loaded_at"), F.lit(batch_id).alias("batch")
        )
        self.routes.merge(
            join_null_safe(batch_routes_df, self.routes.read(), self.KEY, "anti"),
            DataFrame.unionByName,
        )
