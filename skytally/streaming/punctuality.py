"""Streaming jobs that compute delay rates and cancellation alerts from flight records."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions.counts import count_cancelled, count_flights, sum_columns
from skytally.functions.flights import all_not_null, is_late
from skytally.functions.times import hours_interval, month_label
from skytally.operators.joins import broadcast_if_small
from skytally.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY, TABLE_TYPES, to_ddl
from skytally.sources.outputs import write_and_read_back
from skytally.sources.partitioned_table import PartitionedTable
from skytally.sources.shared import scratch_folder
from skytally.streaming.job import StreamJob, create_change_sink

# Rows loaded more than this many hours after their scheduled departure are rejected as overdue.
MAX_LATENESS_HOURS = 72

# An alert requires both a minimum cancellation count and a cancellation rate of at least 1 / denominator.
ALERT_MIN_CANCELLATIONS = 2
ALERT_RATE_DENOMINATOR = 4

_DAILY_KEY = ("airline", "flight_date")
_COUNT_COLUMNS = ("flights", "late_flights")


class DailyDelayRate(StreamJob):
    """Maintains daily delay rates per airline. A flight counts once and is late if any of its rows is.

    Each micro-batch is deduplicated by flight and compared with a change log. Only the changes (new
    flights and flights that became late) are written to a new log part and added to the counts. The
    counts reference their log parts, so a batch reads only the parts that cover its dates, parts
    orphaned by an interrupted run are never read, and replaying a batch is idempotent.

    Streaming deduplication with a watermark would shuffle all duplicates of a flight to one task,
    require a state lookup for each, and silently drop rows from loads that arrive out of order.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "airline string, flight_date date, flights bigint, late_flights bigint, log_part string"
        self.rates = PartitionedTable(
            spark, f"{output}/rates", schema, month_label("flight_date")
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_overdue = F.col("loaded_at") > F.col("scheduled_departure") + hours_interval(
            MAX_LATENESS_HOURS
        )
        reject_reason = F.when(~all_not_null(FLIGHT_KEY), "incomplete_key").when(
            is_overdue, "overdue"
        )
        valid_df = stream.filter(reject_reason.isNull()).select(
            *FLIGHT_KEY,
            F.to_date("scheduled_departure").alias("flight_date"),
            is_late().alias("late"),
        )
        return {
            "rates": create_change_sink(valid_df, self._update),
            "set_aside": self.append_to(
                "set_aside",
                stream.filter(reject_reason.isNotNull()).withColumn(
                    "cause", reject_reason
                ),
            ),
        }

    def set_aside(self) -> DataFrame:
        """Return the rejected rows, with `cause` set to 'incomplete_key' or 'overdue'."""
        return self.read_appended(
            "set_aside", to_ddl(TABLE_TYPES["flights"] | {"cause": "string"})
        )

    def result(self) -> DataFrame:
        """Return the delay rates for all dates so far, including dates that are not yet final."""
        daily_df = (
            self.rates.read().groupBy(*_DAILY_KEY).agg(*sum_columns(*_COUNT_COLUMNS))
        )
        return daily_df.withColumn(
            "delay_rate", F.col("late_flights") / F.col("flights")
        )

    def logged(self, flights_df: DataFrame) -> DataFrame:
        """Return the log entries for the dates in `flights_df`, which must have the log's schema."""
        epoch_day = F.unix_date("flight_date")
        matching_rates_df = self.rates.read().join(
            flights_df.select("flight_date").distinct(), "flight_date", "semi"
        )
        log_parts, epoch_days = matching_rates_df.agg(
            F.collect_set("log_part"), F.collect_set(epoch_day)
        ).first()
        if not log_parts:
            return flights_df.limit(0)
        log_df = self.spark.read.schema(flights_df.schema).parquet(
            *(f"{self.output}/log/{part}" for part in log_parts)
        )
        return log_df.filter(
            f"flight_date IN ({', '.join(f'date_from_unix_date({day})' for day in epoch_days)})"
        )

    def _update(self, batch_df: DataFrame) -> None:
        key_cols = [*FLIGHT_SORT_KEY, "flight_date"]
        log_part = uuid.uuid4().hex
        agg_exprs = F.lit(1).alias("flights"), F.max(F.col("late").cast("int")).alias(
            "late_flights"
        )
        with scratch_folder(self.spark) as scratch_dir:
            flights_df = write_and_read_back(
                batch_df.groupBy(key_cols).agg(*agg_exprs), f"{scratch_dir}/flights"
            )
            existing_df = self.logged(flights_df).join(
                broadcast_if_small(flights_df.select(key_cols)), key_cols, "semi"
            )
            joined_df = flights_df.join(
                existing_df.groupBy(key_cols).agg(
                    F.max("late_flights").alias("was_late")
                ),
                key_cols,
                "left",
            )
            is_new = F.col("was_late").isNull()
            changes_df = joined_df.filter(
                is_new | (F.col("late_flights") > F.col("was_late"))
            )
            changes_df = write_and_read_back(
                changes_df.withColumn("flights", is_new.cast("int")).drop("was_late"),
                f"{self.output}/log/{log_part}",
            )
        increments_df = changes_df.groupBy(*_DAILY_KEY).agg(
            *sum_columns(*_COUNT_COLUMNS), F.lit(log_part).alias("log_part")
        )
        self.rates.merge(increments_df, DataFrame.unionByName)


class CancellationAlerts(StreamJob):
    """Maintains a table of the 24-hour windows in which an airport's cancellations reach the alert thresholds.

    Windows slide by six hours. There is no watermark: late-arriving rows always count, and an alert is
    retracted if they lower its rate below the threshold. The state is two counts per airport and window.
    """

    COLUMNS = ("origin_airport", "scheduled_departure", "cancellation_reason")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "origin_airport string, window_start timestamp_ntz, flights bigint, cancellations bigint"
        self.alerts = PartitionedTable(
            spark, f"{output}/alerts", schema, month_label("window_start")
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        window_counts_df = (
            stream.filter(all_not_null(("origin_airport", "scheduled_departure")))
            .groupBy(
                "origin_airport", F.window("scheduled_departure", "24 hours", "6 hours")
            )
            .agg(count_flights(), count_cancelled("cancellations"))
            .select(
                "origin_airport",
                F.col("window.start").alias("window_start"),
                "flights",
                "cancellations",
            )
        )
        # Counts never decrease, so a window below the minimum count has no earlier alert to retract.
        return {
            "alerts": create_change_sink(
                window_counts_df.filter(
                    F.col("cancellations") >= ALERT_MIN_CANCELLATIONS
                ),
                self._update,
            )
        }

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read()

    def _update(self, window_counts_df: DataFrame) -> None:
        meets_rate_threshold = F.col("cancellations") * ALERT_RATE_DENOMINATOR >= F.col(
            "flights"
        )
        self.alerts.upsert(
            window_counts_df,
            ("origin_airport", "window_start"),
            keep=meets_rate_threshold,
        )
