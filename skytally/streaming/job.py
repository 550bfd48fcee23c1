"""Base class and helpers for streaming jobs: output directory, trigger, and append and change sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.session import default_settings

# Use the RocksDB state store, which spills to disk, unless the session already configures a provider.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streaming queries whose tables and checkpoints are stored under `output`, a directory on shared storage.

    A job restarted on the same directory resumes from its checkpoints. Every sink either
    commits each batch exactly once or is idempotent.
    """

    # Input columns required by the job.
    COLUMNS: ClassVar[tuple[str, ...]] = ("*",)

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with a trigger such as `processingTime="1 minute"`."""
        sinks = self.sinks(stream)
        with default_settings(self.spark, _get_state_settings(self.spark)):
            return [
                sink.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, sink in sinks.items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Create an exactly-once sink that appends rows to one of the job's Parquet tables."""
        return df.writeStream.format("parquet").option("path", f"{self.output}/{name}")

    def read_appended(self, name: str, schema: str) -> DataFrame:
        """Read the committed rows of a table written by `append_to`."""
        return self.spark.read.schema(schema).parquet(f"{self.output}/{name}")


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return _STATE_SETTINGS
    # State partitions are never coalesced, and opening the default 200 would dominate runtime in local mode.
    return _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
    }


def create_change_sink(
    df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create a sink that passes each micro-batch's new or updated rows to the idempotent `process_batch`."""
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
