"""Parquet file streams, read live from a landing directory or replayed from a stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.times import epoch_seconds
from skytally.sources import files
from skytally.sources.shared import scratch_folder
from skytally.streaming.job import StreamJob

REPLAY_BATCHES = 3


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a landing directory or its subdirectories.

    With `batch_bytes`, a backlog is processed in micro-batches of about that size, so a failure reprocesses only one.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(landing_dir)


def assign_batches_by_arrival(
    df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> Column:
    """Return a batch ID that splits rows into roughly equal batches by `loaded_at`, keeping each load together."""
    arrival_time = epoch_seconds(F.col("loaded_at"))
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.select(arrival_time.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.1 / num_batches
    )
    return sum(
        ((arrival_time > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def assign_batches_by_source_file(num_batches: int = REPLAY_BATCHES) -> Column:
    """Return a batch ID based on a hash of `source_file`, keeping each file in one batch."""
    return F.pmod(F.xxhash64("source_file"), F.lit(num_batches))


def replay(df: DataFrame, batch_id: Column, job: StreamJob) -> DataFrame:
    """Replay stored rows through a new streaming job batch by batch, and return its result.

    The rows are partitioned by batch in one pass. Each batch is then moved into a landing directory, and
    the job is restarted from its checkpoint to process it, as a scheduler would do when new files arrive.
    """
    spark = df.sparkSession
    with scratch_folder(spark) as scratch_dir:
        staging_dir = f"{scratch_dir}/waiting"
        landing_dir = f"{scratch_dir}/landing"
        df.select(*job.COLUMNS, batch_id.alias("batch")).write.partitionBy(
            "batch"
        ).parquet(staging_dir)
        files.make_folder(spark, landing_dir)
        stream = read_landing_stream(spark, landing_dir, df.select(*job.COLUMNS).schema)

        batch_dirs = files.list_child_names(spark, staging_dir, "batch=")
        for batch_dir in sorted(
            batch_dirs, key=lambda name: int(name.removeprefix("batch="))
        ):
            files.move(
                spark, f"{staging_dir}/{batch_dir}", f"{landing_dir}/{batch_dir}"
            )
            job.catch_up(stream)
        if not batch_dirs:
            # Run once on empty input so that the job's tables are still created.
            job.catch_up(stream)
    return job.result()
