"""Check that peak task memory does not scale with the flights table and that its files stay sorted by date.

Memory metrics come from Spark's event log, so the jobs run in a separate session and process.
"""

import json
import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import timestamp_literal, minutes
from skytally.plans.corrections import CorrectedFlights, run_merge
from skytally.schemas import TABLE_TYPES
from skytally.session import build_session
from skytally.sources import partitioned_table
from skytally.sources.shared import checkpoint
from tests.support.conditions import NO_BROADCASTS, settings
from tests.support.tables import make_flight, make_df, update

FEW, MANY = 40_000, 320_000

# Scale down Spark's memory page size and shuffle partition size to match the small test tables.
SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.shuffle.compress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}

# One late-arriving flight record for each day of January and February.
UPDATES = [
    update(
        100 * month + day,
        flight_number=-1,
        scheduled_departure=datetime(2015, month, day),
    )
    for month, days in ((1, 31), (2, 28))
    for day in range(1, days + 1)
]


def make_two_months_of_flights(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate flights in one partition, ordered by departure and checkpointed so constant columns are shuffled too."""
    default_columns = {
        name: F.lit(make_flight().get(name)).cast(dtype)
        for name, dtype in TABLE_TYPES["flights"].items()
    }
    departure = timestamp_literal("2015-01-01") + minutes(
        F.floor(F.col("id") * 59 * 24 * 60 / num_rows)
    )
    overrides = {"flight_number": F.col("id"), "scheduled_departure": departure}
    return checkpoint(
        spark.range(num_rows, numPartitions=1)
        .withColumns(default_columns | overrides)
        .drop("id")
    )


def run_with_event_log(folder: Path) -> None:
    partitioned_table.ROWS_PER_CHUNK = 5_000
    (folder / "events").mkdir()
    path_conf = {
        "spark.eventLog.dir": str(folder / "events"),
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    with build_session("local[2]", SETTINGS | path_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        for num_rows in (FEW, MANY):
            target = CorrectedFlights(spark, f"{folder}/{num_rows}")
            spark.sparkContext.setLocalProperty("step", f"initialize {num_rows}")
            target.initialize(make_two_months_of_flights(spark, num_rows))
            spark.sparkContext.setLocalProperty("step", f"merge {num_rows}")
            target.merge(make_df(spark, "flight_updates", UPDATES))
            assert target.read().count() == num_rows + len(UPDATES)


@pytest.fixture(scope="module")
def peak_memory(tmp_path_factory) -> Counter:
    folder = tmp_path_factory.mktemp("memory")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_with_event_log, folder).result()

    (event_log,) = folder.glob("events/local-*")
    step_by_stage, peak_by_step = {}, Counter()
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            step_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"]["step"]
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            step = step_by_stage[event["Stage ID"]]
            peak_by_step[step] = max(
                peak_by_step[step], event["Task Metrics"]["Peak Execution Memory"]
            )
    return peak_by_step


@pytest.mark.parametrize("step", ["initialize", "merge"])
def test_peak_task_memory_less_than_doubles_with_8x_rows(peak_memory, step):
    assert 0 < peak_memory[f"{step} {MANY}"] < 2 * peak_memory[f"{step} {FEW}"]


@pytest.mark.parametrize("conditions", [{}, NO_BROADCASTS])
def test_merge_writes_files_sorted_by_date_and_preserves_session_conf(
    spark, tmp_path, conditions
):
    with settings(spark, conditions):
        conf_before = spark.conf.getAll
        merged_df = run_merge(
            make_two_months_of_flights(spark, 1000),
            make_df(spark, "flight_updates", UPDATES),
            str(tmp_path),
        )
        assert spark.conf.getAll == conf_before
    assert merged_df.count() == 1000 + len(UPDATES)
    dates_per_file = [
        pq.read_table(file)["_partition"].to_pylist()
        for file in tmp_path.glob("flights/**/*.parquet")
    ]
    assert dates_per_file and dates_per_file == [
        sorted(dates) for dates in dates_per_file
    ]
