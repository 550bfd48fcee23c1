"""Query plan checks for the optimizations that keep jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import (
    BROADCAST_LIMIT_KEY,
    broadcast_if_small,
    broadcast_limit,
)
from skytally.plans import csv_reports
from skytally.plans.corrections import delay_rate_restatement
from skytally.plans.dedup import deduplicate_flights
from skytally.plans.monthly_loads import MonthlyTrafficTable
from skytally.plans.typed_ingest import run_typed_ingest
from skytally.queries import discover_queries
from skytally.schemas import CAUSES, MONTHLY_KEY, ROUTE_KEY, TABLE_TYPES, to_ddl
from skytally.sources.shared import checkpoint
from skytally.sources.tables import read_table
from tests.support import golden
from tests.support.compare import assert_matches_sql, get_reference_sql
from tests.support.conditions import NO_BROADCASTS, settings
from tests.support.tables import at, make_flight, make_df, lookup, update, write_tables

QUERIES = discover_queries()
DELAY_COLUMNS = ("departure_delay", "arrival_delay")

# The flight columns each query is expected to read after column pruning.
SINGLE_SCAN_COLUMNS = {
    "monthly_flights": MONTHLY_KEY,
    "punctuality_ranking": ("year", "airline", *DELAY_COLUMNS),
    "delay_counts_view": ("airline", *DELAY_COLUMNS),
    "cancellation_view": ("origin_airport", "cancellation_reason"),
    "delay_causes_view": ("origin_airport", *CAUSES),
    "route_ranking": ("airline", *ROUTE_KEY),
    "value_domains": ("year", "month"),
    "raw_value_validation": (
        "source_file",
        *DELAY_COLUMNS,
        "cancellation_reason",
        *CAUSES,
    ),
    "unmatched_codes": ("airline", *ROUTE_KEY),
    "lookup_reconciliation": MONTHLY_KEY,
    "airline_scorecard": (
        "airline",
        "year",
        *ROUTE_KEY,
        *DELAY_COLUMNS,
        "cancellation_reason",
    ),
    "airport_scorecard": (
        "airline",
        *ROUTE_KEY,
        *DELAY_COLUMNS,
        "cancellation_reason",
        *CAUSES,
    ),
    "traffic_cube": (
        *MONTHLY_KEY,
        "destination_airport",
        *DELAY_COLUMNS,
        "cancellation_reason",
    ),
    "punctuality_trend": ("airline", "year", "month", *DELAY_COLUMNS),
    "rolling_delay_rate": ("origin_airport", "scheduled_departure", *DELAY_COLUMNS),
    "cancellation_spells": (
        "origin_airport",
        "scheduled_departure",
        "cancellation_reason",
    ),
    "arrival_delay_percentiles": ("airline", "year", "arrival_delay"),
    "delay_cause_shares": ("origin_airport", "year", *CAUSES),
    "top_delayed_routes": ("airline", "year", *ROUTE_KEY, *DELAY_COLUMNS),
    "airport_airline_shares": ("origin_airport", "year", "airline"),
    "approx_unique_routes": ("airline", *ROUTE_KEY),
    "approx_busiest_routes": ROUTE_KEY,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize("name", SINGLE_SCAN_COLUMNS)
def test_query_scans_flights_once_prunes_columns_and_aggregates_before_shuffle(
    spark, small_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)

    (scan,) = re.finditer(r"FileScan parquet \[(.*?)\].*/flights(_raw)?\.parquet", plan)
    assert set(re.findall(r"(\w+)#", scan[1])) == set(SINGLE_SCAN_COLUMNS[name])
    above_scan = plan[: scan.start()]
    assert above_scan.rindex("Aggregate") > max(
        above_scan.rindex("Exchange"), above_scan.rfind("Join")
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("punctuality_ranking", "EqualTo(year,2015)"),
        ("late_flights", "EqualTo(year,2015)"),
        ("warehouse_delay_rate", "EqualTo(year,2015)"),
        ("warehouse_monthly_flights", "EqualTo(year,2015)"),
        ("cancelled_flights", "IsNotNull(cancellation_reason)"),
        ("cancellation_view", "IsNotNull(cancellation_reason)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, name, pushed):
    assert pushed in get_executed_plan(QUERIES[name](spark, small_dir))


def test_incremental_load_pushes_down_loaded_at_filter(spark, small_dir, tmp_path):
    flights = read_table(spark, small_dir, "flights")
    report = MonthlyTrafficTable(spark, str(tmp_path))
    report.catch_up(flights.filter("year(loaded_at) <= 2015"))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(loaded_at,2015-12",
        get_executed_plan(report.pending(flights)),
    )


def test_incremental_load_prunes_earlier_load_date_partitions(spark, tmp_path):
    def add_partition(day: str) -> DataFrame:
        make_df(spark, "flights", [make_flight(loaded_at=at(day))]).write.parquet(
            f"{tmp_path}/flights/day={day}"
        )
        return spark.read.schema(
            to_ddl(TABLE_TYPES["flights"] | {"day": "date"})
        ).parquet(f"{tmp_path}/flights")

    report = MonthlyTrafficTable(spark, f"{tmp_path}/report")
    add_partition("2015-01-01")
    report.catch_up(add_partition("2015-01-02"), "day")
    (tmp_path / "flights/day=2015-01-01/trap.parquet").write_text(
        "made up for the test; reading it would fail"
    )
    report.catch_up(add_partition("2015-01-03"), "day")
    assert report.read().first().flights == 3


def test_deduplication_does_not_shuffle_unique_flights(spark, small_dir):
    plan = get_executed_plan(
        deduplicate_flights(read_table(spark, small_dir, "flights"))
    )
    above_first_scan = plan[: plan.index("FileScan")]
    assert "LeftAnti" in above_first_scan and not re.search(
        "Exchange|Sort", above_first_scan
    )


def test_rejected_csv_rows_are_written_without_a_shuffle(spark, tmp_path):
    inputs = csv_reports.CsvInputs().below(golden.write_csv_folder(tmp_path))
    assert not re.search(
        "partitioning|Aggregate",
        get_executed_plan(
            csv_reports._build_output_tables(spark, inputs, False)["rejected"]
        ),
    )


def test_typed_ingest_reads_every_row_once(spark, small_dir, tmp_path):
    raw_df = read_table(spark, small_dir, "flights_raw")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    run_typed_ingest(raw_df.mapInArrow(count_rows, raw_df.schema), str(tmp_path))
    assert rows_read.value == raw_df.count()


def test_table_is_broadcast_only_when_measured_size_is_below_limit(spark):
    def get_join_plan(text_length):
        right_df = checkpoint(
            spark.range(10).withColumn("text", F.repeat(F.lit("x"), text_length))
        )
        return get_executed_plan(
            spark.range(1000).join(broadcast_if_small(right_df), "id")
        )

    with settings(spark, NO_BROADCASTS | {BROADCAST_LIMIT_KEY: "1000"}):
        assert "BroadcastHashJoin" in get_join_plan(text_length=1)
        assert "BroadcastHashJoin" not in get_join_plan(text_length=200)


def test_default_broadcast_limit_is_small_fraction_of_executor_heap(spark):
    assert 2**20 < broadcast_limit(spark) <= 2**30 / 32


@pytest.mark.parametrize(
    "name",
    [
        "monthly_view",
        "flights_with_names",
        "csv_glob_scan",
        "csv_file_audit",
        "flight_dedup",
        "flight_history",
        "flight_updates_merge",
        "same_day_reach",
    ],
)
def test_results_match_reference_sql_without_broadcasts(spark, awkward_dir, name):
    with settings(spark, NO_BROADCASTS):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir),
            get_reference_sql(QUERIES[name]),
            awkward_dir,
        )


def test_skew_join_splits_hot_flight_key_when_updates_are_not_broadcast(spark):
    numbers = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(30_000)))
    flights = make_df(spark, "flights", [make_flight()] * 4).withColumn("n", numbers)
    skewed_df = flights.withColumns(
        {"flight_number": F.expr("if(n % 3 = 0, 1, n)"), "arrival_delay": F.hash("n")}
    )
    updates = make_df(
        spark, "flight_updates", [update(n, flight_number=n) for n in range(50)]
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, NO_BROADCASTS | skew_conf):
        result = delay_rate_restatement(skewed_df, updates)
        result.collect()
        assert "skew=true" in get_executed_plan(result)


@pytest.mark.parametrize(
    "name",
    ["airport_pagerank", "airline_network_components", "fewest_legs", "same_day_reach"],
)
def test_iterative_result_is_checkpointed_and_independent_of_cache_and_input(
    spark, tmp_path, name
):
    cached_before = spark._jsc.getPersistentRDDs().size()
    data_dir = write_tables(
        tmp_path, flights=[make_flight()], airports=lookup("airport", golden.AIRPORTS)
    )
    result = QUERIES[name](spark, data_dir)
    write_tables(tmp_path)
    assert spark._jsc.getPersistentRDDs().size() <= cached_before
    assert data_dir not in get_executed_plan(result)
    assert not result.isEmpty()
