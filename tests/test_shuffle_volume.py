"""Check that row-level jobs shuffle flights once, with only the required columns, and handle edge cases correctly."""

import re
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analytics import chains, rebooking
from skytally.operators import repeats
from skytally.operators.joins import BLOOM_MAX_BITS_KEY, left_join_sparse
from skytally.plans import corrections
from skytally.queries import discover_queries
from skytally.schemas import FLIGHT_KEY
from skytally.sources.shared import checkpoint, keep_as_table
from skytally.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_reference_sql,
)
from tests.support.conditions import NO_BROADCASTS, settings
from tests.support.tables import at, make_flight, make_df, update, write_tables
from tests.test_scaling import get_executed_plan

QUERIES = discover_queries()


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange", plan))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame with adaptive execution disabled and return the total shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def make_flights_with_duplicate_keys() -> list[dict]:
    """Generate flights with low-cardinality keys to force ties and conflicting duplicates; any sampled column may be null."""
    rng = Random(3)
    choices = {
        "airline": ["AA", "aa", ""],
        "flight_number": [1, 2],
        "tail_number": ["T1", "T2", "T3", "T4", "T5", "T6", "T7", ""],
        "origin_airport": ["A", "B"],
        "destination_airport": ["A", "B"],
        "scheduled_departure": [
            at("2015-02-25") + timedelta(hours=6 * n) for n in range(120)
        ],
        "departure_delay": [-1500, -1, 0, 0, 360, 1440, 4000],
        "arrival_delay": [-5, 0, 10, 30],
        "late_aircraft_delay": [-1.0, 0.0, 2.5, 20.0],
        "cancellation_reason": [None, None, "", "A"],
    }

    def sample_values() -> dict:
        return {
            name: rng.choice(values) if rng.random() > 0.03 else None
            for name, values in choices.items()
        }

    return [make_flight(**sample_values()) for _ in range(1200)]


@pytest.mark.parametrize("hot_copies", [0, 100])
@pytest.mark.parametrize("name", ["cancellation_rebooking", "delay_chains"])
def test_duplicates_and_nulls_match_reference_sql_across_partitions(
    spark, tmp_path, monkeypatch, name, hot_copies
):
    monkeypatch.setattr(repeats, "_SMALL_TASK_ROWS", 100)
    hot_row = make_flight(
        origin_airport="A",
        destination_airport="B",
        scheduled_departure=at("2015-03-08 06:00"),
    )
    revisions = [
        hot_row,
        hot_row | {"departure_delay": 7, "arrival_delay": 9},
        hot_row | {"late_aircraft_delay": 4.0},
    ]
    data_dir = write_tables(
        tmp_path, flights=make_flights_with_duplicate_keys() + revisions * hot_copies
    )
    with settings(spark, NO_BROADCASTS):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
        )


def test_rebooking_deduplicates_and_sorts_flights_in_one_shuffle(
    spark, medium_dir, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return keep_as_table(df)

    monkeypatch.setattr(rebooking, "keep_as_table", capture_plan)
    flights = read_table(spark, medium_dir, "flights")
    rebooking.cancellation_rebooking(flights.union(flights))
    assert list(map(shuffles, plans)) == [1]


def test_rebooking_matches_replacement_flights_by_actual_departure_date(spark):
    def make_scheduled_flight(flight_number, day_and_time, **columns):
        return make_flight(
            flight_number=flight_number,
            scheduled_departure=at(f"2015-01-{day_and_time}"),
            **columns,
        )

    flights = [
        make_scheduled_flight(1, "10 00:10", cancellation_reason="A"),
        make_scheduled_flight(2, "10 00:40", cancellation_reason="A"),
        make_scheduled_flight(3, "10 23:00", cancellation_reason="A"),
        make_scheduled_flight(4, "10 23:59", cancellation_reason="A"),
        make_scheduled_flight(11, "09 23:30", departure_delay=5),
        make_scheduled_flight(11, "09 23:30", departure_delay=60),
        make_scheduled_flight(12, "10 01:00"),
        make_scheduled_flight(13, "11 00:05", departure_delay=-10),
        make_scheduled_flight(14, "09 12:00", departure_delay=3 * 24 * 60),
        make_scheduled_flight(15, "12 13:00"),
    ]
    result = rebooking.cancellation_rebooking(make_df(spark, "flights", flights))
    assert_rows_equal(
        result.select("flight_number", "next_flight_number"),
        [(1, 11), (2, 12), (3, 13), (4, 14)],
    )


def test_delay_chains_shuffle_legs_once_then_only_partial_chains(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(repeats, "_SMALL_TASK_ROWS", 100)
    plan = get_executed_plan(QUERIES["delay_chains"](spark, medium_dir))
    assert shuffles(plan) == 2
    assert shuffles(plan[plan.rindex("Window") :]) == 1


def test_delay_chains_use_max_of_each_delay_across_duplicate_legs(spark):
    first = make_flight(arrival_delay=None)
    second = make_flight(
        scheduled_departure=at("2015-01-10 10:00"),
        origin_airport="XXB",
        destination_airport="XXC",
    )
    third = make_flight(
        scheduled_departure=at("2015-01-10 12:00"),
        origin_airport="XXC",
        late_aircraft_delay=1.0,
    )
    flights = [
        first,
        first | {"arrival_delay": 30},
        second | {"arrival_delay": 20, "late_aircraft_delay": None},
        second | {"arrival_delay": -5, "late_aircraft_delay": 15.0},
        second
        | {"scheduled_departure": at("2015-01-10 11:00"), "destination_airport": None},
        third,
        third,
    ]
    result = chains.delay_chains(make_df(spark, "flights", flights))
    assert_rows_equal(
        result, [("T1", first["scheduled_departure"], "XXA", "XXB", 30, 2, 16.0)]
    )


def test_restatement_checkpoints_only_required_update_columns(
    spark, small_dir, monkeypatch
):
    checkpointed_columns = set()

    def capture_columns(df):
        checkpointed_columns.update(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(corrections, "checkpoint", capture_columns)
    QUERIES["delay_rate_restatement"](spark, small_dir)
    assert checkpointed_columns == {
        *FLIGHT_KEY,
        "update_id",
        "change_type",
        "year",
        "month",
        "late",
    }


def test_restatement_shuffles_few_flights_when_updates_are_not_broadcast(
    spark, tmp_path
):
    flights = [make_flight(flight_number=number) for number in range(10_000)]
    updates = [
        update(number, "delete", flight_number=number)
        for number in range(0, 10_000, 100)
    ]
    with settings(spark, NO_BROADCASTS):
        data_dir = write_tables(tmp_path, flights=flights, flight_updates=updates)
        result = QUERIES["delay_rate_restatement"](spark, data_dir)
        assert 2 * len(updates) <= count_shuffled_rows(result) < len(flights) / 10
        assert_rows_equal(result, [("AA", 2015, 1, 10_000, 9_900, 0, 0, 0.0, 0.0)])


@pytest.mark.parametrize("filter_size", [{}, {BLOOM_MAX_BITS_KEY: "1"}])
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_restatement_without_broadcasts_matches_sql_regardless_of_bloom_filter_limit(
    request, spark, folder, filter_size
):
    query = QUERIES["delay_rate_restatement"]
    data_dir = request.getfixturevalue(folder)
    with settings(spark, NO_BROADCASTS | filter_size):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("conditions", [{}, NO_BROADCASTS])
def test_restatement_removes_all_matching_duplicates_and_keeps_null_key_flights(
    spark, conditions
):
    flights = [
        make_flight(arrival_delay=5),
        make_flight(month=None),
        make_flight(flight_number=None),
        make_flight(flight_number=2),
    ] * 2
    updates = [
        update(1, "delete"),
        update(2, departure_delay=None),
        update(3, "delete", flight_number=None),
    ] * 2
    tables = make_df(spark, "flights", flights), make_df(
        spark, "flight_updates", updates
    )
    with settings(spark, conditions):
        assert_rows_equal(
            corrections.delay_rate_restatement(*tables),
            [
                ("AA", 2015, 1, 6, 5, 2, 0, 1 / 3, 0.0),
                ("AA", 2015, None, 2, 0, 0, 0, 0.0, None),
            ],
        )


@pytest.mark.parametrize(("count", "kind"), [(0, "bigint"), (5, "bigint"), (5, "int")])
def test_sparse_left_join_keeps_all_rows_and_finds_all_matches(spark, count, kind):
    right_df = checkpoint(
        spark.range(count).select(F.col("id").cast(kind), F.lit("found").alias("mark"))
    )
    with settings(spark, NO_BROADCASTS):
        result = left_join_sparse(spark.range(500), right_df, ["id"])
        assert_rows_equal(
            result,
            [(number, "found" if number < count else None) for number in range(500)],
        )
