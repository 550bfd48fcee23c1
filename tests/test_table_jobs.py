"""Tests for the jobs that build and maintain flight tables. The invalid values are synthetic test data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skytally.plans.corrections import CorrectedFlights, run_merge
from skytally.plans.dedup import run_dedup
from skytally.plans.history import read_flights_as_of, run_history
from skytally.plans.monthly_loads import MonthlyTrafficTable
from skytally.plans.typed_ingest import run_typed_ingest
from skytally.sources.outputs import require_latest_version, read_output
from tests.support.compare import assert_rows_equal
from tests.support.conditions import stopped_before_publishing
from tests.support.tables import at, make_flight, make_df, raw_flight, update


def test_ingest_partitions_by_year_quarantines_invalid_rows_and_replaces_output(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    run_typed_ingest(
        make_df(
            spark, "flights_raw", [raw_flight(year="1999"), raw_flight(distance="far")]
        ),
        output_dir,
    )
    rows = [
        raw_flight(departure_delay="+7", month="13", airline=" aa"),
        raw_flight(year="2016", weather_delay=" 7.25 ", airline=""),
        raw_flight(departure_delay="7.0", weather_delay="7,5", airline=""),
    ]
    typed_df = run_typed_ingest(make_df(spark, "flights_raw", rows), output_dir)

    assert_rows_equal(
        typed_df.select("year", "month", "airline", "departure_delay", "weather_delay"),
        [(2015, 13, " aa", 7, None), (2016, 1, None, 0, 7.25)],
    )
    partition_dirs = Path(require_latest_version(spark, output_dir), "flights").glob(
        "year=*"
    )
    assert sorted(path.name for path in partition_dirs) == ["year=2015", "year=2016"]
    assert_rows_equal(
        read_output(spark, output_dir, "quarantine").select(
            "airline", "departure_delay", "failed_columns"
        ),
        [("", "7.0", ["departure_delay", "weather_delay"])],
    )


def test_dedup_keeps_one_intact_row_from_latest_load(spark, tmp_path):
    latest_loaded_at = at("2015-02-01 00:00")
    rows = [
        make_flight(distance=999, arrival_delay=99),
        make_flight(distance=None, arrival_delay=50, loaded_at=latest_loaded_at),
        make_flight(distance=400, arrival_delay=None, loaded_at=latest_loaded_at),
        make_flight(flight_number=None),
        make_flight(flight_number=None),
    ]
    deduped_df = run_dedup(make_df(spark, "flights", rows), str(tmp_path))
    assert_rows_equal(
        deduped_df.select("distance", "arrival_delay", "loaded_at", "copies"),
        [(400, None, latest_loaded_at, 3)],
    )
    assert read_output(spark, str(tmp_path), "incomplete_key").count() == 2


FLIGHTS = [
    make_flight(flight_number=1),
    make_flight(flight_number=1),
    make_flight(flight_number=2),
    make_flight(flight_number=None),
    make_flight(flight_number=5, scheduled_departure=at("2015-06-01 08:00")),
]
OLDER_UPDATES = [
    update(1, flight_number=1, arrival_delay=10),
    update(2, flight_number=2),
    update(3, "delete", flight_number=3),
]
NEWER_UPDATES = [
    update(4, flight_number=1, arrival_delay=None),
    update(5, "delete", flight_number=2),
    update(6, flight_number=3, arrival_delay=30),
    update(7, "hold", flight_number=1),
    update(8, flight_number=None),
]
EXPECTED_MERGED_ROWS = [(1, None, 4), (3, 30, 6), (None, 0, None), (5, 0, None)]


def select_flight_state(flights):
    return flights.select("flight_number", "arrival_delay", "update_id")


def test_interrupted_merge_leaves_table_unchanged_and_completes_on_rerun(
    spark, tmp_path
):
    flights = make_df(spark, "flights", FLIGHTS)
    updates = make_df(spark, "flight_updates", NEWER_UPDATES + OLDER_UPDATES)
    with stopped_before_publishing(after=2):
        run_merge(flights, updates, str(tmp_path))
    assert CorrectedFlights(spark, f"{tmp_path}/flights").read().filter(
        "update_id IS NULL"
    ).count() == len(FLIGHTS)

    for _ in range(2):
        assert_rows_equal(
            select_flight_state(run_merge(flights, updates, str(tmp_path))),
            EXPECTED_MERGED_ROWS,
        )
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/quarantine", "updates").select("update_id"),
        [(7,), (8,)],
    )


@pytest.mark.parametrize(
    "merges", [(OLDER_UPDATES, NEWER_UPDATES), (NEWER_UPDATES, OLDER_UPDATES)]
)
def test_merges_are_order_independent_and_leave_other_partitions_unchanged(
    spark, tmp_path, merges
):
    target = CorrectedFlights(spark, str(tmp_path))
    target.initialize(make_df(spark, "flights", FLIGHTS))
    june_partition = target.table.manifest().partitions["2015-6-1"]
    for updates in merges:
        target.merge(make_df(spark, "flight_updates", updates))
    assert_rows_equal(select_flight_state(target.read()), EXPECTED_MERGED_ROWS)
    assert target.table.manifest().partitions["2015-6-1"] == june_partition


def test_loads_resume_after_interruption_without_double_counting(spark, tmp_path):
    flights = make_df(
        spark,
        "flights",
        [
            make_flight(month=1, loaded_at=at("2015-01-10")),
            make_flight(month=12, loaded_at=at("2015-12-10"), arrival_delay=5),
            make_flight(month=12, loaded_at=at("2016-01-02"), cancellation_reason="B"),
            make_flight(year=None, loaded_at=at("2017-03-01")),
        ],
    )
    report = MonthlyTrafficTable(spark, str(tmp_path))
    with stopped_before_publishing(after=1):
        report.catch_up(flights)
    january_partition = report.table.manifest().partitions["2015-1"]

    assert report.catch_up(flights) == ["2016", "2017"]
    assert report.catch_up(flights) == []
    report.add_load("2016", flights)
    assert_rows_equal(
        report.read().drop("airline", "origin_airport"),
        [
            (2015, 1, 1, 0, 0, at("2015-01-10")),
            (2015, 12, 2, 1, 1, at("2016-01-02")),
            (None, 1, 1, 0, 0, at("2017-03-01")),
        ],
    )
    assert report.table.manifest().partitions["2015-1"] == january_partition

    report.add_load("backfill", flights)
    assert report.read().agg(F.sum("flights")).first()[0] == 8


def test_new_rows_in_partially_loaded_year_are_counted_once(spark, tmp_path):
    january = make_flight()
    june = make_flight(month=6, loaded_at=at("2015-06-01 00:00:00.000001"))
    report = MonthlyTrafficTable(spark, str(tmp_path))
    runs = [
        report.catch_up(make_df(spark, "flights", rows))
        for rows in ([january], [january, june], [january, june])
    ]
    assert runs == [["2015"], ["2015"], []]
    assert_rows_equal(report.read().select("month", "flights"), [(1, 1), (6, 1)])


def test_fully_loaded_year_is_skipped_and_invalid_periods_go_to_unknown_partition(
    spark, tmp_path
):
    invalid_periods = ((15, 1), (2014, 13), (7, 0))
    invalid_rows = [
        make_flight(year=year, month=month, loaded_at=at("2014-05-01"))
        for year, month in invalid_periods
    ]
    report = MonthlyTrafficTable(spark, str(tmp_path))
    report.add_load("2015", make_df(spark, "flights", [make_flight()]))
    assert report.catch_up(
        make_df(spark, "flights", [*invalid_rows, make_flight()])
    ) == ["2014"]
    assert set(report.table.manifest().partitions) == {"2015-1", "unknown"}
    assert_rows_equal(
        report.read().select("year", "month", "flights"),
        [(15, 1, 1), (2014, 13, 1), (7, 0, 1), (2015, 1, 1)],
    )


def test_update_rewrites_only_its_date_partition(spark, tmp_path):
    def make_key(day: int, flight_number: int) -> dict:
        return {
            "flight_number": flight_number,
            "scheduled_departure": at(f"2015-01-{day:02} 08:00"),
        }

    target = CorrectedFlights(spark, str(tmp_path))
    target.initialize(
        make_df(
            spark,
            "flights",
            [make_flight(**make_key(day, n)) for day in range(1, 32) for n in range(3)],
        )
    )
    target.merge(make_df(spark, "flight_updates", [update(1, **make_key(9, 0))]))
    assert read_output(spark, str(tmp_path), "data").count() == 3
    assert_rows_equal(target.read().groupBy("update_id").count(), [(None, 92), (1, 1)])


def test_history_has_one_version_per_change_and_validity_gap_after_delete(
    spark, tmp_path
):
    days = [at(f"2015-02-{i + 1:02}") for i in range(9)]
    flights = [
        make_flight(arrival_delay=1, loaded_at=days[0]),
        make_flight(arrival_delay=1, loaded_at=days[1]),
        make_flight(arrival_delay=None, loaded_at=days[2]),
        make_flight(arrival_delay=2, loaded_at=days[2]),
        make_flight(arrival_delay=99, loaded_at=days[8]),
        make_flight(flight_number=2, loaded_at=days[5]),
        make_flight(flight_number=None),
    ]
    updates = [
        update(5, arrival_delay=3, loaded_at=days[3]),
        update(4, arrival_delay=98, loaded_at=days[4]),
        update(6, "delete", loaded_at=days[5]),
        update(7, arrival_delay=3, loaded_at=days[6]),
        update(8, "hold", loaded_at=days[7]),
        update(9, "delete", flight_number=3),
    ]
    output_dir = str(tmp_path)
    history = run_history(
        make_df(spark, "flights", flights * 2),
        make_df(spark, "flight_updates", updates),
        output_dir,
    )
    assert_rows_equal(
        history.select(
            "flight_number", "arrival_delay", "valid_from", "valid_to", "version"
        ),
        [
            (1, 1, days[0], days[2], 1),
            (1, 2, days[2], days[3], 2),
            (1, 3, days[3], days[5], 3),
            (1, 3, days[6], None, 4),
            (2, 0, days[5], None, 1),
        ],
    )
    for as_of, expected in (
        ("2015-01-31", []),
        ("2015-02-03", [(1, 2)]),
        ("2015-02-06 00:00", [(2, 0)]),
    ):
        assert_rows_equal(
            read_flights_as_of(spark, output_dir, as_of).select(
                "flight_number", "arrival_delay"
            ),
            expected,
        )
    assert [
        read_output(spark, output_dir, f"unusable_{name}").count()
        for name in ("flights", "updates")
    ] == [2, 1]
