"""Tests for streaming jobs across failures, restarts and micro-batch boundary edge cases."""

from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from skytally.schemas import TABLE_TYPES, to_ddl
from skytally.sources.tables import read_tables, table_path
from skytally.streaming import sql
from skytally.streaming.feeds import read_landing_stream
from skytally.streaming.ingest import FlightUpdates, RawIngest
from skytally.streaming.punctuality import CancellationAlerts, DailyDelayRate
from skytally.streaming.traffic import MonthlyFlights, NewRoutes
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.conditions import stopped_before_publishing
from tests.support.tables import make_arrow_table, at, make_flight, raw_flight, update


class LandingFolder:
    """A landing directory that feeds one table's rows to a stream, one Parquet file at a time."""

    def __init__(self, spark, base_dir, table):
        self.folder = base_dir / "landing"
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_landing_stream(
            spark, str(self.folder), to_ddl(TABLE_TYPES[table])
        )

    def deliver(self, *rows):
        """Write the rows to a hidden file, then rename it so that queries never read a partial file."""
        temp_path = self.folder / "_incoming"
        pq.write_table(make_arrow_table(self.table, rows), temp_path)
        temp_path.rename(self.folder / f"{next(self.numbers)}.parquet")
        return self.stream


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between the sink's commit and Spark's."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("kind", "table", "lookups", "statement"),
    [
        (RawIngest, "flights_raw", (), sql.STREAM_RAW_INGEST),
        (FlightUpdates, "flight_updates", (), sql.STREAM_FLIGHT_UPDATES),
        (
            MonthlyFlights,
            "flights",
            ("airlines", "airports"),
            sql.STREAM_MONTHLY_FLIGHTS,
        ),
        (NewRoutes, "flights", (), sql.STREAM_NEW_ROUTES),
        (DailyDelayRate, "flights", (), sql.STREAM_DAILY_DELAY_RATE),
        (CancellationAlerts, "flights", (), sql.STREAM_CANCELLATION_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, tmp_path, kind, table, lookups, statement
):
    rows = sorted(
        pq.read_table(table_path(awkward_dir, table)).to_pylist(),
        key=lambda row: row.get("loaded_at", 0),
    )
    landing = LandingFolder(spark, tmp_path, table)
    midpoint = len(rows) // 2

    def create_job():
        return kind(
            spark, str(tmp_path / "out"), *read_tables(spark, awkward_dir, *lookups)
        )

    create_job().catch_up(landing.deliver(*rows[:midpoint]))
    delete_last_commits(tmp_path / "out")
    create_job().catch_up(landing.deliver(*rows[midpoint:]))
    assert_matches_sql(create_job().result(), statement, awkward_dir)


def test_running_job_processes_new_files(spark, awkward_dir, tmp_path):
    job = MonthlyFlights(
        spark,
        str(tmp_path / "out"),
        *read_tables(spark, awkward_dir, "airlines", "airports"),
    )
    landing = LandingFolder(spark, tmp_path, "flights")
    (query,) = job.start(landing.stream, processingTime="0 seconds")
    try:
        for total in (1, 2):
            landing.deliver(make_flight())
            query.processAllAvailable()
            assert_rows_equal(
                job.result().select("origin_name", "flights"), [("Ash", total)]
            )
    finally:
        query.stop()


def test_raw_ingest_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    # The malformed values are synthetic test data.
    rows = [
        raw_flight(departure_delay="+7", arrival_delay=""),
        raw_flight(arrival_delay="NA", cancellation_reason="E"),
        raw_flight(arrival_delay="007", cancellation_reason="E"),
    ]
    job = RawIngest(spark, str(tmp_path / "out"))
    job.catch_up(LandingFolder(spark, tmp_path, "flights_raw").deliver(*rows))
    assert_rows_equal(
        job.accepted().select("departure_delay", "arrival_delay"), [(7, None)]
    )
    assert_rows_equal(
        job.quarantine().select("arrival_delay", "cause"),
        [("NA", "bad_delay"), ("007", "bad_reason")],
    )


def test_stale_upsert_does_not_restore_deleted_flight(spark, tmp_path):
    job = FlightUpdates(spark, str(tmp_path / "out"))
    landing = LandingFolder(spark, tmp_path, "flight_updates")
    job.catch_up(landing.deliver(update(5, "delete"), update(9, "UPSERT")))
    job.catch_up(landing.deliver(update(4)))
    assert job.result().isEmpty()
    job.catch_up(landing.deliver(update(6)))
    assert_rows_equal(job.result().select("update_id"), [(6,)])
    assert_rows_equal(job.quarantine().select("update_id"), [(9,)])


def test_routes_from_load_split_across_batches_have_same_count(spark, tmp_path):
    job = NewRoutes(spark, str(tmp_path / "out"))
    landing = LandingFolder(spark, tmp_path, "flights")
    job.catch_up(landing.deliver(make_flight(destination_airport=None)))
    job.catch_up(
        landing.deliver(
            make_flight(),
            make_flight(destination_airport=None, loaded_at=at("2019-01-01")),
        )
    )
    first_loaded_at = make_flight()["loaded_at"]
    assert_rows_equal(
        job.result(),
        [
            ("AA", "XXA", None, first_loaded_at, 2),
            ("AA", "XXA", "XXB", first_loaded_at, 2),
        ],
    )


def test_late_rows_retract_alerts_after_interruption(spark, tmp_path):
    job = CancellationAlerts(spark, str(tmp_path / "out"))
    landing = LandingFolder(spark, tmp_path, "flights")
    job.catch_up(
        landing.deliver(
            *[make_flight(cancellation_reason="B")] * 2, *[make_flight()] * 6
        )
    )
    landing.deliver(
        make_flight(scheduled_departure=at("2015-01-10 00:00") - timedelta(seconds=1))
    )
    with stopped_before_publishing():
        job.catch_up(landing.stream)
    assert job.result().count() == 4

    job.catch_up(landing.stream)
    assert_rows_equal(
        job.result(),
        [("XXA", at("2015-01-10 00:00"), 8, 2), ("XXA", at("2015-01-10 06:00"), 8, 2)],
    )


def test_far_future_departure_does_not_expire_other_flights(spark, tmp_path):
    departure = make_flight()["scheduled_departure"]
    deadline = departure + timedelta(hours=72)
    future_flight = make_flight(scheduled_departure=at("2099-01-01"), arrival_delay=1)
    job = DailyDelayRate(spark, str(tmp_path / "out"))
    landing = LandingFolder(spark, tmp_path, "flights")
    job.catch_up(
        landing.deliver(make_flight(), future_flight, make_flight(airline=None))
    )
    job.catch_up(landing.deliver(future_flight | {"loaded_at": deadline}))
    job.catch_up(
        landing.deliver(
            make_flight(loaded_at=deadline, arrival_delay=9),
            make_flight(loaded_at=deadline, flight_number=2),
            make_flight(loaded_at=deadline + timedelta(seconds=1), flight_number=3),
        )
    )
    assert_rows_equal(
        job.result(),
        [("AA", departure.date(), 2, 1, 0.5), ("AA", date(2099, 1, 1), 1, 1, 1.0)],
    )
    assert_rows_equal(
        job.set_aside().select("flight_number", "cause"),
        [(1, "incomplete_key"), (3, "overdue")],
    )


def test_out_of_order_load_is_counted_and_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    june_flight = make_flight(
        scheduled_departure=at("2015-06-01 08:00"), loaded_at=at("2015-06-01 12:00")
    )
    job = DailyDelayRate(spark, str(tmp_path / "out"))
    landing = LandingFolder(spark, tmp_path, "flights")
    job.catch_up(
        landing.deliver(make_flight(), make_flight(flight_number=2), june_flight)
    )
    june_partition = job.rates.manifest().partitions["2015-6"]

    job.catch_up(
        landing.deliver(
            make_flight(arrival_delay=9),
            make_flight(flight_number=3),
            make_flight(flight_number=4),
        )
    )
    assert_rows_equal(
        job.result(),
        [("AA", date(2015, 1, 10), 4, 1, 0.25), ("AA", date(2015, 6, 1), 1, 0, 0.0)],
    )
    assert job.rates.manifest().partitions["2015-6"] == june_partition


def test_each_route_is_written_once_when_batches_are_replayed(spark, tmp_path):
    job = NewRoutes(spark, str(tmp_path / "out"))
    landing = LandingFolder(spark, tmp_path, "flights")
    for destination in ("P", "Q", "R"):
        job.catch_up(
            landing.deliver(
                make_flight(destination_airport="P"),
                make_flight(destination_airport=destination),
            )
        )
        delete_last_commits(tmp_path / "out")
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/routes/**/*.parquet")
        )
        == 3
    )
    assert_rows_equal(
        job.announcements(after_batch=0).select("destination_airport", "batch"),
        [("Q", 1), ("R", 2)],
    )


def test_log_stores_only_changes_and_lookups_prune_by_date(spark, tmp_path):
    def make_flight_on(day: int, **columns) -> dict:
        return make_flight(
            scheduled_departure=at(f"2015-01-{day} 08:00"),
            loaded_at=at(f"2015-01-{day} 12:00"),
            **columns,
        )

    job = DailyDelayRate(spark, str(tmp_path / "out"))
    landing = LandingFolder(spark, tmp_path, "flights")
    for batch in (
        [make_flight_on(10)] * 50,
        [make_flight_on(11)],
        [make_flight_on(10), make_flight_on(10, arrival_delay=5), make_flight_on(12)],
    ):
        job.catch_up(landing.deliver(*batch))
    log_df = spark.read.parquet(f"{tmp_path}/out/log/*")
    assert log_df.count() == 4
    matched_df = job.logged(log_df.filter("flight_date = '2015-01-11'"))
    assert (len(matched_df.inputFiles()), matched_df.count()) == (1, 1)

    with stopped_before_publishing():
        job.catch_up(landing.deliver(make_flight_on(11, flight_number=2)))
    job.catch_up(landing.stream)
    assert_rows_equal(
        job.result().select("flights", "late_flights"), [(1, 1), (2, 0), (1, 0)]
    )


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    job = NewRoutes(spark, str(tmp_path / "out"))
    landing = LandingFolder(spark, tmp_path, "flights")
    for destination in ("P", "Q"):
        landing.deliver(make_flight(destination_airport=destination))
    job.catch_up(
        read_landing_stream(
            spark, str(landing.folder), landing.stream.schema, batch_bytes=1
        )
    )
    assert_rows_equal(job.announcements().select("batch"), [(0,), (1,)])
