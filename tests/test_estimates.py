"""Tests comparing sketch and sample estimates with exact results, including on data that exceeds sketch capacity."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from skytally.estimates import queries, sampling
from skytally.sources.tables import read_table, table_path
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.conditions import NO_BROADCASTS, settings
from tests.support.tables import make_flight, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset whose route and aircraft cardinality far exceeds sketch capacity.

    A third of the rows are duplicates of a single flight.
    """
    rng = np.random.default_rng(5)
    size = 80_000
    route_ids = np.where(
        rng.random(size) < 0.8, np.arange(size) + 1000, rng.geometric(0.02, size)
    )
    rows = [
        make_flight(
            month=i % 3 + 1,
            tail_number=f"T{i // 2}",
            origin_airport=f"P{route_id % 500}",
            destination_airport=f"P{route_id // 500}",
            departure_delay=int(delay),
        )
        for i, (route_id, delay) in enumerate(
            zip(route_ids, rng.exponential(300, size) - 400, strict=True)
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        flights=rows + [make_flight(arrival_delay=9)] * (size // 2),
    )


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "crowded_dir"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, pq.read_table(table_path(data_dir, "flights")).to_pylist()


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def route_of(row):
    return row["origin_airport"], row["destination_airport"]


def count_routes(rows):
    return len(set(map(route_of, rows)))


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_route_estimates_are_within_five_percent(spark, data):
    data_dir, rows = data
    result = {
        (airline,): metrics
        for airline, *metrics in to_tuples(
            queries.approx_unique_routes(spark, data_dir)
        )
    }
    assert result == {
        key: [len(group), approx_count(count_routes(group))]
        for key, group in group_rows(rows, "airline").items()
    }


def test_sketch_rollup_counts_shared_routes_and_aircraft_once(spark, data):
    data_dir, rows = data
    valid_rows = [
        row | {"open": None}
        for row in rows
        if None not in (row["airline"], row["year"], row["month"])
    ]
    grouping_sets = {
        "month": ("airline", "year", "month"),
        "year": ("airline", "year", "open"),
        "network": ("open", "year", "open"),
    }
    expected = {
        (level, *key): (
            len(group),
            approx_count(count_routes(group)),
            approx_count(len({row["tail_number"] for row in group} - {None})),
        )
        for level, columns in grouping_sets.items()
        for key, group in group_rows(valid_rows, *columns).items()
    }
    assert {
        row[:4]: row[4:]
        for row in to_tuples(queries.approx_route_rollup(spark, data_dir))
    } == expected


def test_aircraft_count_excludes_null_but_includes_empty_tail_numbers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(month=1, tail_number=None),
            make_flight(month=2, tail_number=""),
        ],
    )
    monthly_df = queries.approx_route_rollup(spark, data_dir).filter("level = 'month'")
    assert_rows_equal(monthly_df.select("month", "approx_aircraft"), [(1, 0), (2, 1)])


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    data_dir, rows = data
    rows_by_origin = group_rows(
        (row for row in rows if row["departure_delay"] is not None), "origin_airport"
    )
    result = to_tuples(queries.approx_delay_percentiles(spark, data_dir))
    assert len(result) == len(rows_by_origin)
    for origin, flight_count, *estimates in result:
        delays = np.array([row["departure_delay"] for row in rows_by_origin[(origin,)]])
        assert flight_count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays
            assert (
                (delays < estimate).mean() - 0.005
                <= quantile
                <= (delays <= estimate).mean() + 0.005
            )


def test_busiest_routes_include_all_heavy_hitters_and_no_rare_routes(spark, data):
    data_dir, rows = data
    counts = Counter(route for route in map(route_of, rows) if None not in route)
    total = counts.total()
    estimates = {
        row[:2]: row[2]
        for row in to_tuples(queries.approx_busiest_routes(spark, data_dir))
    }
    assert {route for route, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for route, estimate in estimates.items():
        assert counts[route] >= 0.0005 * total
        assert abs(estimate - counts[route]) <= max(1, 0.0002 * total)


def test_sampled_rates_are_within_tolerance_and_exact_for_small_airlines(spark, data):
    data_dir, rows = data
    expected = {}
    for key, group in group_rows(rows, "airline").items():
        rate = np.mean(
            [
                max(row["departure_delay"] or 0, row["arrival_delay"] or 0) > 0
                for row in group
            ]
        )
        expected[key] = (
            len(group),
            min(len(group), 2000),
            pytest.approx(rate, abs=0.05 if len(group) > 2000 else 1e-12),
        )
    assert {
        row[:1]: row[1:]
        for row in to_tuples(queries.sampled_delay_rate(spark, data_dir))
    } == expected


def test_sample_is_uniform_and_depends_on_seed_not_query_plan(spark, tmp_path):
    flights_df = read_table(
        spark,
        write_tables(
            tmp_path, flights=[make_flight(distance=n) for n in range(10_000)]
        ),
        "flights",
    )

    def sample_distances(seed):
        return sorted(
            distance
            for (distance,) in to_tuples(
                sampling.sample_per_airline(flights_df, 1000, seed).select("distance")
            )
        )

    baseline = sample_distances(1)
    assert len(set(baseline)) == 1000
    assert all(
        60 <= count <= 140
        for count in Counter(distance // 1000 for distance in baseline).values()
    )
    assert sample_distances(2) != baseline
    with settings(spark, NO_BROADCASTS | {"spark.sql.files.maxPartitionBytes": "8192"}):
        assert sample_distances(1) == baseline
