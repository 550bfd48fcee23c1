"""Tests comparing the graph algorithms with exact solutions, on topologies that converge slowly."""

from collections import Counter
from datetime import date
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from skytally.network import queries, reach, structure
from tests.support.compare import assert_rows_equal, run_sql, to_tuples
from tests.support.tables import at, make_flight, make_df, lookup


def network(spark, routes):
    flights = [
        make_flight(origin_airport=origin, destination_airport=destination)
        for origin, destination in routes
    ]
    codes = sorted({code for route in routes for code in route})
    return make_df(spark, "flights", flights), make_df(
        spark, "airports", lookup("airport", zip(codes, codes, strict=True))
    )


def shuffled_codes(count, prefix="P"):
    return Random(7).sample([f"{prefix}{i:03d}" for i in range(count)], count)


def compute_reference_pagerank(routes):
    codes = sorted({code for route in routes for code in route})
    weights = np.zeros((len(codes), len(codes)))
    for (origin, destination), count in Counter(routes).items():
        weights[codes.index(origin), codes.index(destination)] = count
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(codes)) - 0.85 * transition_matrix,
        np.full(len(codes), 0.15 / len(codes)),
    )
    return dict(zip(codes, scores, strict=True))


def assert_matches_reference_pagerank(result, routes):
    scores = dict(to_tuples(result))
    assert scores == pytest.approx(compute_reference_pagerank(routes), rel=5e-4)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_pagerank_matches_linear_system_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    known_codes = {
        code
        for (code,) in to_tuples(run_sql("SELECT iata_code FROM airports", data_dir))
    } - {None}
    all_routes = to_tuples(
        run_sql("SELECT origin_airport, destination_airport FROM flights", data_dir)
    )
    routes = [route for route in all_routes if len(known_codes & set(route)) == 2]
    assert_matches_reference_pagerank(queries.airport_pagerank(spark, data_dir), routes)


def test_pagerank_handles_dangling_node_source_node_and_periodic_star(spark):
    star_routes = [
        route
        for spoke in shuffled_codes(6)
        for route in (("HUB", spoke), (spoke, "HUB"))
    ]
    routes = [*star_routes, ("SOURCE", "HUB"), ("SOURCE", "END"), ("SOURCE", "END")]
    assert_matches_reference_pagerank(
        structure.airport_pagerank(*network(spark, routes)), routes
    )


def test_connected_components_on_long_shuffled_chains(spark):
    chains = [
        shuffled_codes(300),
        shuffled_codes(2, "Q"),
        sorted(shuffled_codes(40, "R")),
    ]
    routes = [route for chain in chains for route in pairwise(chain)]
    result = structure.airline_network_components(
        *network(spark, [*routes, ("LOOP", "LOOP")])
    )
    assert_rows_equal(
        result,
        [
            ("AA", 2015, code, min(chain), len(chain))
            for chain in chains
            for code in chain
        ],
    )


def test_fewest_legs_on_long_directed_cycle(spark):
    cycle = shuffled_codes(70)
    result = structure.fewest_legs(*network(spark, list(pairwise([*cycle, cycle[0]]))))
    assert_rows_equal(
        result,
        [
            ("AA", cycle[n], cycle[(n + legs) % 70], legs)
            for n in range(70)
            for legs in range(1, 70)
        ],
    )


def test_same_day_reach_requires_45_minute_connection_and_same_day_departure(spark):
    def make_leg(origin, destination, departure, duration, **overrides):
        schedule = {
            "scheduled_departure": at(f"2015-01-{departure}"),
            "scheduled_time": duration,
        }
        return make_flight(
            origin_airport=origin,
            destination_airport=destination,
            **schedule,
            **overrides,
        )

    flights = [
        *[make_leg("HUB", "A", "10 06:00", 60)] * 9,
        make_leg("HUB", "B", "10 20:00", 60),
        make_leg("A", "B", "10 07:45", 15),
        make_leg("B", "OVERNIGHT", "10 09:00", 1000),
        make_leg("A", "TOO TIGHT", "10 07:44", 15),
        make_leg("A", "CANCELLED", "10 12:00", 15, cancellation_reason="B"),
        make_leg("A", "TOMORROW", "11 08:00", 15),
        make_leg("A", "HUB", "10 12:00", 15),
    ]
    expected_arrivals = {
        "A": "2015-01-10 07:00",
        "B": "2015-01-10 08:00",
        "OVERNIGHT": "2015-01-11 01:40",
    }
    result = reach.same_day_reach(make_df(spark, "flights", flights))
    assert_rows_equal(
        result,
        [
            (date(2015, 1, 10), airport, at(timestamp))
            for airport, timestamp in expected_arrivals.items()
        ],
    )
