"""Tests for filtering, ranking and row ordering in the report views."""

import pytest

from skytally.operators.lookups import UNKNOWN_CODE_NAME
from skytally.operators.selections import (
    ALL,
    Selection,
    build_filter_choices,
    selection_filter,
)
from skytally.plans import queries as plans
from skytally.reports import RAW, WAREHOUSE, Reports, queries, views
from tests.support import golden
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def monthly(spark):
    return Reports.of(
        make_df(spark, "flights_raw", golden.raw_rows()), *golden.lookups(spark), RAW
    ).monthly_flights()


@pytest.mark.parametrize(
    "query",
    [
        queries.monthly_view,
        queries.airline_drilldown,
        queries.airport_drilldown,
        queries.punctuality_ranking,
        queries.delay_counts_view,
        queries.delay_ranking,
        queries.cancellation_view,
        queries.delay_causes_view,
        queries.route_ranking,
    ],
)
def test_rows_are_sorted_by_selection_and_position(spark, small_dir, query):
    sort_keys = [
        (row.get("selection_id"), row["position"])
        for row in query(spark, small_dir).toArrow().to_pylist()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "query", [plans.published_delay_counts, plans.published_unique_routes]
)
def test_published_rankings_are_sorted_descending(spark, small_dir, query):
    counts = [count for _, count in to_tuples(query(spark, small_dir))]
    assert counts and counts == sorted(counts, reverse=True)


def test_string_months_sort_lexicographically_and_typed_months_numerically(
    spark, monthly
):
    flights = make_df(spark, "flights", golden.typed_rows())
    typed = Reports.of(flights, *golden.lookups(spark), WAREHOUSE).monthly_flights()
    alpha = Selection(year="2015", airline="Alpha").as_table(spark)
    assert to_tuples(
        views.monthly_view(monthly, alpha).select("MONTH", "position")
    ) == [("1", 1), ("10", 2), ("2", 3)]
    assert to_tuples(views.monthly_view(typed, alpha).select("MONTH", "position")) == [
        (1, 1),
        (2, 2),
        (10, 3),
    ]


def test_ties_share_a_rank_and_leave_a_gap(spark, monthly):
    ash_view = views.monthly_view(monthly, Selection(airport="Ash").as_table(spark))
    expected = [
        ("Beta", 1),
        ("Alpha", 2),
        (UNKNOWN_CODE_NAME, 3),
        (UNKNOWN_CODE_NAME, 3),
        ("Alpha", 5),
    ]
    assert to_tuples(ash_view.select("AIRLINE", "position")) == expected


@pytest.mark.parametrize(
    ("view", "selection", "rows"),
    [
        (views.airline_drilldown, Selection(airline="Alpha"), 3),
        (views.airport_drilldown, Selection(airport="Birch"), 2),
    ],
)
def test_drilldown_requires_only_its_own_filter_and_optionally_applies_it(
    spark, monthly, view, selection, rows
):
    assert view(monthly, selection.as_table(spark)).count() == rows
    assert view(monthly, selection.as_table(spark), apply_choice=False).count() == 10
    disabled = (
        Selection()
        .as_table(spark)
        .union(Selection(airline="Alpha", airport="Birch").as_table(spark))
    )
    assert view(monthly, disabled, apply_choice=False).isEmpty()


def test_selection_filter_ignores_filters_that_are_unset_or_all(monthly):
    assert monthly.filter(selection_filter({})).count() == 10
    filtered_df = monthly.filter(
        selection_filter({"YEAR": ALL, "MONTH": "2", "AIRLINE": "Beta"})
    )
    assert_rows_equal(filtered_df, [("Beta", "Birch", "2015", "2", 2)])


def test_filter_choices_start_with_all_and_include_names_without_flights(spark):
    choices = build_filter_choices(
        make_df(spark, "flights_raw", golden.raw_rows()), *golden.lookups(spark)
    )
    choices_by_filter = {}
    for name, _, choice in to_tuples(choices):
        choices_by_filter.setdefault(name, []).append(choice)
    assert choices_by_filter == {
        "AIRLINE": [ALL, "Alpha", "Beta", "Calm", "Dormant"],
        "AIRPORT": [ALL, "Ash", "Birch", "Cedar", "Dogwood"],
        "MONTH": [ALL, "1", "10", "12", "2", "3"],
        "YEAR": [ALL, "2014", "2015"],
    }
