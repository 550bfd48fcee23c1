"""Filtered and ranked views of the standard reports, for either rule set.

A filtered view applies a whole table of selections to one computed report; use `Selection.as_table`
for a single selection. Every view adds a `position` column and sorts by it, per selection if filtered.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.ranking import position, add_position_by_blocks
from skytally.operators.selections import ALL, apply_selections
from skytally.sources.shared import checkpoint

_PERIOD_FILTERS = {"year": "YEAR", "month": "MONTH"}
_NAME_FILTERS = {"airline": "AIRLINE", "airport": "ORIGIN_AIRPORT"}


def monthly_view(monthly_flights: DataFrame, selections: DataFrame) -> DataFrame:
    """Apply all four filters to monthly traffic and sort by year, month, airline and airport."""
    return _build_monthly_view(
        monthly_flights,
        selections,
        _PERIOD_FILTERS | _NAME_FILTERS,
        list(_NAME_FILTERS.values()),
    )


def airline_drilldown(
    monthly_flights: DataFrame, selections: DataFrame, apply_choice: bool = True
) -> DataFrame:
    """Return an airline's monthly traffic by airport, for selections with an airline but no airport.

    If `apply_choice` is false, selecting an airline only enables the view, which then shows all airlines.
    """
    return _build_drilldown(
        monthly_flights, selections, "airline", "airport", apply_choice
    )


def airport_drilldown(
    monthly_flights: DataFrame, selections: DataFrame, apply_choice: bool = True
) -> DataFrame:
    """Return an airport's monthly traffic by airline, for selections with an airport but no airline.

    If `apply_choice` is false, selecting an airport only enables the view, which then shows all airports.
    """
    return _build_drilldown(
        monthly_flights, selections, "airport", "airline", apply_choice
    )


def delay_counts_view(delay_counts: DataFrame, selections: DataFrame) -> DataFrame:
    """Return late flight counts for the selected airline, or all airlines, in descending order."""
    return _build_name_filtered_view(
        delay_counts, selections, "airline", F.desc("NumDelays")
    )


def airport_view(report: DataFrame, selections: DataFrame) -> DataFrame:
    """Return cancellation reasons or delay causes for the selected airport, or all airports, sorted by name."""
    return _build_name_filtered_view(
        report, selections, "airport", F.asc(report.columns[0])
    )


def punctuality_ranking(delay_rate: DataFrame) -> DataFrame:
    """Rank airlines by share of late flights, ascending."""
    return _rank_and_sort(delay_rate, [], F.asc("DelayPercentage"))


def delay_ranking(delay_counts: DataFrame) -> DataFrame:
    """Rank airlines by late flight count, descending."""
    return _rank_and_sort(delay_counts, [], F.desc("NumDelays"))


def route_ranking(unique_routes: DataFrame) -> DataFrame:
    """Rank airlines by number of distinct routes, descending."""
    return _rank_and_sort(unique_routes, [], F.desc("UniqueRoutes"))


def _build_drilldown(
    report: DataFrame,
    selections: DataFrame,
    filter_dim: str,
    breakdown_dim: str,
    apply_choice: bool,
) -> DataFrame:
    active_selections = selections.filter(
        (F.col(filter_dim) != ALL) & (F.col(breakdown_dim) == ALL)
    )
    filters = _PERIOD_FILTERS | (
        {filter_dim: _NAME_FILTERS[filter_dim]} if apply_choice else {}
    )
    return _build_monthly_view(
        report, active_selections, filters, [_NAME_FILTERS[breakdown_dim]]
    )


def _build_monthly_view(
    report: DataFrame,
    selections: DataFrame,
    filters: Mapping[str, str],
    name_columns: Sequence[str],
) -> DataFrame:
    filtered = apply_selections(report, selections, filters)
    # Block-wise ranking reads its input twice, so checkpoint it to avoid rescanning the flights.
    checkpointed = checkpoint(
        filtered.select("selection_id", *name_columns, "YEAR", "MONTH", "COUNT")
    )
    return _sort_by_position(
        add_position_by_blocks(
            checkpointed, ["selection_id"], ["YEAR", "MONTH"], name_columns
        ),
        ["selection_id"],
    )


def _build_name_filtered_view(
    report: DataFrame, selections: DataFrame, name_filter: str, order_by: Column
) -> DataFrame:
    return _rank_and_sort(
        apply_selections(report, selections, {name_filter: report.columns[0]}),
        ["selection_id"],
        order_by,
    )


def _rank_and_sort(
    df: DataFrame, partition_by: Sequence[str], order_by: Column
) -> DataFrame:
    return _sort_by_position(
        df.withColumn("position", position(partition_by, order_by)), partition_by
    )


def _sort_by_position(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.orderBy(*partition_by, "position")
