"""Serve views from stored reports, so that changing a filter does not rescan flights or rewrite reports."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.counts import sum_columns
from skytally.operators.selections import ALL, Selection
from skytally.reports import views
from skytally.session import run_concurrently
from skytally.sources.outputs import read_output


class View(NamedTuple):
    """A view definition: its source `report` and a `build` function taking that report and a selections table."""

    report: str
    build: Callable[[DataFrame, DataFrame], DataFrame]


VIEWS = {
    "monthly_view": View("monthly_flights", views.monthly_view),
    "airline_drilldown": View("monthly_flights", views.airline_drilldown),
    "airport_drilldown": View("monthly_flights", views.airport_drilldown),
    "punctuality_ranking": View(
        "delay_rate", lambda report, _: views.punctuality_ranking(report)
    ),
    "delay_counts_view": View("delay_counts", views.delay_counts_view),
    "delay_ranking": View(
        "delay_counts", lambda report, _: views.delay_ranking(report)
    ),
    "cancellation_view": View("cancellation_reasons", views.airport_view),
    "delay_causes_view": View("delay_causes", views.airport_view),
    "route_ranking": View(
        "unique_routes", lambda report, _: views.route_ranking(report)
    ),
}

# Maps each filtered view to the column summed for its total, or None if it has no total.
_MEASURES = {
    "monthly_view": "COUNT",
    "delay_counts_view": "NumDelays",
    "cancellation_view": "totalCancellations",
    "delay_causes_view": None,
}


def serve_view(
    spark: SparkSession,
    reports: str,
    name: str,
    year: str = ALL,
    month: str = ALL,
    airline: str = ALL,
    airport: str = ALL,
) -> DataFrame:
    """Build one of the `VIEWS` for the given filters from the reports published in the `reports` directory."""
    return serve_selections(
        spark, reports, name, Selection(year, month, airline, airport).as_table(spark)
    )


def serve_selections(
    spark: SparkSession, reports: str, name: str, selections: DataFrame
) -> DataFrame:
    """Like `serve_view`, but for every row of a selections table at once."""
    if name not in VIEWS:
        raise ValueError(f"unknown view {name!r}; choose from {', '.join(VIEWS)}")
    return VIEWS[name].build(
        read_output(spark, reports, VIEWS[name].report), selections
    )


def compute_view_totals(
    spark: SparkSession, reports: str, selections: DataFrame
) -> DataFrame:
    """Return the `row_count` and `total` of each filtered view, per selection."""

    def compute_totals(name: str) -> DataFrame:
        measure = (
            F.col(_MEASURES[name]) if _MEASURES[name] else F.lit(None).cast("bigint")
        )
        view_rows = serve_selections(spark, reports, name, selections).select(
            "selection_id", F.lit(1), measure
        )
        # Add a zero row per selection so that selections matching no rows still appear in the result.
        zero_rows = selections.select(
            "selection_id", F.lit(0), F.lit(0 if _MEASURES[name] else None)
        )
        rows = view_rows.union(zero_rows).toDF("selection_id", "row_count", "total")
        return rows.groupBy("selection_id").agg(
            F.lit(name).alias("view_name"), *sum_columns("row_count", "total")
        )

    return reduce(DataFrame.union, run_concurrently(spark, compute_totals, _MEASURES))
