"""Control totals for reconciling a run's reports with its input."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.reports.rules import DELAY_CAUSE_HEADERS

# Columns summed to produce each report's control total.
_RAW_MEASURES = {
    "monthly_flights": ("COUNT",),
    "delay_rate": ("TotalDelayCount",),
    "delay_counts": ("NumDelays",),
    "cancellation_reasons": ("totalCancellations",),
    "delay_causes": (),
    "unique_routes": ("UniqueRoutes",),
}
_WAREHOUSE_MEASURES = {
    "monthly_flights": ("COUNT",),
    "delay_rate": ("TotalFlightCount",),
    "delay_counts": ("NumDelays",),
    "cancellation_reasons": ("TotalCancellations",),
    "delay_causes": DELAY_CAUSE_HEADERS,
    "unique_routes": ("UniqueRoutes",),
}


def compute_raw_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and main measure `total` of each raw `report`; `total` is null for `delay_causes`."""
    return _compute_control_totals(reports, _RAW_MEASURES, "bigint")


def compute_warehouse_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and main measure `total` of each warehouse `report`."""
    return _compute_control_totals(reports, _WAREHOUSE_MEASURES, "double")


def _compute_control_totals(
    reports: Mapping[str, DataFrame],
    measures: Mapping[str, tuple[str, ...]],
    data_type: str,
) -> DataFrame:
    def aggregate_report(name: str) -> DataFrame:
        sums = [F.coalesce(F.sum(measure), F.lit(0)) for measure in measures[name]]
        total = sum(sums) if sums else F.lit(None)
        return reports[name].agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total.cast(data_type).alias("total"),
        )

    return reduce(DataFrame.union, map(aggregate_report, measures))
