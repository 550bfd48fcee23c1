"""The two sets of business rules used to compute the standard reports.

`RAW` is for analysts, who query the untyped source data and need every flight accounted for.
`WAREHOUSE` publishes from typed tables and includes only airlines and airports in the lookups.
Their results differ by design; `skytally.quality` measures the difference.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from skytally.operators.lookups import join_names, with_name
from skytally.operators.selections import ALL
from skytally.operators.tallies import tally_raw, tally_typed

# Default year for punctuality reporting.
REPORT_YEAR = 2015

# Output column names that report consumers expect. The five "*_DELAY_COUNT" columns are sums of
# minutes, and "DelayPercentage" is a fraction from 0 to 1.
_MONTHLY_HEADERS = ("AIRLINE", "ORIGIN_AIRPORT", "YEAR", "MONTH", "COUNT")
_DELAY_RATE_HEADERS = ("TotalDelayCount", "TotalFlightCount", "DelayPercentage")
_CANCELLATION_HEADERS = (
    "AirlineCarrierCancellations",
    "WeatherCancellations",
    "NationalAirSystemCancellations",
    "SecurityCancellations",
)
DELAY_CAUSE_HEADERS = (
    "AIR_SYSTEM_DELAY_COUNT",
    "SECURITY_DELAY_COUNT",
    "AIRLINE_DELAY_COUNT",
    "LATE_AIRCRAFT_DELAY_COUNT",
    "WEATHER_DELAY_COUNT",
)


@dataclass(frozen=True)
class Rules:
    """Business rules that control how the standard reports are computed.

    Attributes:
        tally: Derives measures from flights, defining what counts as late or cancelled.
        add_name: Resolves a code to a name, determining how unmatched and duplicate codes are handled.
        rate_year: The year that the delay rate covers by default, or `ALL`.
        keep_zeros: Whether to include airlines without delays and airports without cancellations.
        merge_equal_names: Whether delay counts are grouped by airline name rather than by code.
        headings: The output column names of each report.
    """

    tally: Callable[[DataFrame], DataFrame]
    add_name: Callable[[DataFrame, str, DataFrame, str], DataFrame]
    rate_year: str
    keep_zeros: bool
    merge_equal_names: bool
    headings: Mapping[str, tuple[str, ...]]


RAW = Rules(
    tally=tally_raw,
    add_name=with_name,
    rate_year=str(REPORT_YEAR),
    keep_zeros=False,
    merge_equal_names=True,
    headings={
        "monthly_flights": _MONTHLY_HEADERS,
        "delay_rate": ("AirlineName", *_DELAY_RATE_HEADERS),
        "delay_counts": ("AirlineName", "NumDelays"),
        "cancellation_reasons": (
            "airportName",
            "totalCancellations",
            *_CANCELLATION_HEADERS,
        ),
        "delay_causes": ("AIRPORT", *DELAY_CAUSE_HEADERS),
        "unique_routes": ("AirlineName", "UniqueRoutes"),
    },
)

# Same as RAW, but a report fails on the first row that it would otherwise reject.
RAW_STRICT = replace(RAW, tally=partial(tally_raw, strict=True))

WAREHOUSE = Rules(
    tally=tally_typed,
    add_name=join_names,
    rate_year=ALL,
    keep_zeros=True,
    merge_equal_names=False,
    headings={
        "monthly_flights": _MONTHLY_HEADERS,
        "delay_rate": ("Airline", *_DELAY_RATE_HEADERS),
        "delay_counts": ("Airline", "NumDelays"),
        "cancellation_reasons": (
            "Airport",
            "TotalCancellations",
            *_CANCELLATION_HEADERS,
        ),
        "delay_causes": ("Airport", *DELAY_CAUSE_HEADERS),
        "unique_routes": ("AIRLINE", "UniqueRoutes"),
    },
)
