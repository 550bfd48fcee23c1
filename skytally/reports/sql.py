"""DuckDB reference SQL for the raw-data reports and views."""

from skytally.schemas import CAUSES
from skytally.sql import (
    EFFECTIVE_DELAY,
    REASON_CODES,
    parse_decimal_sql,
    lookup_name_sql,
)

_AIRLINE_NAME = lookup_name_sql("g.airline", "airline")
_ORIGIN_NAME = lookup_name_sql("g.origin_airport", "airport")

MONTHLY_FLIGHTS = f"""
SELECT {_AIRLINE_NAME} AS "AIRLINE", {_ORIGIN_NAME} AS "ORIGIN_AIRPORT",
       g.year AS "YEAR", g.month AS "MONTH", g.n AS "COUNT"
FROM (SELECT year, month, airline, origin_airport, count(*) AS n FROM flights_raw GROUP BY ALL) g
"""

DELAY_RATE = f"""
SELECT {_AIRLINE_NAME} AS AirlineName, late AS TotalDelayCount, n AS TotalFlightCount, late / n AS DelayPercentage
FROM (
    SELECT airline, count(*) FILTER (WHERE {EFFECTIVE_DELAY} > 0) AS late, count(*) AS n
    FROM flights_raw WHERE year = '2015' AND {EFFECTIVE_DELAY} IS NOT NULL GROUP BY airline
) g
"""

DELAY_COUNTS = f"""
SELECT AirlineName, count(*) AS NumDelays
FROM (SELECT {_AIRLINE_NAME} AS AirlineName FROM flights_raw g WHERE {EFFECTIVE_DELAY} > 0)
GROUP BY AirlineName
"""

CANCELLATION_REASONS = f"""
SELECT {_ORIGIN_NAME} AS airportName, g.* EXCLUDE (origin_airport)
FROM (
    SELECT origin_airport, count(*) AS totalCancellations,
           count(*) FILTER (WHERE cancellation_reason LIKE 'A%') AS AirlineCarrierCancellations,
           count(*) FILTER (WHERE cancellation_reason LIKE 'B%') AS WeatherCancellations,
           count(*) FILTER (WHERE cancellation_reason LIKE 'C%') AS NationalAirSystemCancellations,
           count(*) FILTER (WHERE cancellation_reason LIKE 'D%') AS SecurityCancellations
    FROM flights_raw WHERE left(cancellation_reason, 1) IN {REASON_CODES} GROUP BY origin_airport
) g
"""

DELAY_CAUSES = f"""
SELECT {_ORIGIN_NAME} AS "AIRPORT", g.* EXCLUDE (origin_airport)
FROM (
    SELECT origin_airport, {", ".join(f"sum({parse_decimal_sql(cause)}) AS {cause.upper()}_COUNT" for cause in CAUSES)}
    FROM flights_raw GROUP BY origin_airport
) g
"""

UNIQUE_ROUTES = f"""
SELECT {_AIRLINE_NAME} AS AirlineName, routes AS UniqueRoutes
FROM (SELECT airline, count(DISTINCT [origin_airport, destination_airport]) AS routes FROM flights_raw GROUP BY ALL) g
"""

REPORT_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, CAST({total_expr} AS BIGINT) AS total FROM ({report_sql})"
    for name, report_sql, total_expr in (
        ("monthly_flights", MONTHLY_FLIGHTS, 'coalesce(sum("COUNT"), 0)'),
        ("delay_rate", DELAY_RATE, "coalesce(sum(TotalDelayCount), 0)"),
        ("delay_counts", DELAY_COUNTS, "coalesce(sum(NumDelays), 0)"),
        (
            "cancellation_reasons",
            CANCELLATION_REASONS,
            "coalesce(sum(totalCancellations), 0)",
        ),
        ("delay_causes", DELAY_CAUSES, "NULL"),
        ("unique_routes", UNIQUE_ROUTES, "coalesce(sum(UniqueRoutes), 0)"),
    )
)

VALUE_DOMAINS = """
SELECT filter_name, 1 + row_number() OVER (PARTITION BY filter_name ORDER BY choice NULLS FIRST) AS position, choice
FROM (
    SELECT 'YEAR' AS filter_name, year AS choice FROM flights_raw
    UNION SELECT 'MONTH', month FROM flights_raw
    UNION SELECT 'AIRLINE', airline FROM airlines
    UNION SELECT 'AIRPORT', airport FROM airports
)
UNION ALL SELECT unnest(['YEAR', 'MONTH', 'AIRLINE', 'AIRPORT']), 1, 'ALL'
"""


def _build_view_sql(
    report_sql: str, join_condition: str, order_by: str, columns: str = "r.*"
) -> str:
    return f"""
    SELECT s.selection_id, {columns}, rank() OVER (PARTITION BY s.selection_id ORDER BY {order_by}) AS position
    FROM selections s JOIN ({report_sql}) r ON {join_condition}
    """


def _build_ranking_sql(report_sql: str, order_by: str) -> str:
    return (
        f"SELECT *, rank() OVER (ORDER BY {order_by}) AS position FROM ({report_sql})"
    )


_PERIOD_FILTER = "s.year IN ('ALL', r.YEAR) AND s.month IN ('ALL', r.MONTH)"
_PERIOD_ORDER = "r.YEAR NULLS FIRST, r.MONTH NULLS FIRST"

MONTHLY_VIEW = _build_view_sql(
    MONTHLY_FLIGHTS,
    f"{_PERIOD_FILTER} AND s.airline IN ('ALL', r.AIRLINE) AND s.airport IN ('ALL', r.ORIGIN_AIRPORT)",
    f"{_PERIOD_ORDER}, r.AIRLINE NULLS FIRST, r.ORIGIN_AIRPORT NULLS FIRST",
)
AIRLINE_DRILLDOWN = _build_view_sql(
    MONTHLY_FLIGHTS,
    f"{_PERIOD_FILTER} AND s.airport = 'ALL' AND s.airline <> 'ALL' AND s.airline = r.AIRLINE",
    f"{_PERIOD_ORDER}, r.ORIGIN_AIRPORT NULLS FIRST",
    "r.* EXCLUDE (AIRLINE)",
)
AIRPORT_DRILLDOWN = _build_view_sql(
    MONTHLY_FLIGHTS,
    f"{_PERIOD_FILTER} AND s.airline = 'ALL' AND s.airport <> 'ALL' AND s.airport = r.ORIGIN_AIRPORT",
    f"{_PERIOD_ORDER}, r.AIRLINE NULLS FIRST",
    "r.* EXCLUDE (ORIGIN_AIRPORT)",
)
DELAY_COUNTS_VIEW = _build_view_sql(
    DELAY_COUNTS, "s.airline IN ('ALL', r.AirlineName)", "r.NumDelays DESC"
)
CANCELLATION_VIEW = _build_view_sql(
    CANCELLATION_REASONS,
    "s.airport IN ('ALL', r.airportName)",
    "r.airportName NULLS FIRST",
)
DELAY_CAUSES_VIEW = _build_view_sql(
    DELAY_CAUSES, "s.airport IN ('ALL', r.AIRPORT)", "r.AIRPORT NULLS FIRST"
)
PUNCTUALITY_RANKING = _build_ranking_sql(DELAY_RATE, "DelayPercentage")
DELAY_RANKING = _build_ranking_sql(DELAY_COUNTS, "NumDelays DESC")
ROUTE_RANKING = _build_ranking_sql(UNIQUE_ROUTES, "UniqueRoutes DESC")
