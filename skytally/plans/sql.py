"""DuckDB reference queries for the expected results of the batch jobs."""

from skytally.plans.warehouse_reports import INPUT_TABLES, REPORT_TABLES
from skytally.reports import sql as raw_reports
from skytally.schemas import CAUSES, FLIGHT_COLUMNS, FLIGHT_TYPES
from skytally.sql import (
    CANCELLED,
    HAS_FLIGHT_KEY,
    LATE,
    SPLIT_LINES,
    LATEST_VALID_UPDATES,
    count_where,
    parse_decimal_sql,
    parse_integer_sql,
)

_FIELDS_BY_HEADER = ", ".join(
    f"nullif(line.fields[list_position(header.fields, '{name.upper()}')], '') AS {name}"
    for name in (*FLIGHT_COLUMNS, "remarks")
)

_NON_EMPTY_LINES = f"""
SELECT line.file_name, {_FIELDS_BY_HEADER}
FROM {SPLIT_LINES} line JOIN {SPLIT_LINES} header ON header.file_name = line.file_name AND header.is_header
WHERE NOT line.is_header AND line.line_text <> ''
"""

CSV_GLOB_SCAN = rf"{_NON_EMPTY_LINES} AND regexp_matches(line.line_text, '[^\x00- ]')"

CSV_REPORT_RUN = (
    f"WITH flights_raw AS MATERIALIZED ({_NON_EMPTY_LINES}) {raw_reports.REPORT_TOTALS}"
)

STORED_REPORT_VIEWS = f"WITH flights_raw AS MATERIALIZED ({CSV_GLOB_SCAN}) " + " UNION ALL ".join(
    f"""
    SELECT selection_id, '{name}' AS view_name, count(position) AS row_count, CAST({total_expr} AS BIGINT) AS total
    FROM selections LEFT JOIN ({view_sql}) USING (selection_id) GROUP BY selection_id
    """
    for name, view_sql, total_expr in (
        ("monthly_view", raw_reports.MONTHLY_VIEW, 'coalesce(sum("COUNT"), 0)'),
        (
            "delay_counts_view",
            raw_reports.DELAY_COUNTS_VIEW,
            "coalesce(sum(NumDelays), 0)",
        ),
        (
            "cancellation_view",
            raw_reports.CANCELLATION_VIEW,
            "coalesce(sum(totalCancellations), 0)",
        ),
        ("delay_causes_view", raw_reports.DELAY_CAUSES_VIEW, "NULL"),
    )
)

PUBLISHED_RAW_TRAFFIC = raw_reports.MONTHLY_FLIGHTS

CATALOG_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in INPUT_TABLES
)

# Group by the lookup's `line_no` so that entries with duplicate codes or names remain separate rows.
_PER_AIRLINE_LINE = "FROM flights f JOIN airlines l ON l.iata_code = f.airline GROUP BY l.line_no, l.airline"
_PER_AIRPORT_LINE = "FROM flights f JOIN airports p ON p.iata_code = f.origin_airport GROUP BY p.line_no, p.airport"

PUBLISHED_MONTHLY_FLIGHTS = """
SELECT l.airline AS "AIRLINE", p.airport AS "ORIGIN_AIRPORT", f.year AS "YEAR", f.month AS "MONTH", count(*) AS "COUNT"
FROM flights f JOIN airlines l ON l.iata_code = f.airline JOIN airports p ON p.iata_code = f.origin_airport
GROUP BY l.line_no, l.airline, p.line_no, p.airport, f.year, f.month
"""

PUBLISHED_DELAY_RATE = f"""
SELECT l.airline AS Airline, {count_where(LATE)} AS TotalDelayCount, count(*) AS TotalFlightCount,
       {count_where(LATE)} / count(*) AS DelayPercentage
{_PER_AIRLINE_LINE}
"""

PUBLISHED_DELAY_COUNTS = (
    f"SELECT l.airline AS Airline, {count_where(LATE)} AS NumDelays {_PER_AIRLINE_LINE}"
)

PUBLISHED_CANCELLATION_REASONS = f"""
SELECT p.airport AS Airport, {count_where(CANCELLED)} AS TotalCancellations,
       {count_where("cancellation_reason = 'A'")} AS AirlineCarrierCancellations,
       {count_where("cancellation_reason = 'B'")} AS WeatherCancellations,
       {count_where("cancellation_reason = 'C'")} AS NationalAirSystemCancellations,
       {count_where("cancellation_reason = 'D'")} AS SecurityCancellations
{_PER_AIRPORT_LINE}
"""

PUBLISHED_DELAY_CAUSES = f"""
SELECT p.airport AS Airport, {", ".join(f"sum({cause}) AS {cause.upper()}_COUNT" for cause in CAUSES)}
{_PER_AIRPORT_LINE}
"""

PUBLISHED_UNIQUE_ROUTES = f"""
SELECT l.airline AS "AIRLINE", count(DISTINCT [origin_airport, destination_airport]) AS UniqueRoutes
{_PER_AIRLINE_LINE}
"""

WAREHOUSE_REPORT_RUN = " UNION ALL ".join(
    f"""
    SELECT '{REPORT_TABLES[name]}' AS table_name, count(*) AS row_count, coalesce(sum({measure}), 0)::DOUBLE AS total
    FROM ({report_sql})
    """
    for name, report_sql, measure in (
        ("monthly_flights", PUBLISHED_MONTHLY_FLIGHTS, '"COUNT"'),
        ("delay_rate", PUBLISHED_DELAY_RATE, "TotalFlightCount"),
        ("delay_counts", PUBLISHED_DELAY_COUNTS, "NumDelays"),
        ("cancellation_reasons", PUBLISHED_CANCELLATION_REASONS, "TotalCancellations"),
        (
            "delay_causes",
            PUBLISHED_DELAY_CAUSES,
            " + ".join(f"coalesce({cause}_COUNT, 0)" for cause in CAUSES),
        ),
        ("unique_routes", PUBLISHED_UNIQUE_ROUTES, "UniqueRoutes"),
    )
)

DELAY_COLUMNS = 'SELECT departure_delay AS "DEPARTURE_DELAY", arrival_delay AS "ARRIVAL_DELAY" FROM flights'


def _cast_column_sql(name: str) -> str:
    raw_column = f"raw.{name}"
    timestamp_expr = f"try_strptime({raw_column}, '%Y-%m-%d %H:%M:%S')"
    return {
        "string": f"nullif({raw_column}, '')",
        "int": parse_integer_sql(raw_column),
        "bigint": parse_integer_sql(raw_column, "BIGINT"),
        "double": parse_decimal_sql(raw_column),
        "timestamp_ntz": f"(CASE WHEN CAST({timestamp_expr} AS VARCHAR) = {raw_column} AND length({raw_column}) = 19 THEN {timestamp_expr} END)",
    }[FLIGHT_TYPES[name]]


TYPED_INGEST = f"""
SELECT {", ".join(f"{_cast_column_sql(name)} AS {name}" for name in FLIGHT_COLUMNS)}, source_file
FROM flights_raw raw
WHERE {" AND ".join(f"(coalesce(raw.{name}, '') = '' OR {_cast_column_sql(name)} IS NOT NULL)" for name in FLIGHT_COLUMNS)}
"""

FLIGHT_DEDUP = f"""
SELECT *, count(*) OVER (PARTITION BY airline, flight_number, scheduled_departure) AS copies
FROM flights WHERE {HAS_FLIGHT_KEY}
QUALIFY 1 = row_number() OVER (
    PARTITION BY airline, flight_number, scheduled_departure
    ORDER BY loaded_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in FLIGHT_COLUMNS)}
)
"""

FLIGHT_UPDATES_MERGE = f"""
SELECT *, CAST(NULL AS BIGINT) AS update_id
FROM flights ANTI JOIN {LATEST_VALID_UPDATES} USING (airline, flight_number, scheduled_departure)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type) FROM {LATEST_VALID_UPDATES} WHERE change_type = 'upsert'
"""

_FLIGHT_HISTORY_WINDOW = (
    "PARTITION BY airline, flight_number, scheduled_departure ORDER BY valid_from"
)

FLIGHT_HISTORY = f"""
WITH events AS (
    SELECT * FROM flights WHERE {HAS_FLIGHT_KEY}
    UNION ALL BY NAME SELECT * FROM flight_updates WHERE {HAS_FLIGHT_KEY} AND change_type IN ('upsert', 'delete')
), states AS (
    SELECT airline, flight_number, scheduled_departure, valid_from,
           CASE WHEN change_type IS DISTINCT FROM 'delete' THEN struct_pack({", ".join(FLIGHT_COLUMNS)}) END AS state
    FROM (SELECT DISTINCT airline, flight_number, scheduled_departure, loaded_at AS valid_from FROM events)
    JOIN events USING (airline, flight_number, scheduled_departure)
    WHERE loaded_at <= valid_from
    QUALIFY 1 = row_number() OVER (
        PARTITION BY airline, flight_number, scheduled_departure, valid_from
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ("update_id", "loaded_at", *FLIGHT_COLUMNS))}
    )
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER ({_FLIGHT_HISTORY_WINDOW})
), periods AS (
    SELECT *, lead(valid_from) OVER ({_FLIGHT_HISTORY_WINDOW}) AS valid_to FROM changes
)
SELECT state.*, valid_from, valid_to, row_number() OVER ({_FLIGHT_HISTORY_WINDOW}) AS version
FROM periods WHERE state IS NOT NULL
"""

DELAY_RATE_RESTATEMENT = f"""
SELECT *, late_before / nullif(flights_before, 0) AS rate_before, late_after / nullif(flights_after, 0) AS rate_after
FROM (
    SELECT airline, year, month,
           {count_where("NOT merged")} AS flights_before, {count_where("merged")} AS flights_after,
           {count_where(f"NOT merged AND {LATE}")} AS late_before, {count_where(f"merged AND {LATE}")} AS late_after
    FROM (SELECT *, false AS merged FROM flights
          UNION ALL BY NAME SELECT *, true AS merged FROM ({FLIGHT_UPDATES_MERGE}))
    GROUP BY ALL
)
WHERE flights_before <> flights_after OR late_before <> late_after
"""

MONTHLY_FLIGHTS_INCREMENTAL = f"""
SELECT year, month, airline, origin_airport, count(*) AS flights, {count_where(LATE)} AS late_flights,
       {count_where(CANCELLED)} AS cancelled_flights, max(loaded_at) AS last_loaded_at
FROM flights GROUP BY ALL
"""
