"""DuckDB SQL fragments shared by the `sql` modules.

Each package's `sql` module defines reference SQL for its queries, named after each query in upper case.
The statements are written for clarity rather than scale, and the tests compare the Spark jobs against them.
"""

from skytally.schemas import CAUSES, FLIGHT_KEY


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate that is true if all columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def count_where(condition: str) -> str:
    """Return a SQL aggregate that counts the rows matching the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def parse_integer_sql(expression: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({expression}, '[+-]?[0-9]+') THEN TRY_CAST({expression} AS {data_type}) END)"


def parse_decimal_sql(expression: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({expression}, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST({expression} AS DOUBLE) END)"


def lookup_name_sql(code: str, entity: str) -> str:
    """Return SQL that maps an 'airline' or 'airport' code to the name on its last lookup line, or to the fallback."""
    from_clause = (
        f"FROM {entity}s AS listed WHERE listed.iata_code IS NOT DISTINCT FROM {code}"
    )
    return f"""(CASE WHEN EXISTS (SELECT 1 {from_clause})
        THEN (SELECT listed.{entity} {from_clause} ORDER BY listed.line_no DESC LIMIT 1)
        ELSE 'Invalid IATA Code' END)"""


def cancellation_category_sql(code: str) -> str:
    """Return SQL that maps a cancellation reason code to its category."""
    return f"""(CASE {code} WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather'
        WHEN 'C' THEN 'national_air_system' WHEN 'D' THEN 'security' ELSE 'unknown' END)"""


LATE = "(coalesce(departure_delay, 0) > 0 OR coalesce(arrival_delay, 0) > 0)"
LATE_DEPARTURE_FIRST = "(coalesce(departure_delay, arrival_delay, 0) > 0)"
EFFECTIVE_DELAY = parse_integer_sql(
    "coalesce(nullif(departure_delay, ''), nullif(arrival_delay, ''), '0')"
)
CANCELLED = "(coalesce(cancellation_reason, '') <> '')"
CAUSE_MINUTES = f"({' + '.join(f'coalesce({cause}, 0)' for cause in CAUSES)})"
OPERATED = f"""(origin_airport <> destination_airport AND scheduled_departure IS NOT NULL AND scheduled_time > 0
    AND NOT {CANCELLED})"""
SCHEDULED_ARRIVAL = "(scheduled_departure + to_minutes(scheduled_time))"
HAS_FLIGHT_KEY = all_not_null(*FLIGHT_KEY)
REASON_CODES = "('A', 'B', 'C', 'D')"

LATEST_VALID_UPDATES = f"""(
    SELECT * FROM flight_updates
    WHERE {HAS_FLIGHT_KEY} AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY airline, flight_number, scheduled_departure ORDER BY update_id DESC) = 1
)"""

SPLIT_LINES = """(
    SELECT file_name, line_text, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
    FROM flight_lines
)"""
