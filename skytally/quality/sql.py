"""DuckDB reference SQL for the data quality audits."""

import string

from skytally.schemas import CAUSES, FLIGHT_COLUMNS
from skytally.sql import (
    CANCELLED,
    CAUSE_MINUTES,
    LATE,
    LATE_DEPARTURE_FIRST,
    REASON_CODES,
    SPLIT_LINES,
    count_where,
    parse_decimal_sql,
    parse_integer_sql,
)

_EXPECTED_HEADER = str([name.upper() for name in FLIGHT_COLUMNS])
_IS_DATA_LINE = "NOT line.is_header AND line.line_text <> ''"

CSV_FILE_AUDIT = f"""
SELECT header.file_name, header.fields = {_EXPECTED_HEADER} AS standard_header,
       len([name FOR name IN {_EXPECTED_HEADER} IF NOT list_contains(header.fields, name)]) AS missing_columns,
       len([name FOR name IN header.fields IF NOT list_contains({_EXPECTED_HEADER}, name)]) AS extra_columns,
       {count_where(_IS_DATA_LINE)} AS data_lines,
       {count_where("NOT line.is_header AND line.line_text = ''")} AS empty_lines,
       {count_where(f"{_IS_DATA_LINE} AND len(line.fields) < len(header.fields)")} AS short_lines,
       {count_where(f"{_IS_DATA_LINE} AND len(line.fields) > len(header.fields)")} AS long_lines
FROM {SPLIT_LINES} line JOIN {SPLIT_LINES} header ON header.file_name = line.file_name AND header.is_header
GROUP BY ALL
"""

RAW_VALUE_VALIDATION = " UNION ALL ".join(
    f"""
    SELECT source_file, '{column}' AS column_name, {column} AS bad_value, count(*) AS occurrences,
           {count_where(is_fatal)} AS fatal
    FROM flights_raw WHERE {column} <> '' AND {is_invalid} GROUP BY source_file, {column}
    """
    for column, is_invalid, is_fatal in (
        ("departure_delay", f"{parse_integer_sql('departure_delay')} IS NULL", "true"),
        (
            "arrival_delay",
            f"{parse_integer_sql('arrival_delay')} IS NULL",
            "coalesce(departure_delay, '') = ''",
        ),
        (
            "cancellation_reason",
            f"left(cancellation_reason, 1) NOT IN {REASON_CODES}",
            "true",
        ),
        *((cause, f"{parse_decimal_sql(cause)} IS NULL", "false") for cause in CAUSES),
    )
)

LOOKUP_TABLE = " UNION ALL ".join(f"""
    SELECT '{entity}s' AS lookup, iata_code, last({entity} ORDER BY line_no) AS name, count(*) AS listings,
           count(DISTINCT [{entity}]) > 1 AS conflicting
    FROM {entity}s GROUP BY iata_code
    """ for entity in ("airline", "airport"))

UNMATCHED_CODES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, code, flights,
           (SELECT min(iata_code) FROM {lookup}
            WHERE iata_code = translate(trim(code, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')
           ) AS suggested_code
    FROM (SELECT {column} AS code, count(*) AS flights FROM flights GROUP BY ALL)
    WHERE NOT EXISTS (SELECT 1 FROM {lookup} WHERE iata_code IS NOT DISTINCT FROM code)
    """
    for column, lookup in (
        ("airline", "airlines"),
        ("origin_airport", "airports"),
        ("destination_airport", "airports"),
    )
)

LOOKUP_RECONCILIATION = f"""
SELECT year, month, count(*) AS flights, {count_where("l = 0")} AS lost_by_airline,
       {count_where("l > 0 AND p = 0")} AS lost_by_airport,
       CAST(sum(greatest(l * p - 1, 0)) AS BIGINT) AS surplus, CAST(sum(l * p) AS BIGINT) AS published
FROM (
    SELECT year, month,
           (SELECT count(*) FROM airlines WHERE iata_code = f.airline) AS l,
           (SELECT count(*) FROM airports WHERE iata_code = f.origin_airport) AS p
    FROM flights f
)
GROUP BY year, month
"""

RULE_RECONCILIATION = f"""
SELECT airline, year, count(*) AS flights, {count_where(LATE)} AS late_either,
       {count_where(LATE_DEPARTURE_FIRST)} AS late_departure_first,
       {count_where(f"{LATE} AND NOT {LATE_DEPARTURE_FIRST}")} / count(*) AS disputed_share,
       {count_where(f"cancellation_reason IN {REASON_CODES}")} AS reasons_exact,
       {count_where("regexp_matches(cancellation_reason, '^[A-D].', 's')")} AS reasons_by_initial,
       {count_where("regexp_matches(cancellation_reason, '^[^A-D]', 's')")} AS reasons_unknown
FROM flights GROUP BY airline, year
"""

_CONSISTENCY_CHECKS = {
    "missing_codes": "'' IN (coalesce(airline, ''), coalesce(origin_airport, ''), coalesce(destination_airport, ''))",
    "bad_period": """year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12
        OR year <> year(scheduled_departure) OR month <> month(scheduled_departure)""",
    "cancelled_but_arrived": f"{CANCELLED} AND arrival_delay IS NOT NULL",
    "negative_cause": " OR ".join(f"{cause} < 0" for cause in CAUSES),
    "causes_mismatch": f"""({" OR ".join(f"{cause} IS NOT NULL" for cause in CAUSES)})
        AND (arrival_delay IS NULL OR abs(arrival_delay - {CAUSE_MINUTES}) > 0.5)""",
}

FLIGHT_CONSISTENCY_AUDIT = f"""
SELECT airline, count(*) AS flights,
       {", ".join(f"{count_where(check)} AS {name}" for name, check in _CONSISTENCY_CHECKS.items())},
       {count_where(" AND ".join(f"({check}) IS NOT TRUE" for check in _CONSISTENCY_CHECKS.values()))} AS clean
FROM flights GROUP BY airline
"""

RECOVERED_AIRPORT_CODES = """
WITH ends AS (
    SELECT airline, flight_number, side, code, EXISTS (SELECT 1 FROM airports WHERE iata_code = code) AS listed
    FROM (UNPIVOT flights ON origin_airport, destination_airport INTO NAME side VALUE code) WHERE code <> ''
), usual AS (
    SELECT airline, flight_number, side, code AS choice FROM ends WHERE listed
    GROUP BY airline, flight_number, side, code
    QUALIFY row_number() OVER (PARTITION BY airline, flight_number, side ORDER BY count(*) DESC, code) = 1
)
SELECT code, CAST(sum(count(*)) OVER whole AS BIGINT) AS flights, choice AS recovered_code, count(choice) AS votes,
       count(choice) / nullif(sum(count(choice)) OVER whole, 0) AS agreement
FROM ends LEFT JOIN usual USING (airline, flight_number, side) WHERE NOT listed
GROUP BY code, choice
WINDOW whole AS (PARTITION BY code)
QUALIFY row_number() OVER (whole ORDER BY count(choice) DESC, choice) = 1
"""

REPORTING_LAG = f"""
SELECT CAST(year(month_end) AS INTEGER) AS year, CAST(month(month_end) AS INTEGER) AS month, count(*) AS flights,
       {", ".join(f"avg((loaded <= month_end + {days})::INTEGER) AS loaded_by_day_{days}" for days in (1, 7, 30, 90))},
       CAST(greatest(max(loaded) - month_end, 0) AS INTEGER) AS days_until_complete
FROM (SELECT last_day(scheduled_departure) AS month_end, loaded_at::DATE AS loaded FROM flights)
WHERE month_end IS NOT NULL GROUP BY month_end
"""
