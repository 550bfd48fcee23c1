"""DuckDB reference SQL for the breakdown queries."""

from skytally.plans.sql import PUBLISHED_DELAY_RATE, PUBLISHED_MONTHLY_FLIGHTS
from skytally.schemas import CAUSES
from skytally.sql import (
    CANCELLED,
    EFFECTIVE_DELAY,
    LATE,
    cancellation_category_sql,
    count_where,
    lookup_name_sql,
)


def _delay_rate_columns(late_condition: str) -> str:
    return f"{count_where(late_condition)} AS late_flights, count(*) AS rated_flights, late_flights / count(*) AS delay_rate"


def _flight_count_subquery(keys: str) -> str:
    return f"(SELECT {keys}, count(*) AS flights FROM flights GROUP BY ALL) g"


FLIGHTS_BY_WEEKDAY = f"SELECT * FROM {_flight_count_subquery('airline, CAST(isodow(scheduled_departure) - 1 AS INTEGER) AS weekday')}"

DELAY_RATE_BY_ORIGIN = (
    f"SELECT origin_airport, {_delay_rate_columns(LATE)} FROM flights GROUP BY ALL"
)

DELAY_RATE_BY_HOUR = f"""
SELECT CAST(hour(scheduled_departure) AS INTEGER) AS hour, {_delay_rate_columns(LATE)} FROM flights GROUP BY ALL
"""

DELAY_RATE_BY_DELIVERY = f"""
SELECT source_file, {_delay_rate_columns(f"{EFFECTIVE_DELAY} > 0")} FROM flights_raw WHERE {EFFECTIVE_DELAY} IS NOT NULL GROUP BY ALL
"""

LATE_FLIGHTS_BY_ROUTE = f"""
SELECT origin_airport, destination_airport, count(*) AS late_flights FROM flights WHERE {LATE} GROUP BY ALL
"""

LATE_FLIGHTS_BY_AIRCRAFT = (
    f"SELECT tail_number, {count_where(LATE)} AS late_flights FROM flights GROUP BY ALL"
)

CANCELLATIONS_BY_AIRLINE = f"""
SELECT airline, {count_where(CANCELLED)} AS cancellations,
       {count_where("cancellation_reason = 'A'")} AS carrier_cancellations,
       {count_where("cancellation_reason = 'B'")} AS weather_cancellations,
       {count_where("cancellation_reason = 'C'")} AS national_air_system_cancellations,
       {count_where("cancellation_reason = 'D'")} AS security_cancellations
FROM flights GROUP BY ALL
"""

CANCELLATIONS_BY_SEASON = f"""
SELECT month, {cancellation_category_sql("left(cancellation_reason, 1)")} AS category, count(*) AS flights
FROM flights WHERE {CANCELLED} GROUP BY ALL
"""

DELAY_CAUSES_BY_AIRLINE = f"""
SELECT airline, {", ".join(f"sum({cause}) AS {cause}" for cause in CAUSES)} FROM flights GROUP BY airline
"""

ROUTES_BY_MONTH = """
SELECT year, month, count(DISTINCT [origin_airport, destination_airport]) AS unique_routes FROM flights GROUP BY ALL
"""

ARRIVALS_BY_AIRPORT = f"""
SELECT *, {lookup_name_sql("g.destination_airport", "airport")} AS destination_name FROM {_flight_count_subquery("destination_airport")}
"""

ARRIVALS_BY_LISTED_AIRPORT = f"""
SELECT g.*, p.airport AS destination_name
FROM {_flight_count_subquery("destination_airport")} JOIN airports p ON p.iata_code = g.destination_airport
"""

DEPARTURES_BY_LISTED_STATION = f"""
SELECT g.*, l.airline AS airline_name, p.airport AS origin_name
FROM {_flight_count_subquery("airline, origin_airport")}
JOIN airlines l ON l.iata_code = g.airline JOIN airports p ON p.iata_code = g.origin_airport
"""

NAMED_ROUTE_TRAFFIC = f"""
SELECT *, {lookup_name_sql("g.origin_airport", "airport")} AS origin_name,
       {lookup_name_sql("g.destination_airport", "airport")} AS destination_name
FROM {_flight_count_subquery("origin_airport, destination_airport")}
"""

NAMED_AIRLINE_TRAFFIC = f"SELECT *, {lookup_name_sql('g.airline', 'airline')} AS airline_name FROM {_flight_count_subquery('airline, year')}"

WAREHOUSE_DELAY_RATE = f"WITH flights AS (SELECT * FROM main.flights WHERE year = 2015) {PUBLISHED_DELAY_RATE}"

WAREHOUSE_MONTHLY_FLIGHTS = (
    f'SELECT * FROM ({PUBLISHED_MONTHLY_FLIGHTS}) WHERE "YEAR" = 2015'
)
