"""DuckDB reference queries for the output of each streaming job after it has processed a full table."""

from skytally.sql import (
    CANCELLED,
    HAS_FLIGHT_KEY,
    LATE,
    REASON_CODES,
    LATEST_VALID_UPDATES,
    count_where,
    parse_integer_sql,
    all_not_null,
    lookup_name_sql,
)

STREAM_RAW_INGEST = f"""
SELECT source_file, {count_where("kind = 'accepted'")} AS accepted_rows,
       {count_where("kind = 'delay'")} AS bad_delay_rows, {count_where("kind = 'reason'")} AS bad_reason_rows
FROM (
    SELECT source_file, CASE
        WHEN departure_delay <> '' AND {parse_integer_sql("departure_delay")} IS NULL THEN 'delay'
        WHEN arrival_delay <> '' AND {parse_integer_sql("arrival_delay")} IS NULL THEN 'delay'
        WHEN {CANCELLED} AND left(cancellation_reason, 1) NOT IN {REASON_CODES} THEN 'reason'
        ELSE 'accepted' END AS kind
    FROM flights_raw
)
GROUP BY source_file
"""

STREAM_MONTHLY_FLIGHTS = f"""
SELECT year, month, airline, origin_airport, {lookup_name_sql("g.airline", "airline")} AS airline_name,
       {lookup_name_sql("g.origin_airport", "airport")} AS origin_name, flights
FROM (SELECT year, month, airline, origin_airport, count(*) AS flights FROM flights GROUP BY ALL) g
"""

STREAM_DAILY_DELAY_RATE = f"""
SELECT airline, CAST(scheduled_departure AS DATE) AS flight_date, count(*) AS flights,
       {count_where("late")} AS late_flights, {count_where("late")} / count(*) AS delay_rate
FROM (
    SELECT airline, flight_number, scheduled_departure, bool_or({LATE}) AS late
    FROM flights WHERE {HAS_FLIGHT_KEY} AND loaded_at <= scheduled_departure + INTERVAL 72 HOUR GROUP BY ALL
)
GROUP BY ALL
"""

STREAM_CANCELLATION_ALERTS = f"""
SELECT origin_airport, window_start, count(*) AS flights, {count_where(CANCELLED)} AS cancellations
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, scheduled_departure) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM flights WHERE {all_not_null("origin_airport", "scheduled_departure")}
)
GROUP BY ALL HAVING cancellations >= 2 AND cancellations * 4 >= count(*)
"""

STREAM_NEW_ROUTES = """
SELECT airline, origin_airport, destination_airport, min(loaded_at) AS first_loaded_at,
       count(*) OVER (PARTITION BY airline ORDER BY min(loaded_at)) AS routes_so_far
FROM flights GROUP BY airline, origin_airport, destination_airport
"""

STREAM_FLIGHT_UPDATES = f"""
SELECT airline, flight_number, scheduled_departure, update_id, origin_airport, destination_airport,
       departure_delay, arrival_delay, cancellation_reason
FROM {LATEST_VALID_UPDATES} WHERE change_type = 'upsert'
"""
