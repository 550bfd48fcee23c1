"""DuckDB reference SQL that defines the expected output of each analytics query."""

from skytally.schemas import CAUSES
from skytally.sql import (
    CANCELLED,
    CAUSE_MINUTES,
    SCHEDULED_ARRIVAL,
    LATE,
    LATE_DEPARTURE_FIRST,
    OPERATED,
    cancellation_category_sql,
    count_where,
    all_not_null,
    lookup_name_sql,
)

_DISTINCT_ROUTE_COUNT = "count(DISTINCT [origin_airport, destination_airport])"

FLIGHTS_WITH_NAMES = f"""
SELECT airline, flight_number, scheduled_departure, origin_airport, destination_airport,
       {lookup_name_sql("f.airline", "airline")} AS airline_name, {lookup_name_sql("f.origin_airport", "airport")} AS origin_name
FROM flights f
"""

LATE_FLIGHTS = f"""
SELECT airline, flight_number, scheduled_departure, origin_airport, destination_airport,
       departure_delay, arrival_delay, {LATE_DEPARTURE_FIRST} AS late_departure_first
FROM flights WHERE year = 2015 AND {LATE}
"""

CANCELLED_FLIGHTS = f"""
SELECT airline, flight_number, scheduled_departure, origin_airport, cancellation_reason,
       {cancellation_category_sql("left(cancellation_reason, 1)")} AS category_by_initial,
       {cancellation_category_sql("cancellation_reason")} AS category_exact
FROM flights WHERE {CANCELLED}
"""

AIRLINE_SCORECARD = f"""
SELECT airline, year, {lookup_name_sql("g.airline", "airline")} AS airline_name, g.* EXCLUDE (airline, year),
       rank() OVER (PARTITION BY year ORDER BY delay_rate) AS position
FROM (
    SELECT airline, year, count(*) AS flights, {count_where(LATE)} / count(*) AS delay_rate,
           {count_where(CANCELLED)} / count(*) AS cancellation_rate, avg(arrival_delay) AS mean_arrival_delay,
           {_DISTINCT_ROUTE_COUNT} AS unique_routes
    FROM flights GROUP BY airline, year
) g
"""

AIRPORT_SCORECARD = f"""
WITH codes AS (
    SELECT origin_airport AS code FROM flights
    UNION SELECT destination_airport FROM flights
    UNION SELECT iata_code FROM airports
), outbound AS (
    SELECT code, count(origin_airport) AS departures, {count_where("departure_delay > 0")} AS late_departures,
           {count_where(CANCELLED)} AS cancellations, count(DISTINCT airline) AS airlines,
           count(DISTINCT destination_airport) AS destinations, sum({CAUSE_MINUTES}) AS cause_minutes
    FROM codes LEFT JOIN flights ON origin_airport = code GROUP BY code
), inbound AS (
    SELECT code, count(destination_airport) AS arrivals, {count_where("arrival_delay > 0")} AS late_arrivals
    FROM codes LEFT JOIN flights ON destination_airport = code GROUP BY code
)
SELECT code AS airport, {lookup_name_sql("code", "airport")} AS airport_name, * EXCLUDE (code)
FROM outbound JOIN inbound USING (code)
"""

TRAFFIC_CUBE = f"""
SELECT CAST(grouping(year, month, airline, origin_airport) AS INTEGER) AS open_filters,
       year, month, airline, origin_airport, count(*) AS flights, {count_where(LATE)} AS late_flights,
       {count_where(CANCELLED)} AS cancelled_flights, {_DISTINCT_ROUTE_COUNT} AS unique_routes
FROM flights GROUP BY CUBE (year, month, airline, origin_airport) HAVING count(*) > 0
"""

PUNCTUALITY_TREND = f"""
WITH monthly AS (
    SELECT airline, year, month, CAST(year AS BIGINT) * 12 + month AS serial, count(*) AS n, {count_where(LATE)} AS late
    FROM flights WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT m.airline, m.year, m.month, m.n AS flights, m.late / m.n AS delay_rate,
       max(o.late / o.n) FILTER (WHERE o.serial = m.serial - 1) AS previous_month_rate,
       max(o.late / o.n) FILTER (WHERE o.serial = m.serial - 12) AS previous_year_rate,
       sum(o.late) FILTER (WHERE o.year = m.year) / sum(o.n) FILTER (WHERE o.year = m.year) AS year_to_date_rate
FROM monthly m JOIN monthly o ON o.airline IS NOT DISTINCT FROM m.airline AND o.serial <= m.serial
GROUP BY ALL
"""

_AIRPORT_DAYS = f"""(
    SELECT origin_airport, CAST(scheduled_departure AS DATE) AS day, count(*) AS n, {count_where(LATE)} AS late,
           {count_where(CANCELLED)} AS cancelled, {count_where("cancellation_reason = 'B'")} AS weather
    FROM flights WHERE {all_not_null("origin_airport", "scheduled_departure")} GROUP BY ALL
)"""

ROLLING_DELAY_RATE = f"""
SELECT d.origin_airport, d.day AS flight_date, d.n AS flights, d.late AS late_flights,
       CAST(sum(o.n) AS BIGINT) AS flights_7d, sum(o.late) / sum(o.n) AS delay_rate_7d
FROM {_AIRPORT_DAYS} d JOIN {_AIRPORT_DAYS} o ON o.origin_airport = d.origin_airport AND d.day - o.day BETWEEN 0 AND 6
GROUP BY ALL
"""

CANCELLATION_SPELLS = f"""
WITH disrupted AS (SELECT * FROM {_AIRPORT_DAYS} WHERE cancelled * 5 >= n),
starts AS (
    SELECT origin_airport, day FROM disrupted d
    WHERE NOT EXISTS (SELECT 1 FROM disrupted o WHERE o.origin_airport = d.origin_airport AND o.day = d.day - 1)
)
SELECT d.origin_airport, s.day AS first_date, max(d.day) AS last_date, count(*) AS days,
       CAST(sum(n) AS BIGINT) AS flights, CAST(sum(cancelled) AS BIGINT) AS cancellations,
       CAST(sum(weather) AS BIGINT) AS weather_cancellations
FROM disrupted d ASOF JOIN starts s ON d.origin_airport = s.origin_airport AND d.day >= s.day
GROUP BY ALL
"""

ARRIVAL_DELAY_PERCENTILES = """
SELECT airline, year, n AS flights, delays[(n * 50 + 99) // 100] AS p50, delays[(n * 90 + 99) // 100] AS p90,
       delays[(n * 99 + 99) // 100] AS p99, delays[n] AS worst
FROM (
    SELECT airline, year, count(*) AS n, list(arrival_delay ORDER BY arrival_delay) AS delays
    FROM flights WHERE arrival_delay IS NOT NULL GROUP BY ALL
)
"""

DELAY_CAUSE_SHARES = f"""
SELECT *, minutes / sum(minutes) OVER whole AS share, minutes = max(minutes) OVER whole AS main_cause
FROM (
    SELECT origin_airport, year, cause, count(*) AS flights, sum(amount) AS minutes
    FROM (UNPIVOT flights ON {", ".join(CAUSES)} INTO NAME cause VALUE amount) WHERE amount > 0 GROUP BY ALL
)
WINDOW whole AS (PARTITION BY origin_airport, year)
"""

_YEARLY_ROUTES = f"""(
    SELECT airline, year, origin_airport, destination_airport, count(*) AS flights, {count_where(LATE)} AS late_flights
    FROM flights WHERE {all_not_null("airline", "year", "origin_airport", "destination_airport")} GROUP BY ALL
)"""

TOP_DELAYED_ROUTES = f"""
SELECT airline, year,
       row_number() OVER (
           PARTITION BY airline, year ORDER BY late_flights DESC, origin_airport, destination_airport
       ) AS position,
       origin_airport, destination_airport, flights, late_flights, late_flights / flights AS delay_rate
FROM {_YEARLY_ROUTES} WHERE late_flights > 0 QUALIFY position <= 10
"""

DISTINCT_ROUTES = """
SELECT airline, origin_airport, destination_airport, count(*) AS flights,
       min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure
FROM flights GROUP BY ALL
"""

AIRPORT_AIRLINE_SHARES = f"""
SELECT *, rank() OVER (market ORDER BY flights DESC) AS position, sum(share * share) OVER market AS concentration
FROM (
    SELECT origin_airport, year, airline, count(*) AS flights,
           count(*) / sum(count(*)) OVER (PARTITION BY origin_airport, year) AS share
    FROM flights WHERE {all_not_null("origin_airport", "year", "airline")} GROUP BY origin_airport, year, airline
)
WINDOW market AS (PARTITION BY origin_airport, year)
"""

ROUTE_OVERLAP = f"""
WITH flown AS (
    SELECT airline, origin_airport, destination_airport, count(*) OVER (PARTITION BY airline) AS routes
    FROM flights WHERE {all_not_null("airline", "origin_airport", "destination_airport")}
    GROUP BY airline, origin_airport, destination_airport
)
SELECT a.airline AS airline_a, b.airline AS airline_b, a.routes AS routes_a, b.routes AS routes_b,
       count(*) AS shared_routes, count(*) / (a.routes + b.routes - count(*)) AS overlap
FROM flown a JOIN flown b USING (origin_airport, destination_airport)
WHERE a.airline < b.airline GROUP BY a.airline, b.airline, a.routes, b.routes
"""

ROUTE_CHANGES = f"""
WITH this_year AS (SELECT * FROM {_YEARLY_ROUTES}),
last_year AS (SELECT * REPLACE (CAST(year AS BIGINT) + 1 AS year) FROM this_year)
SELECT CAST(year AS INTEGER) AS year, airline, origin_airport, destination_airport,
       CASE WHEN l.flights IS NULL THEN 'opened' ELSE 'closed' END AS change, coalesce(t.flights, l.flights) AS flights
FROM this_year t FULL JOIN last_year l USING (year, airline, origin_airport, destination_airport)
WHERE (t.flights IS NULL OR l.flights IS NULL)
  AND year IN (SELECT year FROM this_year INTERSECT SELECT year FROM last_year)
"""

DELAY_CHAINS = f"""
WITH legs AS (
    SELECT tail_number, scheduled_departure, origin_airport, destination_airport,
           coalesce(max(arrival_delay), 0) AS arrival, coalesce(max(late_aircraft_delay), 0) AS inherited,
           row_number() OVER (ORDER BY tail_number, scheduled_departure, origin_airport, destination_airport) AS serial
    FROM flights
    WHERE NOT {CANCELLED} AND {all_not_null("tail_number", "scheduled_departure", "origin_airport", "destination_airport")}
    GROUP BY tail_number, scheduled_departure, origin_airport, destination_airport
), heirs AS (
    SELECT leg.serial, leg.inherited, leg.serial - row_number() OVER (ORDER BY leg.serial) AS chain
    FROM legs leg JOIN legs prior ON prior.serial = leg.serial - 1 AND prior.tail_number = leg.tail_number
    WHERE leg.inherited > 0 AND prior.arrival > 0 AND prior.destination_airport = leg.origin_airport
      AND leg.scheduled_departure <= prior.scheduled_departure + INTERVAL 24 HOUR
)
SELECT tail_number, scheduled_departure, origin_airport, destination_airport, arrival AS root_delay,
       later_legs, inherited_minutes
FROM legs JOIN (
    SELECT min(serial) - 1 AS serial, count(*) AS later_legs, sum(inherited) AS inherited_minutes
    FROM heirs GROUP BY chain
) USING (serial)
"""

ADJUSTED_PUNCTUALITY = f"""
SELECT *, rank() OVER (PARTITION BY year ORDER BY lateness_ratio) AS position,
       rank() OVER (PARTITION BY year ORDER BY late_flights / flights) AS plain_position
FROM (
    SELECT airline, year, count(*) AS flights, {count_where(LATE)} AS late_flights, sum(risk) AS expected_late_flights,
           round(coalesce(late_flights / nullif(expected_late_flights, 0), 1), 6) AS lateness_ratio
    FROM (
        SELECT *, avg({LATE}::INTEGER) OVER (PARTITION BY year, origin_airport, hour(scheduled_departure)) AS risk
        FROM flights WHERE {all_not_null("airline", "year", "origin_airport", "scheduled_departure")}
    )
    GROUP BY airline, year
)
"""

TURNAROUND_KNOCK_ON = f"""
WITH legs AS (
    SELECT airline, tail_number, scheduled_departure AS departs, origin_airport, destination_airport,
           max({SCHEDULED_ARRIVAL}) AS lands, max(departure_delay) > 0 AS left_late, max(arrival_delay) > 0 AS arrived_late,
           row_number() OVER (ORDER BY airline, tail_number, departs, origin_airport, destination_airport) AS serial
    FROM flights WHERE {OPERATED} GROUP BY airline, tail_number, departs, origin_airport, destination_airport
)
SELECT airline, date_diff('second', inbound.lands, outbound.departs) // 900 * 15 AS ground_minutes,
       count(*) AS turnarounds, {count_where("inbound.arrived_late")} AS late_arrivals,
       {count_where("inbound.arrived_late AND outbound.left_late")} AS knock_ons,
       knock_ons / nullif(late_arrivals, 0) AS knock_on_rate
FROM legs inbound JOIN legs outbound USING (airline, tail_number)
WHERE outbound.serial = inbound.serial + 1 AND outbound.departs::DATE = inbound.departs::DATE
  AND outbound.origin_airport = inbound.destination_airport AND outbound.departs >= inbound.lands
GROUP BY airline, ground_minutes
"""

HUB_CONNECTIVITY = f"""
WITH operated AS (SELECT *, {SCHEDULED_ARRIVAL} AS lands FROM flights WHERE airline IS NOT NULL AND {OPERATED})
SELECT airline, airport, count(choices) AS arrivals, count(*) - count(choices) AS departures,
       {count_where("choices > 0")} AS connected_arrivals, avg(choices) AS onward_choices
FROM (
    SELECT airline, destination_airport AS airport, (
        SELECT count(*) FROM operated onward
        WHERE onward.airline = inbound.airline AND onward.origin_airport = inbound.destination_airport
          AND onward.scheduled_departure::DATE = inbound.lands::DATE
          AND date_diff('minute', inbound.lands, onward.scheduled_departure) BETWEEN 45 AND 180
    ) AS choices
    FROM operated inbound
    UNION ALL SELECT airline, origin_airport, NULL FROM operated
)
GROUP BY airline, airport
"""

CANCELLATION_REBOOKING = f"""
WITH distinct_flights AS (
    SELECT airline, flight_number, scheduled_departure, origin_airport, destination_airport,
           bool_or({CANCELLED}) AS cancelled, scheduled_departure + to_minutes(max(departure_delay)) AS leaves
    FROM flights
    WHERE {all_not_null("airline", "flight_number", "scheduled_departure", "origin_airport", "destination_airport")}
    GROUP BY 1, 2, 3, 4, 5
)
SELECT lost.* EXCLUDE (cancelled, leaves), other.airline AS next_airline, other.flight_number AS next_flight_number,
       other.leaves AS next_departure, date_sub('minute', lost.scheduled_departure, other.leaves) AS wait_minutes
FROM (FROM distinct_flights WHERE cancelled) lost
LEFT JOIN (FROM distinct_flights WHERE NOT cancelled) other
    ON other.origin_airport = lost.origin_airport AND other.destination_airport = lost.destination_airport
    AND other.leaves >= lost.scheduled_departure
QUALIFY 1 = row_number() OVER (
    PARTITION BY lost.airline, lost.flight_number, lost.scheduled_departure, lost.origin_airport,
                 lost.destination_airport
    ORDER BY other.leaves, other.airline, other.flight_number
)
"""
