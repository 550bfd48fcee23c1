"""Reference queries for the exact network analyses, written as recursive DuckDB SQL."""

from skytally.sql import SCHEDULED_ARRIVAL, OPERATED

_LISTED_ROUTES = """
    FROM flights
    WHERE airline IS NOT NULL AND origin_airport <> destination_airport
      AND origin_airport IN (SELECT iata_code FROM airports) AND destination_airport IN (SELECT iata_code FROM airports)
"""

AIRLINE_NETWORK_COMPONENTS = f"""
WITH RECURSIVE routes AS (
    SELECT DISTINCT airline, year, origin_airport AS a, destination_airport AS b {_LISTED_ROUTES} AND year IS NOT NULL
), links AS (
    SELECT * FROM routes UNION SELECT airline, year, b, a FROM routes
), connected(airline, year, airport, other) AS (
    SELECT airline, year, a, a FROM links
    UNION
    SELECT c.airline, c.year, l.b, c.other
    FROM connected c JOIN links l ON l.airline = c.airline AND l.year = c.year AND l.a = c.airport AND c.other < l.b
)
SELECT *, count(*) OVER (PARTITION BY airline, year, component) AS component_size
FROM (SELECT airline, year, airport, min(other) AS component FROM connected GROUP BY ALL)
"""

FEWEST_LEGS = f"""
WITH RECURSIVE routes AS (SELECT DISTINCT airline, origin_airport, destination_airport {_LISTED_ROUTES}),
journeys(airline, origin_airport, destination_airport, legs)
USING KEY (airline, origin_airport, destination_airport) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT DISTINCT j.airline, j.origin_airport, r.destination_airport, j.legs + 1
    FROM journeys j JOIN routes r ON r.airline = j.airline AND r.origin_airport = j.destination_airport
    WHERE r.destination_airport <> j.origin_airport AND NOT EXISTS (
        SELECT 1 FROM recurring.journeys seen
        WHERE seen.airline = j.airline AND seen.origin_airport = j.origin_airport
          AND seen.destination_airport = r.destination_airport
    )
)
SELECT * FROM journeys
"""

SAME_DAY_REACH = f"""
WITH RECURSIVE usable AS (
    SELECT CAST(scheduled_departure AS DATE) AS travel_date, origin_airport, destination_airport, scheduled_departure,
           {SCHEDULED_ARRIVAL} AS lands
    FROM flights WHERE {OPERATED}
), hub AS (
    SELECT origin_airport FROM usable GROUP BY ALL ORDER BY count(*) DESC, origin_airport LIMIT 1
), landings(travel_date, airport, lands) AS (
    SELECT travel_date, destination_airport, lands FROM usable SEMI JOIN hub USING (origin_airport)
    UNION
    SELECT u.travel_date, u.destination_airport, u.lands
    FROM landings l JOIN usable u ON u.travel_date = l.travel_date AND u.origin_airport = l.airport
    WHERE u.scheduled_departure >= l.lands + INTERVAL 45 MINUTE
)
SELECT travel_date, airport, min(lands) AS earliest_arrival
FROM landings WHERE airport NOT IN (SELECT * FROM hub) GROUP BY ALL
"""
