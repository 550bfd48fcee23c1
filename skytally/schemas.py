"""Column names and declared schemas of the input tables."""

from collections.abc import Mapping

# Columns that break an arrival delay down by cause, in minutes.
CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

# Natural key of a flight. Not enforced upstream: keys may be duplicated and key columns may be null.
FLIGHT_KEY = ("airline", "flight_number", "scheduled_departure")

# Key for shuffles that sort: with a high-cardinality column first, the sort prefix resolves most comparisons.
FLIGHT_SORT_KEY = FLIGHT_KEY[::-1]

# Routes are directional: A to B is distinct from B to A.
ROUTE_KEY = ("origin_airport", "destination_airport")

# The grain of the monthly traffic report.
MONTHLY_KEY = ("year", "month", "airline", "origin_airport")

FLIGHT_TYPES = {
    "year": "int",
    "month": "int",
    "airline": "string",
    "flight_number": "bigint",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_departure": "timestamp_ntz",
    "scheduled_time": "int",
    "distance": "int",
    "departure_delay": "int",
    "arrival_delay": "int",
    "cancellation_reason": "string",
    **dict.fromkeys(CAUSES, "double"),
}
FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)

TABLE_TYPES = {
    "flights": {**FLIGHT_TYPES, "loaded_at": "timestamp_ntz"},
    "flights_raw": dict.fromkeys((*FLIGHT_COLUMNS, "source_file"), "string"),
    "flight_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "flight_updates": {
        "update_id": "bigint",
        "change_type": "string",
        **FLIGHT_TYPES,
        "loaded_at": "timestamp_ntz",
    },
    "airlines": {"line_no": "bigint", "iata_code": "string", "airline": "string"},
    "airports": {"line_no": "bigint", "iata_code": "string", "airport": "string"},
    "selections": {
        "selection_id": "bigint",
        "year": "string",
        "month": "string",
        "airline": "string",
        "airport": "string",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
