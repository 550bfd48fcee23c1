"""Golden dataset: twelve synthetic flights and hand-computed results for all six reports under both rule sets."""

import csv
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.lookups import UNKNOWN_CODE_NAME
from skytally.schemas import FLIGHT_TYPES
from tests.support.tables import make_df, lookup

AIRLINES = [("AA", "Alpha"), ("BB", "Beta"), ("CC", "Calm"), ("DD", "Dormant")]
AIRPORTS = [("XXA", "Ash"), ("XXB", "Birch"), ("XXC", "Cedar"), ("XXD", "Dogwood")]

HEADER = (
    "YEAR,MONTH,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY,CANCELLATION_REASON,"
    "AIR_SYSTEM_DELAY,SECURITY_DELAY,AIRLINE_DELAY,LATE_AIRCRAFT_DELAY,WEATHER_DELAY"
)
LINES = [
    "2015,1,AA,XXA,XXB,20,25,,5,0,20,0,0",
    "2015,1,AA,XXA,XXB,-3,18,,18,0,0,0,0",
    "2015,2,AA,XXB,XXA,,7,,,,,,",
    "2015,10,AA,XXA,XXC,,,A,,,,,",
    "2015,2,BB,XXB,XXC,0,0,,,,,,",
    "2015,2,BB,XXB,,,,B,,,,,",
    "2014,12,BB,XXA,XXB,40,35,,0,2,0,30,3",
    "2015,1,CC,XXC,XXA,-5,-9,,,,,,",
    "2015,1,Y1,XXA,XXB,9,-1,,,,,,",
    "2015,1,Y2,XXA,XXB,4,,C,,,,,",
    "2015,3,BB,10001,XXA,,,D,,,,,",
    "2015,3,BB,10002,XXA,,,A,,,,,",
]

_NULL_DELAY_CAUSES = (None,) * 5
_MATCHED_MONTHLY_ROWS = [
    ("Beta", "Ash", 2014, 12, 1),
    ("Alpha", "Ash", 2015, 1, 2),
    ("Calm", "Cedar", 2015, 1, 1),
    ("Alpha", "Birch", 2015, 2, 1),
    ("Beta", "Birch", 2015, 2, 2),
    ("Alpha", "Ash", 2015, 10, 1),
]
_UNMATCHED_MONTHLY_ROWS = [(UNKNOWN_CODE_NAME, "Ash", 2015, 1, 1)] * 2 + [
    ("Beta", UNKNOWN_CODE_NAME, 2015, 3, 1)
] * 2

EXPECTED_WAREHOUSE_REPORTS = {
    "monthly_flights": _MATCHED_MONTHLY_ROWS,
    "delay_rate": [("Alpha", 3, 4, 0.75), ("Beta", 1, 5, 0.2), ("Calm", 0, 1, 0.0)],
    "delay_counts": [("Alpha", 3), ("Beta", 1), ("Calm", 0)],
    "cancellation_reasons": [
        ("Ash", 2, 1, 0, 1, 0),
        ("Birch", 1, 0, 1, 0, 0),
        ("Cedar", 0, 0, 0, 0, 0),
    ],
    "delay_causes": [
        ("Ash", 23.0, 2.0, 20.0, 30.0, 3.0),
        ("Birch", *_NULL_DELAY_CAUSES),
        ("Cedar", *_NULL_DELAY_CAUSES),
    ],
    "unique_routes": [("Beta", 5), ("Alpha", 3), ("Calm", 1)],
}

EXPECTED_RAW_REPORTS = {
    "monthly_flights": [
        (airline, airport, str(year), str(month), count)
        for airline, airport, year, month, count in _MATCHED_MONTHLY_ROWS
        + _UNMATCHED_MONTHLY_ROWS
    ],
    "delay_rate": [("Beta", 0, 4, 0.0), ("Calm", 0, 1, 0.0), ("Alpha", 2, 4, 0.5)]
    + [(UNKNOWN_CODE_NAME, 1, 1, 1.0)] * 2,
    "delay_counts": [("Alpha", 2), (UNKNOWN_CODE_NAME, 2), ("Beta", 1)],
    "cancellation_reasons": [
        ("Ash", 2, 1, 0, 1, 0),
        ("Birch", 1, 0, 1, 0, 0),
        (UNKNOWN_CODE_NAME, 1, 0, 0, 0, 1),
        (UNKNOWN_CODE_NAME, 1, 1, 0, 0, 0),
    ],
    "delay_causes": EXPECTED_WAREHOUSE_REPORTS["delay_causes"]
    + [(UNKNOWN_CODE_NAME, *_NULL_DELAY_CAUSES)] * 2,
    "unique_routes": EXPECTED_WAREHOUSE_REPORTS["unique_routes"]
    + [(UNKNOWN_CODE_NAME, 1)] * 2,
}


def raw_rows() -> list[dict]:
    """Return the flights with string values, treating empty fields as null."""
    return [
        {name.lower(): value or None for name, value in row.items()}
        for row in csv.DictReader([HEADER, *LINES])
    ]


def typed_rows() -> list[dict]:
    """Return the flights with values cast to their schema types."""
    converters = {"int": int, "double": float, "string": str}
    return [
        {
            name: converters[FLIGHT_TYPES[name]](value)
            for name, value in row.items()
            if value
        }
        for row in raw_rows()
    ]


def lookups(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return the airline and airport lookup DataFrames."""
    return make_df(spark, "airlines", lookup("airline", AIRLINES)), make_df(
        spark, "airports", lookup("airport", AIRPORTS)
    )


def write_csv_folder(folder: Path, *extra_lines: str) -> str:
    """Write both lookups and two flight CSV files, the second with its columns in reverse order."""
    (folder / "flights").mkdir(parents=True)
    reversed_column_lines = (
        ",".join(line.split(",")[::-1]) for line in (HEADER, *LINES[6:])
    )
    (folder / "flights" / "first.csv").write_text(
        "\n".join([HEADER, *LINES[:6], *extra_lines])
    )
    (folder / "flights" / "second.csv").write_text("\n".join(reversed_column_lines))
    for kind, entries in (("airline", AIRLINES), ("airport", AIRPORTS)):
        (folder / f"{kind}s.csv").write_text(
            "\n".join([f"IATA_CODE,{kind.upper()}", *map(",".join, entries)])
        )
    return str(folder)
