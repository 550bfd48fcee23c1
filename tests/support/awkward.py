"""Generate input tables that consist mostly of edge cases.

All values are synthetic, and the malformed ones are intentional. The value pools are small to
produce key collisions, rank ties, chained legs and tight connections.
"""

import csv
import io
from datetime import timedelta
from random import Random

from skytally.schemas import CAUSES, FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_TYPES
from tests.support.tables import at, lookup

INT_MAX = 2**31 - 1

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
AIRLINES = [
    "AA",
    "AA",
    "AA",
    "BB",
    "BB",
    "CC",
    "DD",
    "NN",
    "ZZ",
    "aa",
    "AA ",
    "",
    "Ａ",
    "\U0001d400",
]
AIRPORTS = [
    "XXA",
    "XXA",
    "XXA",
    "XXB",
    "XXB",
    "XXC",
    "XXD",
    "XXE",
    "10001",
    " xxb",
    "xxı",
    "",
    "1:X",
]
REASONS = ["A", "B", "B", "C", "D", "Ax", "E", "a", " ", " C", "В", 'B, "gusts"', ""]

# Dates around year boundaries, a leap day and the start of US daylight saving time.
DATES = [
    "2014-03-07",
    "2014-12-30",
    "2015-03-07",
    "2015-10-01",
    "2015-12-30",
    "2016-02-28",
]

MALFORMED_VALUES = {
    "int": [
        "+7",
        "007",
        "-0",
        "7.0",
        " 7",
        "7 ",
        "7\t",
        "NA",
        "-",
        "٧",
        "2147483648",
        "-2147483648",
        "ALL",
        "",
    ],
    "bigint": ["9223372036854775807", "9223372036854775808", "1e3", ""],
    "double": [
        "7.25",
        " 7 ",
        "7,5",
        "7.",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
        "7d",
        "\t7",
        " ",
        "-3",
        "",
    ],
    "timestamp_ntz": [
        "2015-02-30 08:15:00",
        "2015-10-04 24:00:00",
        "2015-10-04 23:59:60",
        "2015-1-4 08:00:00",
        "2015-01-04T08:00:00",
        "2015-05-05",
        "",
    ],
    "string": [""],
}

# File names that need special handling in file system paths, globs or URIs.
FILE_LAYOUTS = {
    "plain.csv": FLIGHT_COLUMNS,
    "a b+c%20d.csv": FLIGHT_COLUMNS[::-1],
    "sub/folder=x/[1]*.csv": (
        "year",
        "month",
        "airline",
        "origin_airport",
        "arrival_delay",
    ),
    "_hidden é.csv": (*FLIGHT_COLUMNS[:5], "remarks", *FLIGHT_COLUMNS[5:]),
    "": ("airline", "gate", "year", "airline", "departure_delay", "gate"),
}


def generate_edge_case_tables(seed: int = 1, size: int = 1500) -> dict[str, list[dict]]:
    """Generate the rows of all input tables, keyed by table name."""
    rng = Random(seed)
    flights = _flights(rng, size)
    return {
        "flights": flights,
        "flights_raw": [_to_raw_row(rng, row) for row in _flights(rng, size // 2)],
        "flight_lines": _generate_archive_lines(rng),
        "flight_updates": _generate_updates(rng, flights),
        "airlines": lookup(
            "airline",
            [
                ("AA", "Old Alpha"),
                ("BB", 'Beta, "B"'),
                ("CC", 'Beta, "B"'),
                ("DD", "ALL"),
                ("NN", "Gone"),
                ("NN", None),
            ]
            + [
                (None, "Nobody"),
                ("", ""),
                ("AA", "Ålpha "),
                ("QQ", "Idle"),
                ("QQ", "Idle"),
            ],
        ),
        "airports": lookup(
            "airport",
            [
                ("XXA", "Ash"),
                ("XXB", "Birch"),
                ("XXB", "Birch"),
                ("XXC", None),
                ("XXD", "Ash"),
                ("XXE", None),
            ]
            + [("XXE", "elm"), ("XXI", "Idle"), ("1:X", "Invalid IATA Code")],
        ),
        "selections": _generate_selections(rng),
    }


def _flights(rng: Random, size: int) -> list[dict]:
    rows = []
    while len(rows) < size:
        rows += _generate_rotation(rng)
    for row in rng.sample(rows, size // 6):
        reloaded_at = row["loaded_at"] + timedelta(hours=rng.choice([0, 0, 5, 100]))
        rows.append(
            row
            | {
                "loaded_at": reloaded_at,
                "arrival_delay": rng.choice([row["arrival_delay"], None, 31]),
            }
        )
    boundary_cases = [
        {"year": INT_MAX},
        {"year": INT_MAX - 1},
        {"year": -INT_MAX - 1},
        {"departure_delay": INT_MAX, "arrival_delay": -INT_MAX - 1},
        {"scheduled_time": INT_MAX},
        {"scheduled_departure": at("2099-01-01 00:00")},
        {"scheduled_departure": at("1969-12-31 23:00")},
    ]
    rows += [rng.choice(rows) | overrides for overrides in boundary_cases * 2]
    rng.shuffle(rows)
    return rows


def _generate_rotation(rng: Random) -> list[dict]:
    """Generate consecutive legs for one aircraft."""
    airline = rng.choice(AIRLINES)
    tail_number = f"T{rng.randrange(40)}"
    origin = rng.choice(AIRPORTS)
    departure = at(rng.choice(DATES)) + timedelta(minutes=30 * rng.randrange(96))
    legs = []
    for _ in range(rng.randint(1, 9)):
        destination = rng.choice(AIRPORTS)
        leg = {
            "year": rng.choice([departure.year] * 20 + [15]),
            "month": rng.choice([departure.month] * 20 + [0, 13]),
            "airline": airline,
            "flight_number": rng.randrange(3),
            "tail_number": tail_number,
            "origin_airport": origin,
            "destination_airport": destination,
            "scheduled_departure": departure,
            "scheduled_time": rng.choice([-5, 0, 15, 16, 45, 75, 600]),
            "distance": rng.choice([30, 900]),
            "departure_delay": rng.choice([None, -5, 0, 1, 40]),
            "arrival_delay": rng.choice([None, -5, 0, 1, 20, 20, 20, 2000]),
            "cancellation_reason": rng.choice(REASONS) if rng.random() < 0.2 else None,
            **{
                cause: rng.choice([None, None, None, 0.0, 0.5, -3.0, 20.0])
                for cause in CAUSES
            },
            "late_aircraft_delay": rng.choice([None, -1.0, 0.25, 19.5, 20.0, 20.0]),
        }
        loaded_at = departure + timedelta(
            hours=rng.choice([-9000, -100, 1, 2, 2, 3, 72, 73, 9000])
        )
        leg_with_nulls = {
            name: None if rng.random() < 0.03 else value for name, value in leg.items()
        }
        legs.append(leg_with_nulls | {"loaded_at": loaded_at})
        origin = destination
        departure = departure + timedelta(
            minutes=rng.choice([0, 60, 90, 600, 1440, 1441])
        )
    return legs


def _to_raw_row(rng: Random, flight: dict) -> dict:
    row = {
        name: None if flight[name] is None else str(flight[name])
        for name in FLIGHT_COLUMNS
    }
    for name in rng.sample(
        [*FLIGHT_COLUMNS, "departure_delay", "arrival_delay"], rng.randrange(3)
    ):
        row[name] = rng.choice(MALFORMED_VALUES[FLIGHT_TYPES[name]])
    return row | {
        "source_file": rng.choice(["jan.csv", "feb.csv", "JAN.csv ", "mar.csv", ""])
    }


def _generate_archive_lines(rng: Random) -> list[dict]:
    files = {
        "only-header.csv": ["YEAR,MONTH"],
        "blank-header.csv": ["", "YEAR", "2015"],
        "lower.csv": ["year", "2015"],
    }
    for name, layout in FILE_LAYOUTS.items():
        header = _format_csv_line(rng, [column.upper() for column in layout])
        body = ["", "  ", header, ",", "#2015,1", "\\,\\N,null"]
        for flight in _flights(rng, 50):
            row = _to_raw_row(rng, flight) | {
                "remarks": 'held, "twice" \\',
                "gate": " 4 ",
            }
            fields = [row[column] for column in layout]
            body.append(
                _format_csv_line(
                    rng, rng.choice([fields] * 8 + [fields[:3], [*fields, "surplus"]])
                )
            )
        files[name] = [header, *rng.sample(body, len(body))]
    rows = [
        {"file_name": name, "line_no": 7 * index - 20, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _format_csv_line(rng: Random, fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def _generate_updates(rng: Random, flights: list[dict]) -> list[dict]:
    targets = rng.sample(flights, 120)
    rows = []
    for update_id, row in enumerate(_flights(rng, 250)):
        target = rng.choice(targets) if rng.random() < 0.8 else row
        change_type = rng.choice(
            ["upsert"] * 6 + ["delete"] * 3 + ["UPSERT", "hold", None]
        )
        key = {name: target[name] for name in FLIGHT_KEY}
        rows.append(row | key | {"update_id": update_id, "change_type": change_type})
    return rows + rng.sample(rows, 20)


def _generate_selections(rng: Random) -> list[dict]:
    choices = {
        "year": ["ALL", "ALL", "ALL", "2015", "2015", None],
        "month": ["ALL", "ALL", "ALL", "3", "12", ""],
        "airline": [
            "ALL",
            "ALL",
            "ALL",
            'Beta, "B"',
            "Ålpha ",
            "Invalid IATA Code",
            "Old Alpha",
            None,
        ],
        "airport": [
            "ALL",
            "ALL",
            "ALL",
            "Ash",
            "Birch",
            "Invalid IATA Code",
            "ash",
            None,
        ],
    }
    selections = [dict.fromkeys(choices, "ALL")] * 2
    selections += [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(60)
    ]
    return [
        selection | {"selection_id": selection_id}
        for selection_id, selection in enumerate(selections)
    ]
