"""Build small test tables from dictionaries. Columns omitted from a row are null."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import TABLE_TYPES, to_ddl
from skytally.sources.tables import table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the input table `name`."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_TYPES[name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of the input table `name`."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_TYPES[name])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            table_path(str(folder), name),
            row_group_size=2000,
        )
    return str(folder)


def make_flight(**columns: object) -> dict:
    """Build a typed, on-time flight row, with `columns` overriding the defaults."""
    return {
        "year": 2015,
        "month": 1,
        "airline": "AA",
        "flight_number": 1,
        "tail_number": "T1",
        "origin_airport": "XXA",
        "destination_airport": "XXB",
        "scheduled_departure": at("2015-01-10 08:00"),
        "scheduled_time": 60,
        "distance": 400,
        "departure_delay": 0,
        "arrival_delay": 0,
        "loaded_at": at("2015-01-10 12:00"),
    } | columns


def raw_flight(**columns: str | None) -> dict:
    """Build the default `make_flight` row with string values, with `columns` overriding the defaults."""
    return (
        {name: str(value) for name, value in make_flight().items()}
        | {"source_file": "jan.csv"}
        | columns
    )


def update(
    update_id: int, change_type: str | None = "upsert", **columns: object
) -> dict:
    """Build an update record for the default `make_flight` row."""
    return make_flight(update_id=update_id, change_type=change_type, **columns)


def lookup(kind: str, entries: Iterable[tuple[str | None, str | None]]) -> list[dict]:
    """Build rows for the 'airline' or 'airport' lookup table from (code, name) pairs in file order."""
    return [
        {"line_no": line_no, "iata_code": code, kind: name}
        for line_no, (code, name) in enumerate(entries, 2)
    ]
