"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from collections.abc import Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.queries import Query
from skytally.schemas import TABLE_TYPES
from skytally.sources.tables import table_path


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's package, or None if there is none."""
    module_name = query.__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the statement."""
    result = actual.toArrow()
    expected = run_sql(statement, data_dir)
    assert (
        result.schema.names == expected.schema.names
    ), f"{result.schema.names} != {expected.schema.names}"
    assert (
        result.schema.types == expected.schema.types
    ), f"{result.schema.types} != {expected.schema.types}"
    assert_rows_equal(result, to_tuples(expected))


def _sort_key(row: tuple) -> tuple[str, ...]:
    non_floats = (repr(value) for value in row if not isinstance(value, float))
    return (
        *non_floats,
        *(f"{value + 0.0:.6g}" for value in row if isinstance(value, float)),
    )


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
