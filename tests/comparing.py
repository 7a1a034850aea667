"""Compare DataFrames with each other and with the SQL definitions, as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.definitions import sql_for
from kerbside.sources.schemas import SCHEMAS


def run_sql_definition(
    name: str, data_dir: str, replacements: dict[str, str] | None = None
) -> pa.Table:
    """Run a SQL definition in DuckDB after applying any ``replacements`` to its text."""
    statement = sql_for(name)
    for old, new in (replacements or {}).items():
        statement = statement.replace(old, new)
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    found, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (found, expected)
    )
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{found.schema}\n  differs from\n{expected.schema}"
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"found {found.num_rows} rows, expected {expected.num_rows}"


def assert_matches_sql_definition(found: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(found, run_sql_definition(name, data_dir))
