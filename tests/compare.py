"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from weirhouse.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the query's, ignoring row order and float rounding."""
    with connect(data_dir) as connection:
        assert_tables_equal(df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    if actual.equals(expected):
        return
    for got, wanted in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got}\nis not\n{wanted}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and nullability, then sort rows with float columns as the last sort keys."""
    schema = pa.schema(
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    )
    sort_fields = sorted(schema, key=lambda f: pa.types.is_floating(f.type))
    return table.cast(schema).sort_by([(f.name, "ascending") for f in sort_fields])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
