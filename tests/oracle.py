"""Helpers for comparing a DataFrame with a DuckDB reference query over the same logs."""

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.queries.inputs import LOG_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each log in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in LOG_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def fetch_columns(sql: str, data_dir: str) -> list[str]:
    with connect(data_dir) as conn:
        return conn.sql(sql).columns


def fetch_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order, types and rows (including duplicates) match the query."""
    with connect(data_dir) as conn:
        actual = result.toArrow()
        conn.register("actual", actual)
        conn.execute(f"CREATE TABLE expected AS {sql}")
        tables = [conn.table(name) for name in ("actual", "expected")]
        actual_schema, expected_schema = (
            [*zip(table.columns, map(str, table.types))] for table in tables
        )
        assert actual_schema == expected_schema

        columns = ", ".join(map(_comparison_expr, actual.schema))
        for left, right in (("actual", "expected"), ("expected", "actual")):
            extra_rows = conn.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} LIMIT 3"
            ).fetchall()
            assert not extra_rows, f"only in {left}: {extra_rows}"


def _comparison_expr(field: pa.Field) -> str:
    """Return the SQL expression used to compare a column.

    Floating-point sums are order-dependent, so floats are compared to eight significant digits.
    """
    name = f'"{field.name}"'
    return (
        f"format('{{:.7e}}', round({name}, 9) + 0)"
        if pa.types.is_floating(field.type)
        else name
    )
