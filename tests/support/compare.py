"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from touchline.schemas import SOURCE_TABLES


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each source table registered as a view."""
    connection = duckdb.connect()
    for table_name in SOURCE_TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{source_dir}/{table_name}.parquet'"
        )
    return connection


def query_duckdb(source_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(source_dir) as connection:
        return connection.execute(sql).df()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in to_sorted_tuples(df, column)]


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query, within floating-point tolerance."""
    with connect_duckdb(source_dir) as connection:
        cursor = connection.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        expected = sorted(cursor.fetchall(), key=_sort_key)
    actual = to_sorted_tuples(df)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    """Return the last executed physical plan, or the initial plan if the query has not run yet."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
