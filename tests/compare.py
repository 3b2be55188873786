"""Helpers for comparing actual and expected results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ladderworks.catalog import Query, get_query_sql
from ladderworks.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that a result matches the output of the query's reference SQL."""
    columns, rows = run_sql(get_query_sql(query), data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
