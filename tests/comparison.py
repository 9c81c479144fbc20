"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.plans import sql
from starcast.sources.schemas import SCHEMAS


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, in any order."""
    actual, expected = (
        sorted(_collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run a reference SQL statement in DuckDB over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's result has the same schema and rows as its reference SQL statement."""
    expected = run_sql(job_name, data_dir)
    actual_schema, expected_schema = (
        s.simpleString() for s in (result.schema, from_arrow_schema(expected.schema))
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(result, expected.to_pylist())


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue().partition("== Initial Plan ==")[0]


def _collect_rows(rows) -> list[tuple]:
    return [
        _to_nested_tuples(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float scalar columns first, so that floating-point error cannot reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
