"""Helpers for comparing a job's output with its reference SQL query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(query: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB over the tables in ``input_dir`` and return column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')"
            )
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def assert_equals_sql(actual_df: DataFrame, query: str, input_dir: str) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    expected_columns, expected_rows = run_sql(query, input_dir)
    assert actual_df.columns == expected_columns
    actual_rows = [tuple(row) for row in actual_df.collect()]
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(
        sorted(actual_rows, key=_exact_sort_key),
        sorted(expected_rows, key=_exact_sort_key),
        strict=True,
    ):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def _exact_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-12)
    return value == wanted
