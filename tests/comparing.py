"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts of plain Python values."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding."""
    assert len(actual) == len(expected)
    for found, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(found, wanted), f"\n   found {found}\nexpected {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(collect_rows(df), expected.to_pylist())


def _row_sort_key(row: dict) -> tuple[list[str], list[str]]:
    non_float_values = [
        _format_approx(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [_format_approx(value) for value in row.values()]


def _format_approx(value: object) -> str:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return repr([_format_approx(item) for item in value])
    return f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and all(
            map(_is_close, found.values(), wanted.values())
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
