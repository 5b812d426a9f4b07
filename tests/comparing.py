"""Helpers for order-insensitive row comparison and for running SQL definitions on an extract."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse.jobs.definitions import definition_sql
from wardhouse.resources import RESOURCES
from wardhouse.sources.datasets import TABLE_SCHEMAS

TABLES = [*TABLE_SCHEMAS, *(f"{resource.slug}_records" for resource in RESOURCES)]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as tuples, converting timestamps to naive UTC datetimes."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    return [tuple(map(normalize_value, row)) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        rows_match = len(got) == len(wanted) and all(map(_values_equal, got, wanted))
        assert rows_match, f"got {tuple(got)}, expected {tuple(wanted)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql_definition(
    name: str, data_dir: str | Path, extra_rows: Mapping[str, pa.Table] | None = None
) -> tuple[list[str], list[tuple]]:
    """Run a SQL definition in DuckDB and return its column names and rows.

    ``extra_rows`` maps table names to rows that are appended before the query runs.
    """
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            source_sql = (
                f"SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
            if extra_rows and table in extra_rows:
                connection.register(f"added_{table}", extra_rows[table])
                source_sql += f" UNION ALL BY NAME SELECT * FROM added_{table}"
            connection.execute(f"CREATE TEMP VIEW {table} AS {source_sql}")
        result = connection.execute(definition_sql(name))
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql_definition(
    actual: DataFrame,
    name: str,
    data_dir: str | Path,
    extra_rows: Mapping[str, pa.Table] | None = None,
) -> None:
    columns, rows = run_sql_definition(name, data_dir, extra_rows)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
