"""Helpers for comparing results regardless of row order and running DuckDB queries on an extract."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame

from patronage.sources.tables import Table

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB with the Parquet tables in `data_dir` as views, and return the schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [
            (name, str(data_type).lower()) for name, data_type, *_ in result.description
        ], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, _rows(rows)), key=_order) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same column names, column order, types and rows as the DuckDB query."""
    columns, rows = run_sql(data_dir, sql)
    assert result.dtypes == [
        (name, SPARK_TYPES.get(data_type, data_type)) for name, data_type in columns
    ]
    assert_same_rows(result, rows)


def parametrize_queries(sql_by_query: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each `query` and its reference `sql`."""
    return pytest.mark.parametrize(
        ("query", "sql"),
        sql_by_query.items(),
        ids=[query.__name__ for query in sql_by_query],
    )


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def files_opened() -> Iterator[set[str]]:
    """Record the input files of every table scan created inside the context."""
    scanned_files, original_scan = set(), Table._scan

    def recording_scan(*args) -> DataFrame:
        df = original_scan(*args)
        scanned_files.update(df.inputFiles())
        return df

    with patch.object(Table, "_scan", recording_scan):
        yield scanned_files


@contextmanager
def reads_only_part_of(*tables: Table) -> Iterator[None]:
    """Assert that fewer than half of each table's existing files are scanned inside the context."""
    files_per_table = [set(table.read().inputFiles()) for table in tables]
    with files_opened() as scanned_files:
        yield
    assert all(2 * len(files & scanned_files) < len(files) for files in files_per_table)


def _rows(rows: DataFrame | Iterable[Sequence]) -> Iterable[Sequence]:
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _order(row: tuple) -> tuple:
    """Build a sort key that compares non-float values first, so floating-point error does not change the order."""
    exact_key = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return exact_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
