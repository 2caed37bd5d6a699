"""Helpers for comparing Spark results with DuckDB reference results."""

import importlib
import importlib.util
import math
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from starloom import examples
from starloom.jobs import JOBS


def get_job_runner(name: str) -> Callable:
    """Return a ``(spark, source)`` callable for a job, preferring its example if one exists."""
    return getattr(examples, name, JOBS[name])


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference query from its sibling ``duckdb_sql`` module, if any."""
    module_name = f"{job.__module__.rpartition('.')[0]}.duckdb_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_duckdb(source: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query over the Parquet feeds in a source directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(source).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _plain(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error can't change the order."""

    def sort_key(row):
        column_keys = [
            (value is not None, value != value, value if value == value else 0)
            for value in row
        ]
        return [
            key
            for key, is_exact in zip(column_keys, exact_mask, strict=True)
            if is_exact
        ] + column_keys

    rows = [tuple(map(_plain, row)) for row in rows]
    exact_mask = [
        not any(isinstance(value, float) for value in column)
        for column in zip(*rows, strict=True)
    ]
    return sorted(rows, key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, source: str | Path, sql: str) -> None:
    """Assert that a DataFrame matches a query's columns and rows, allowing an extra leading surrogate key."""
    columns, expected = run_duckdb(source, sql)
    assert result_df.columns in (
        columns,
        ["songplay_id", *columns],
        ["crypto_id", *columns],
    )
    assert_same_rows(collect_sorted_rows(result_df, *columns), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def fail_once(
    monkeypatch,
    target_class: type,
    method: str,
    when: Callable[..., bool] = lambda *_, **__: True,
) -> list:
    """Patch a method to raise ``InterruptedError`` on the first call that matches ``when``.

    Return a list that records the failed call's positional arguments.
    """
    original = getattr(target_class, method)
    failures = []

    def flaky(*args, **kwargs):
        if not failures and when(*args, **kwargs):
            failures.append(args)
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target_class, method, flaky)
    return failures


def count_written_rows(monkeypatch) -> list[int]:
    """Patch ``DataFrameWriter`` and return a list that records the row count of each subsequent Parquet write."""
    counts = []

    def with_row_count(write: Callable) -> Callable:
        def wrapper(writer, path):
            output_dir = Path(path.removeprefix("file:"))
            existing_files = set(output_dir.rglob("part-*.parquet"))
            write(writer, path)
            new_files = set(output_dir.rglob("part-*.parquet")) - existing_files
            counts.append(sum(pq.read_metadata(file).num_rows for file in new_files))

        return wrapper

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_row_count(getattr(DataFrameWriter, method))
        )
    return counts
