"""Helpers for comparing a job's result with its SQL definition or with explicit expected rows."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chaincrew.definitions import load_definition_sql, with_shared_ctes

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables (files or directories) in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return pa.table(connection.sql(sql))


def query(sql: str, data_dir: str | Path) -> pd.DataFrame:
    """Run SQL with the definitions' shared CTEs in scope, to fetch rows for a brute-force check."""
    return run_sql(with_shared_ctes(sql), data_dir).to_pandas()


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples. Arrow keeps timestamps in UTC in any local time zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*column_values), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "the data should give the job something to return"
    assert result.schema.names == expected.column_names
    assert_same_rows(to_sorted_rows(result), to_sorted_rows(expected))


def assert_matches_definition(
    result: DataFrame | pa.Table, job: Callable, data_dir: str | Path
) -> None:
    assert_matches_sql(result, load_definition_sql(job), data_dir)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Return the physical plan of each query ``action`` runs, including for intermediate tables."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(200)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    last_id = max(get_recent_executions(), default=-1)
    action()
    return [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > last_id
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        repr(round(value, 7) + 0.0) for value in row if isinstance(value, float)
    ]
