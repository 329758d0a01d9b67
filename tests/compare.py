"""Helpers for running the reference SQL in DuckDB and comparing results."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalshift.sources.catalog import SCHEMAS
from vitalshift.sqlspec import resolve_sql_dependencies


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def query_reference(name: str, data_dir: str) -> pa.Table:
    """Return the named input table, or the result of the SQL file with that name."""
    conn = _connect_duckdb(data_dir)
    for table_name, statement in (
        {} if name in SCHEMAS else resolve_sql_dependencies(name)
    ).items():
        conn.execute(f"CREATE TABLE IF NOT EXISTS {table_name} AS {statement}")
    return conn.table(name).to_arrow_table()


def rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def _sort_key(values) -> list:
    return [(value is not None, value) for value in values]


def to_sorted_tuples(result, *columns: str) -> list[tuple]:
    """Return the given columns of each row as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row[column] for column in columns) for row in rows(result)),
        key=_sort_key,
    )


def group_rows(result, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows(result):
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def load_series(data_dir: str) -> dict[tuple, tuple[list, np.ndarray]]:
    """Return the dates and values of each time series, keyed by subject and signal."""
    sorted_series = query_reference("signal_series", data_dir).sort_by("position")
    return {
        key: (
            [row["activity_date"] for row in group],
            np.array([row["value"] for row in group]),
        )
        for key, group in group_rows(sorted_series, "subject_id", "signal_name").items()
    }


def assert_same_rows(
    actual, expected, columns: Sequence[str] | None = None, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match as multisets, comparing ``columns`` (by default, those of ``expected``)."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    columns = columns or (list(expected[0]) if expected else [])
    columns = sorted(
        columns,
        key=lambda column: any(isinstance(row[column], float) for row in expected),
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *columns), to_sorted_tuples(expected, *columns)
    ):
        for column, a, b in zip(columns, actual_row, expected_row):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance), (
                    column,
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (column, actual_row, expected_row)


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Run the query and return the nodes of its executed plan, including those inside AQE query stages."""

    def flatten_plan(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        return [
            node,
            *(
                descendant
                for i in range(node.children().size())
                for descendant in flatten_plan(node.children().apply(i))
            ),
        ]

    df.collect()
    return flatten_plan(df._jdf.queryExecution().executedPlan())


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()
