"""Test helpers for running reference SQL, comparing results and inspecting query plans."""

from collections.abc import Iterable, Iterator

import duckdb
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from flowscope.schema import TABLE_SCHEMAS
from flowscope.sources.tables import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(statement).fetchall()


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert [_row_sort_key(row) for row in actual_rows] == [
        _row_sort_key(row) for row in expected_rows
    ]
    assert _extract_floats(actual_rows) == pytest.approx(
        _extract_floats(expected_rows), rel=1e-9, abs=1e-9
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    with connect(data_dir) as connection:
        cursor = connection.execute(statement)
        assert actual_df.columns == [column[0] for column in cursor.description]
        assert_rows(actual_df, cursor.fetchall())


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" "))
        if initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def final_plan_nodes(df: DataFrame) -> list[JavaObject]:
    """Execute ``df`` and return its final physical plan nodes. A reused shuffle is listed once."""
    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    """Yield physical plan nodes in pre-order, unwrapping adaptive plans and query stages."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_plan(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))


def get_metric_values(nodes: Iterable[JavaObject], name: str) -> list[int]:
    """Return the named metric's value for each plan node that reports it."""
    return [
        node.metrics().apply(name).value()
        for node in nodes
        if node.metrics().contains(name)
    ]


def _row_sort_key(row: tuple) -> str:
    return repr([float if isinstance(value, float) else value for value in row])


def _extract_floats(rows: list[tuple]) -> list[float]:
    return [value for row in rows for value in row if isinstance(value, float)]
