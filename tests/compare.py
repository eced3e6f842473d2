"""Helpers to compare a DataFrame with expected rows or a DuckDB query by columns, types and rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from supplylake.crosscheck import prepend_layer_ctes

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def query_layers(sql: str, data_dir) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and their derived layers, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_layer_ctes(sql)).fetchall()


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{df.dtypes} != {expected.columns}, {expected_types}"
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows read from Parquet files."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().strip() == operator
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
