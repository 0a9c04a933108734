"""Shared test helpers."""

import math
import os
from contextlib import contextmanager
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from moodatlas.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if os.path.exists(table_path(data_dir, name)):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
                )
        return pa.table(connection.sql(sql))


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a standard table into a pandas DataFrame."""
    return pq.read_table(table_path(data_dir, name)).to_pandas()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by key, asserting uniqueness. Single-column keys are not wrapped in a tuple."""
    rows = df.collect()
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_rows_equal(
    actual, expected, rel: float = 1e-9, tolerance: float = 1e-12
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within a tolerance."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, want in zip(actual, expected):
        assert all(
            _values_match(a, b, rel, tolerance) for a, b in zip(got, want, strict=True)
        ), (got, want)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string, without running the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, build_df) -> int:
    """Return the shuffle bytes written to compute ``build_df()``, including its intermediate checkpoints."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as spy:
        build_df().checkpoint()
    return sum(
        _sum_shuffle_bytes(call.args[0]._jdf.queryExecution().executedPlan())
        for call in spy.call_args_list
    )


def _sum_shuffle_bytes(node) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _sum_shuffle_bytes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _sum_shuffle_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("shuffleBytesWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        _sum_shuffle_bytes(node.children().apply(i))
        for i in range(node.children().size())
    )


def _values_match(a, b, rel: float, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=tolerance) or (a != a and b != b)
    return a == b


def _sort_key(row: tuple) -> list:
    """Sort by rounded values first, so that floating-point noise in one column cannot reorder rows."""

    def normalize(value):
        if value is None or value != value:
            return (0 if value is None else 1, 0)
        return (2, round(value + 1.234e-11, 9) if isinstance(value, float) else value)

    return [
        *map(normalize, row),
        [value for value in row if isinstance(value, (int, float)) and value == value],
    ]
