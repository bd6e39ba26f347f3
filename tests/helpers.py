"""Helpers for building and comparing small test DataFrames."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ringside.queries.sql import build_statement
from ringside.schemas import TABLE_SCHEMAS


def create_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def append_input_tables(spark: SparkSession, data_dir, **tables: list[dict]) -> str:
    """Append rows to each input table as one new Parquet file and return the data directory."""
    for name, rows in tables.items():
        create_input_df(spark, name, rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet", "append"
        )
    return str(data_dir)


def evaluate_expression(spark: SparkSession, expression: str, values: Iterable) -> list:
    """Evaluate a SQL expression for each string ``x``, or each pair of strings ``x`` and ``y``."""
    rows = [value if isinstance(value, tuple) else (value, None) for value in values]
    df = spark.createDataFrame(rows, "x string, y string")
    return [row[0] for row in df.selectExpr(expression).collect()]


def run_duckdb_query(connection, name: str) -> list[dict]:
    """Run one of the library's DuckDB queries and return its rows."""
    return connection.sql(build_statement(name)).to_arrow_table().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(actual: DataFrame, expected: Iterable) -> None:
    """Compare rows as multisets. Pass tuples, or mappings to also check the column names."""
    expected = list(expected)
    if expected and isinstance(expected[0], Mapping):
        assert actual.columns == list(expected[0])
        expected = [row.values() for row in expected]
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b
