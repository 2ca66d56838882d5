"""Helpers for collecting results and comparing them regardless of row order."""

import re
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa

from tests.statements import build_statement
from tracegap.sources.schemas import INPUT_TABLES


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir, name) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(data_dir, build_statement(name))


def assert_same_rows(actual: pa.Table, expected: pa.Table, tolerances=None):
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns may differ by 1e-9 plus their entry in ``tolerances``.
    """
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            tolerance = 1e-9 + (tolerances or {}).get(field.name, 0)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=tolerance, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = table.to_pandas().round(6)
    order = sort_keys.sort_values(
        [
            *non_float_columns,
            *[name for name in sort_keys if name not in non_float_columns],
        ]
    ).index
    return table.take(order.to_numpy())


def read_with_plain_spark(spark, folder):
    """Read a folder with Spark's own Parquet reader and return its dtypes and sorted rows."""
    df = spark.read.option("mergeSchema", True).parquet(str(folder))
    return df.dtypes, collect_sorted_rows(df)


def list_data_files(folder):
    """List the data files under a folder recursively. Spark generates new names on every write."""
    return sorted(folder.rglob("part-*"))


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_shuffle_row_counts(df) -> list[float]:
    """Execute a DataFrame and return the row count of each shuffle, to three significant digits."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), .*rowCount=([\d.E+]+)", output.getvalue()
    )
    return list(map(float, counts))
