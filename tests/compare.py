"""Helpers for comparing query results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_as_rows(sql: str, data_dir: str) -> list[Row]:
    """Run a DuckDB query and return the result as Spark rows."""
    return [Row(**row) for row in run_sql(sql, data_dir).to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal rows in any order. Floats use a 1e-9 tolerance."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(field.name, _format_type(field.type)) for field in actual.schema] == [
        (field.name, _format_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_column, expected_column in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_column.cast(expected_column.type).equals(expected_column):
            assert actual_column.to_pylist() == expected_column.to_pylist(), name


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def _format_type(dtype: pa.DataType) -> str:
    return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_columns = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])
