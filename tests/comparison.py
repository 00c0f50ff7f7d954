"""Helpers for comparing Spark and DuckDB results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbside.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir`` and any supplied Arrow ``tables``."""
    with duckdb.connect() as connection:
        for name in {*TABLE_SCHEMAS, "documents"}.difference(tables):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE TABLE {name} AS FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str, **tables: pa.Table) -> pd.DataFrame:
    return run_sql(sql, data_dir, **tables).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first so that rounding does not affect row order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in fields])
    )
