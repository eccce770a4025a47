"""Helpers for comparing Spark results with their reference SQL definitions."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartledger.sql_definitions import sql_definition

INPUT_TABLES = ("raw_chart_entries", "feed_files", "entry_files", "snapshot_lookups")


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(sql_definition(name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of the named SQL definition on ``data_dir``."""
    assert_same_table(df.toArrow(), run_reference_sql(name, data_dir))
