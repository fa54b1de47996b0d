"""Helpers for comparing query results with each other and with their reference SQL."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillcast.execution import run_in_parallel
from tillcast.queries.definitions import get_definition_sql
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.schemas import RAW_SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet inputs in a folder."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def expected(name: str, folder: str) -> pa.Table:
    """Return the result of the named SQL definition for the inputs in a folder."""
    return run_sql(get_definition_sql(name), folder)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    *folders: str,
) -> None:
    """Assert that a query matches its reference SQL, checking the input folders in parallel."""

    def check_folder(folder: str) -> None:
        try:
            assert_same_rows(query(spark, folder), run_sql(sql, folder))
        except Exception as error:
            error.add_note(f"with the inputs in {folder}")
            raise

    run_in_parallel(spark, [partial(check_folder, folder) for folder in folders])


def list_data_files(output: OutputFolder, table: str) -> set[str]:
    """Return the paths of a table's Parquet files, relative to the table root."""
    folder = Path(output.root.path(table))
    return {str(file.relative_to(folder)) for file in folder.rglob("*.parquet")}


def get_partition_paths(files: set[str]) -> set[str]:
    return {file.rpartition("/")[0] for file in files}


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
