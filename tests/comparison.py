"""Helpers for running DuckDB queries on test datasets and comparing the results with Spark's."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def dataset_folder(name: str) -> str:
    """Return the path of the named folder of Parquet datasets under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(statement: str, folder: str, **tables: pa.Table) -> pa.Table:
    """Run a statement in DuckDB with the folder's datasets and any extra ``tables`` as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """Assert that schema and rows match DuckDB's, ignoring row order, within a float tolerance."""
    assert_same_table(result.toArrow(), run_sql(statement, folder))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in float_columns:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if not pair[0].equals(pair[1])
            )
            mismatched_rows = [
                table.take([row_index]).to_pylist() for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs:\n{mismatched_rows[0]}\n{mismatched_rows[1]}"
            )


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]
