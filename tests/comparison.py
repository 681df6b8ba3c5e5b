"""Helpers for comparing a job's output with its reference SQL definition."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from formbook.schemas import LANDED_TABLES
from formbook.sql_definitions import definition


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run DuckDB SQL with the landed tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in LANDED_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                source_path = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{source_path}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir, job_name: str) -> pa.Table:
    """Run a job's SQL definition and return the result."""
    return run_sql(data_dir, definition(job_name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 tolerance for floats."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        for row_idx in np.flatnonzero(~matches)[:1]:
            mismatched_rows = [
                table.slice(row_idx, 1).to_pylist()[0] for table in (actual, expected)
            ]
            raise AssertionError(
                f"{field.name} differs in {np.sum(~matches)} rows, first in {mismatched_rows}"
            )
