"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same extracts."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from drawlake.query_sql import load_query_sql
from drawlake.sources.datasets import SCHEMAS, get_extract_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = get_extract_path(data_dir, name)
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, package: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, load_query_sql(package, query_name)).to_pylist()


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, package: str, query_name: str
) -> None:
    assert_same_table(
        actual_df.toArrow(), run_sql(data_dir, load_query_sql(package, query_name))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema.types} {actual.schema.names} against {expected.schema.types} {expected.schema.names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                actual_value, expected_value
            ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
