"""Helpers for comparing Spark results with each other and with DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.extract import SOURCE_SCHEMAS
from farehouse.specs import with_trip_layer_ctes, load_spec_sql

Rows = DataFrame | pd.DataFrame | pa.Table | Iterable[Sequence]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in (*SOURCE_SCHEMAS, "extended_trips"):
            # Copy the data into DuckDB: Parquet statistics exclude NaN, so a direct scan could wrongly prune rows.
            conn.from_arrow(pq.read_table(Path(data_dir, f"{name}.parquet"))).create(
                name
            )
        return pa.table(conn.sql(sql))


def query_trip_layers(sql: str, data_dir: str) -> pd.DataFrame:
    """Run SQL against the shared trip layer CTEs, such as `valid_trips`."""
    return run_sql(with_trip_layer_ctes(sql), data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, pd.DataFrame):
        return list(rows.itertuples(index=False, name=None))
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (value for (value,) in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error due to summation order."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} instead of {wanted}"


def assert_matches_specification(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(load_spec_sql(query), data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    doubles = [f"{value + 0:.6e}" for value in row if isinstance(value, float)]
    return [
        "double" if isinstance(value, float) else repr(value) for value in row
    ], doubles


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
