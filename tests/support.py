"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.model import (
    ENTITY_REGISTRY,
    FACTS,
    LANDED_FILES,
    MUNICIPALITIES,
    REPORT_PAGES,
    STAGING_TABLES,
)
from erario.sources.landing import LANDED_SCHEMA

TABLES = (
    MUNICIPALITIES,
    ENTITY_REGISTRY,
    LANDED_FILES,
    REPORT_PAGES,
    *STAGING_TABLES,
    *FACTS,
)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def run_cases_concurrently(
    request: pytest.FixtureRequest, param_name: str, run_case: Callable
) -> dict[object, Future]:
    """Run a fixture's selected test cases concurrently and return one future per case.

    The tables are small, so running the cases sequentially would leave most cores idle.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(5) as pool:
        return {
            value: pool.submit(run_case, value)
            for value in (item.callspec.params[param_name] for item in test_items)
        }


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_landed_files(
    spark: SparkSession,
    files: dict[str, str | bytes | None],
    side: str = "RAW",
    first_id: int = 1,
) -> DataFrame:
    """Build landed files for municipality 1 from a path-to-content mapping, with consecutive download dates."""
    rows = (
        (
            file_id,
            1,
            side,
            path,
            None,
            NEW_YEAR + timedelta(file_id),
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, (path, content) in enumerate(files.items(), first_id)
    )
    return make_df(spark, LANDED_SCHEMA, *rows)


@cache
def records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def count_rows_on_disk(folder: str, column: str = "municipio_id") -> int:
    """Count rows in all Parquet files under `folder` that contain `column`, including rows that are no longer live."""
    files = map(pq.ParquetFile, Path(folder).rglob("part-*.parquet"))
    return sum(file.metadata.num_rows for file in files if column in file.schema.names)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting nested lists and structs to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_is_close, actual_rows, expected_rows)
    ):
        unexpected = list(set(actual_rows) - set(expected_rows))
        missing = list(set(expected_rows) - set(actual_rows))
        samples = [sorted(rows, key=_sort_key)[:3] for rows in (unexpected, missing)]
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}\nunexpected: {samples[0]}\nmissing: {samples[1]}"
        )


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
