"""Shared test helpers for accessing test data, running reference SQL and comparing rows."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulhouse.session import create_small_dataframe

# These timestamps change on every run, so they cannot be compared with reference SQL results.
RUN_TIMESTAMP_COLUMNS = {"quarantined_at", "snapshot_utc", "notified_at"}


def get_data_dir(name: str) -> str:
    """Return the path of the named extracts directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame with a DDL schema. Naive timestamps are treated as UTC."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def query_duckdb(statement: str, extracts_dir: str) -> pa.Table:
    """Run a DuckDB statement against a directory of Parquet extracts and return the result."""
    with duckdb.connect() as connection:
        for path in Path(extracts_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement).arrow())


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with naive UTC timestamps, regardless of the system or session time zone."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Return the tuples sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_nulls_first(
        tuple(row.values()) for row in records(df.select(*columns or "*"))
    )


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect a dictionary mapping ``key_column`` to ``value_column``."""
    return {row[key_column]: row[value_column] for row in records(df)}


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing small floating-point differences."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    for name in RUN_TIMESTAMP_COLUMNS.intersection(actual.column_names):
        assert actual[name].null_count == 0
    actual_columns, expected_columns = (
        [name for name in table.column_names if name not in RUN_TIMESTAMP_COLUMNS]
        for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    sort_columns = sorted(
        actual_columns,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    sorted_results = (
        sort_nulls_first(
            tuple(row.values()) for row in records(table.select(sort_columns))
        )
        for table in (actual, expected)
    )
    for got, want in zip(*sorted_results):
        assert all(map(_values_match, got, want)), f"{sort_columns}\n{got}\n{want}"


def _values_match(got, want) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-11)
    return got == want
