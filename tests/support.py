"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from stockwright.session import create_small_dataframe
from stockwright.sources.schemas import SCHEMAS, to_ddl, get_event_time_column

NEW_YEAR = datetime(2024, 1, 1)

# Force large-data code paths on small tables: no broadcasts, hot-key handling, multiple partitions.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    HOT_KEY_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the key column, asserting that keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def _filled(table: str, rows: Iterable[Mapping]) -> list[dict]:
    """Fill missing columns with null, except the event time, which defaults to NEW_YEAR."""
    defaults = {
        column: NEW_YEAR if column == get_event_time_column(table) else None
        for column in SCHEMAS[table]
    }
    return [{**defaults, **row} for row in rows]


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from dictionaries using the input table's schema."""
    return create_small_dataframe(
        spark, (row.values() for row in _filled(table, rows)), to_ddl(SCHEMAS[table])
    )


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write dictionaries to a single Parquet file using the input table's schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(_filled(table, rows), schema), path)


def write_inputs(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(input_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(input_dir)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match, ignoring order and comparing floats within the tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not _is_close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, first: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the DuckDB query result."""
    expected = connect_duckdb(input_dir).sql(sql)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())
