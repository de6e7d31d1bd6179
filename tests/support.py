"""Helpers shared by the tests."""

import math
from contextlib import contextmanager
from datetime import datetime, timezone

import duckdb
import pyarrow as pa

from tallyhouse.model.feeds import FEEDS
from tallyhouse.model.store import RECORDS

_IMPORT_TABLES = [f"import_{kind}_rows" for kind in ("account", "node", "task", "job")]
DATA_TABLES = [
    *FEEDS,
    *(f"oltp_{name}" for name in RECORDS),
    "user_history",
    *_IMPORT_TABLES,
]


def parse_utc_timestamp(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in DATA_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict default to null."""
    column_names = spark.createDataFrame([], schema).columns
    tuples = [
        tuple(row.get(name) for name in column_names) if isinstance(row, dict) else row
        for row in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(tuples, 2), schema
    ).checkpoint()


def collect_sorted_rows(result):
    """Collect a DataFrame or DuckDB relation as sorted tuples, with timestamps in UTC."""
    table = (
        result.toArrow()
        if hasattr(type(result), "toArrow")
        else result.to_arrow_table()
    )
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row):
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    assert actual.columns == expected.columns
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for found, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_match, found, wanted)), f"{found} != {wanted}"


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return found == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df):
    """Execute a DataFrame and return its physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
