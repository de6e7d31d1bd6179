"""Helpers for unioning DataFrames, counting rows and deduplicating by key."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.lazy import Tables


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key that must be unique."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def sum_by_table(df: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Group by ``table_name`` and sum the remaining columns, returning zeros for listed tables with no rows."""
    measures = [column for column in df.columns if column != "table_name"]
    table_names_sql = (
        f"explode(array({', '.join(map(repr, table_names))})) AS table_name"
    )
    zeros_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        table_names_sql, *(f"0 AS {name}" for name in measures)
    )
    return (
        df.unionByName(zeros_df)
        .groupBy("table_name")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
    )


def row_counts(
    tables: Tables, table_names: Collection[str], count_col: str = "row_count"
) -> DataFrame:
    """Return the ``table_name`` and row count of each listed table."""
    ones_df = union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", f"1 AS {count_col}")
        for name in table_names
    )
    return sum_by_table(ones_df, table_names)


def last_where(
    condition: str, columns: Iterable[str], order_cols: Sequence[str]
) -> Column:
    """Aggregate to a struct of ``columns`` from the last row by ``order_cols`` matching ``condition``, or null."""
    return F.expr(
        f"max_by(struct({', '.join(columns)}), CASE WHEN {condition} THEN struct({', '.join(order_cols)}) END)"
    )


def get_latest_records(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    keep_order: bool = True,
) -> DataFrame:
    """Return the latest record per key by ``order_cols``, dropping those columns unless ``keep_order`` is set.

    Uses an aggregation instead of a window, so each task shuffles only one row per key regardless of duplicates.
    """
    value_cols = [
        column
        for column in df.columns
        if column not in key_cols and (keep_order or column not in order_cols)
    ]
    return (
        df.groupBy(*key_cols)
        .agg(last_where("true", value_cols, order_cols).alias("last"))
        .select(*key_cols, "last.*")
    )


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``."""
    return (
        df.groupBy(*key_cols)
        .agg(F.expr("count(*) AS row_count"))
        .filter("row_count > 1")
    )


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with a sample of the duplicate keys if any exist."""
    duplicates = repeated_keys(df, key_cols).take(5)
    if duplicates:
        raise DuplicateKeyError(
            f"{', '.join(key_cols)} must be unique, but found {[row.asDict() for row in duplicates]}"
        )
