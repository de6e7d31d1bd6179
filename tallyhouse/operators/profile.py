"""Exact column-level profiling statistics."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.lazy import Tables
from tallyhouse.model.table import MONEY, QUANTITY, TEXT, TIME, Table
from tallyhouse.operators.rows import union_all
from tallyhouse.session import materialize

_COLUMNS = Table(
    "columns",
    dict(
        table_name=TEXT,
        column_name=TEXT,
        is_text="boolean",
        field="int",
        row_field="int",
    ),
)


def profile_columns(tables: Tables) -> DataFrame:
    """Return row, null and distinct counts per column, plus empty-string and character counts for text columns.

    Each table is scanned once. Nulls are dropped and value counts are partially aggregated before the shuffle.
    """
    field_ids = itertools.count()
    column_metadata = []
    unpivoted_dfs = []
    for name, df in tables.items():
        # Add a non-null sentinel field to count the table's rows.
        row_field_id = next(field_ids)
        stack_args = [f"{row_field_id}, '', 0L"]
        for (column, dtype), field_id in zip(df.dtypes, field_ids):
            column_metadata.append(
                (name, column, dtype == TEXT, field_id, row_field_id)
            )
            stack_args.append(f"{field_id}, {_encode_value_sql(f'`{column}`', dtype)}")
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, text, number)"
            )
        )

    stats_df = (
        union_all(unpivoted_dfs)
        .dropna()
        .groupBy("field", "text", "number")
        .count()
        .groupBy("field")
        .agg(
            F.expr("sum(count) AS filled"),
            F.expr("count(*) AS distinct_count"),
            F.expr("sum(if(text = '', count, 0)) AS empty_count"),
            F.expr("sum(length(text) * count) AS total_chars"),
        )
    )
    stats_df = materialize(stats_df)
    return (
        _COLUMNS.of(stats_df.sparkSession, column_metadata)
        .join(stats_df, "field", "left")
        .join(
            stats_df.selectExpr("field AS row_field", "filled AS row_count"),
            "row_field",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
            "distinct_count",
            "if(is_text, empty_count, NULL) AS empty_count",
            "if(is_text, total_chars, NULL) AS total_chars",
        )
    )


def _encode_value_sql(column: str, dtype: str) -> str:
    """Return SQL encoding a value in one slot of a (text, number) pair. Numbers are much cheaper to group by."""
    if dtype == TIME:
        return f"'', unix_micros({column})"
    if dtype in ("int", "bigint"):
        return f"'', bigint({column})"
    if dtype in (MONEY, QUANTITY):
        return f"'', bigint({column} * 100)"
    return f"string({column}), 0L"
