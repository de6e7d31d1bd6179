"""Convert between the store's normalised tables and denormalised records, which inline the detail columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import date_key, month_key, week_key
from tallyhouse.lazy import LazyMapping, Tables
from tallyhouse.model.store import (
    DETAIL_TABLES,
    LEDGER_TABLES,
    OPERATIONAL_TABLES,
    OTHER_LEDGER_ENTRIES,
    PERIOD_COLUMN,
    RECORDS,
    STORE_TABLES,
)
from tallyhouse.operators.rows import union_all

RECORD_OF_TABLE = {
    **{
        table: parent
        for parent, details in DETAIL_TABLES.items()
        for table in (parent, *details)
    },
    "job_metrics": "metrics",
    **dict.fromkeys((*LEDGER_TABLES, OTHER_LEDGER_ENTRIES.name), "ledger"),
}

# Tables partitioned by day or week rather than by month.
_PARTITION_FUNCTIONS = {
    "job_metrics": date_key,
    "job_logs": date_key,
    **dict.fromkeys(("jobs", *DETAIL_TABLES["jobs"]), week_key),
}


def holds_row_of(name: str) -> str:
    """Return a SQL predicate for records with a row in table ``name``. A job detail needs at least one non-null value."""
    if name in LEDGER_TABLES:
        return f"record_type = '{LEDGER_TABLES[name]}'"
    if name == OTHER_LEDGER_ENTRIES.name:
        return f"NOT ({' OR '.join(map(holds_row_of, LEDGER_TABLES))})"
    if name in DETAIL_TABLES["jobs"]:
        return " OR ".join(
            f"{column} IS NOT NULL" for column in STORE_TABLES[name].attributes
        )
    return "true"


def conform_with_partition(name: str, df: DataFrame) -> DataFrame:
    """Conform ``df`` to a table's schema, deriving any partition column from ``metric_timestamp`` or ``created_at``."""
    table = STORE_TABLES[name]
    if table.partition:
        timestamp_column = "metric_timestamp" if name == "job_metrics" else "created_at"
        df = df.withColumn(
            table.partition, _PARTITION_FUNCTIONS.get(name, month_key)(timestamp_column)
        )
    return table.conform(df)


def extract_table_rows(name: str, records_df: DataFrame) -> DataFrame:
    """Extract the rows of one normalised table from ``records_df``."""
    return conform_with_partition(name, records_df.filter(holds_row_of(name)))


def normalise_records(records: Tables) -> Tables:
    """Split records into normalised tables, preserving every row and value. Records contain no log lines."""

    def build_table(name: str) -> DataFrame:
        if name not in RECORD_OF_TABLE:
            return OPERATIONAL_TABLES[name].of(records["jobs"].sparkSession)
        return extract_table_rows(name, records[RECORD_OF_TABLE[name]])

    return LazyMapping([*OPERATIONAL_TABLES, OTHER_LEDGER_ENTRIES.name], build_table)


def denormalise_tables(tables: Tables) -> Tables:
    """Combine normalised tables, such as a store snapshot, into denormalised records."""

    def build_records(name: str) -> DataFrame:
        if name == "ledger":
            ledger_dfs = (
                tables[table].withColumn("record_type", F.lit(record_type))
                for table, record_type in LEDGER_TABLES.items()
            )
            df = (
                union_all(ledger_dfs)
                .drop(PERIOD_COLUMN)
                .unionByName(tables[OTHER_LEDGER_ENTRIES.name])
            )
        elif name == "metrics":
            df = tables["job_metrics"]
        else:
            df = tables[name]
            join_keys = list(RECORDS[name].key)
            for detail_table in DETAIL_TABLES[name]:
                # Deduplicating proves the key is unique, so Spark can eliminate the join if no detail column is used.
                df = df.join(
                    tables[detail_table].drop(PERIOD_COLUMN).dropDuplicates(join_keys),
                    join_keys,
                    "left",
                )
        return RECORDS[name].conform(df)

    return LazyMapping(RECORDS, build_records)
