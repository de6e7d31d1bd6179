"""Readers for a data folder, which contains one ``<name>.parquet`` per table: the staged feeds (``feed_*``),
an export of the operational records (``oltp_*``), the account history (``user_history``) and, optionally,
an imported store whose tables are combined into four stacked tables (``import_*``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import utc_midnight
from tallyhouse.lazy import LazyMapping, Tables
from tallyhouse.model.feeds import FEEDS
from tallyhouse.model.store import IMPORTED_COLUMN_NAMES, OPERATIONAL_TABLES, RECORDS
from tallyhouse.model.table import Table
from tallyhouse.model.warehouse import USER_HISTORY
from tallyhouse.session import configure_session
from tallyhouse.sources.files import Folder, WrongFolderError

# Default timestamps for queries over a data folder: the time the records were
# exported, and the time by which the last staged delivery had arrived.
EXPORT_TIME = utc_midnight(2026, 2, 1)
REFRESH_TIME = utc_midnight(2026, 3, 1)

# Maps each stacked table to the imported store tables it contains.
_STACKED_TABLES = {
    "import_account_rows": ("users", "profiles", "transactions", "payouts"),
    "import_node_rows": ("nodes", "node_specs", "node_pricing"),
    "import_task_rows": ("tasks", "task_configs"),
    "import_job_rows": (
        "jobs",
        "job_results",
        "validations",
        "job_costs",
        "job_metrics",
        "job_logs",
    ),
}


def _read(spark: SparkSession, data_dir: str, name: str, table: Table) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(table.schema)
        .parquet(f"{data_dir}/{name}.parquet")
    )


def require_export(spark: SparkSession, folder: str, alternative: str) -> None:
    """Raise unless ``folder`` contains exported records. ``alternative`` names the folder type already ruled out."""
    if not any(
        map(Folder(spark, folder).has, (f"oltp_{name}.parquet" for name in RECORDS))
    ):
        raise WrongFolderError(f"{folder} is neither {alternative} nor a data folder")


def read_feeds(spark: SparkSession, data_dir: str) -> Tables:
    """Read the staged feeds, keyed by name."""
    return LazyMapping(FEEDS, lambda name: _read(spark, data_dir, name, FEEDS[name]))


def read_records(spark: SparkSession, data_dir: str) -> Tables:
    """Read the exported records: users, nodes, tasks, jobs, metrics and ledger."""
    return LazyMapping(
        RECORDS, lambda name: _read(spark, data_dir, f"oltp_{name}", RECORDS[name])
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account history from earlier warehouse loads."""
    return _read(spark, data_dir, USER_HISTORY.name, USER_HISTORY)


def read_imported_store(spark: SparkSession, data_dir: str) -> Tables:
    """Read the fifteen imported tables with the store's column names. IDs come from each stacked table's first column."""
    stacked_dfs = LazyMapping(
        _STACKED_TABLES,
        lambda source: configure_session(spark).read.parquet(
            f"{data_dir}/{source}.parquet"
        ),
    )

    def extract_table(name: str) -> DataFrame:
        table, (source,) = OPERATIONAL_TABLES[name], (
            source for source, tables in _STACKED_TABLES.items() if name in tables
        )
        source_cols = {
            column: IMPORTED_COLUMN_NAMES.get(name, {}).get(column, column)
            for column in (*table.key, *table.attributes)
        }
        source_cols[table.key[0]] = stacked_dfs[source].columns[0]
        source_table = Table(
            source,
            {
                "table_name": "string",
                **{
                    source_cols[column]: table.columns[column] for column in source_cols
                },
            },
        )
        df = _read(spark, data_dir, source, source_table).filter(
            f"table_name = '{name}'"
        )
        return df.selectExpr(
            *(f"{source_col} AS {column}" for column, source_col in source_cols.items())
        )

    return LazyMapping(OPERATIONAL_TABLES, extract_table)
