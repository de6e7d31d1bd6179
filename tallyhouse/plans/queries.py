"""End-to-end scenarios that run the scheduled pipelines against a data directory.

Each query delivers the directory's staged feeds, seeds the store from its records and the warehouse
from its account history, runs the production entry points in a new workspace, and summarises the
published output.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lazy import run_concurrently
from tallyhouse.model.store import OPERATIONAL_TABLES
from tallyhouse.model.warehouse import FACTS, REPORTING_TABLES, SEED_ROWS
from tallyhouse.operators.rows import row_counts
from tallyhouse.plans import summaries
from tallyhouse.plans.deliveries import catch_up, read_delivery_journal
from tallyhouse.plans.drills import RunStopped, stop_after
from tallyhouse.plans.rehearsal import ScenarioWorkspace
from tallyhouse.session import new_workspace_path
from tallyhouse.sources.data_folder import (
    EXPORT_TIME,
    REFRESH_TIME,
    read_feeds,
    read_history,
    read_imported_store,
    read_records,
)
from tallyhouse.sources.deliveries import split_by_delivery
from tallyhouse.sources.layer import publish_tables
from tallyhouse.store.adoption import migrate_store, summarise_migration
from tallyhouse.store.load import merge_feeds, open_store
from tallyhouse.store.records import denormalise_tables, normalise_records
from tallyhouse.store.retry import retry_pending_lines
from tallyhouse.warehouse.dimensions import build_seed_dimension
from tallyhouse.warehouse.load import (
    FactPolicy,
    open_warehouse,
    build_initial_warehouse,
)
from tallyhouse.warehouse.snapshot import export_extracts


def load_operational_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five CSV feeds into the fifteen operational tables and return change counts per table."""
    return summaries.store_changes(
        ScenarioWorkspace(spark, data_dir).deliver_feeds().load_store()
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, batch_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Load the dimensions, account history, bridge and facts from the records and return totals per table."""
    return summaries.warehouse_totals(
        ScenarioWorkspace(spark, data_dir).build_warehouse(batch_time).published
    )


def run_feeds_to_views(
    spark: SparkSession, data_dir: str, batch_time: datetime = REFRESH_TIME
) -> DataFrame:
    """Run the pipeline from the CSV feeds to the three views and return monthly totals per view."""
    return summaries.monthly_view_totals(
        ScenarioWorkspace(spark, data_dir).deliver_feeds().run_all(batch_time).views
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_time: datetime = EXPORT_TIME,
    batch_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Build the warehouse, load the feeds, refresh the warehouse and return the refresh's change counts."""
    _, refresh_load = ScenarioWorkspace(spark, data_dir).refresh_warehouse(
        first_time, batch_time, FactPolicy()
    )
    return summaries.warehouse_changes(refresh_load)


def restate_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_time: datetime = EXPORT_TIME,
    batch_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Refresh the warehouse, deleting fact rows that are no longer produced, and return change counts by date."""
    loads = ScenarioWorkspace(spark, data_dir).refresh_warehouse(
        first_time, batch_time, FactPolicy(restate=True)
    )
    return summaries.fact_changes_by_date(*(load.published for load in loads))


def rerun_changes_nothing(
    spark: SparkSession, data_dir: str, batch_time: datetime = REFRESH_TIME
) -> DataFrame:
    """Check idempotency by running twice with the same feeds and directories and diffing the published rows."""
    workspace = ScenarioWorkspace(spark, data_dir).deliver_feeds()
    first_run = workspace.run_all(batch_time)
    second_run = workspace.run_all(batch_time)
    store_diff_df = summaries.compare_states(
        first_run.store.published, second_run.store.published, OPERATIONAL_TABLES
    )
    warehouse_diff_df = summaries.compare_states(
        first_run.warehouse.published, second_run.warehouse.published, REPORTING_TABLES
    )
    return store_diff_df.selectExpr("'store' AS layer", "*").union(
        warehouse_diff_df.selectExpr("'warehouse'", "*")
    )


def load_deliveries_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries sequentially, inject a failure in the last one, restart and return the store's journal."""
    deliveries = split_by_delivery(read_feeds(spark, data_dir))
    store_dir = new_workspace_path(spark, "store")
    records = read_records(spark, data_dir)
    with suppress(RunStopped):
        guard = stop_after(2, OPERATIONAL_TABLES, version=len(deliveries))
        catch_up(spark, deliveries, store_dir, initial_records=records, guard=guard)
    catch_up(spark, deliveries, store_dir, initial_records=records)
    return read_delivery_journal(spark, store_dir)


def retry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries sequentially, retry lines that arrived before their parent and return their outcomes."""
    deliveries = split_by_delivery(read_feeds(spark, data_dir))
    store_dir = new_workspace_path(spark, "store")
    # Ensure the store exists for the retry even if there are no deliveries.
    open_store(spark, store_dir).begin().publish()
    catch_up(
        spark, deliveries, store_dir, initial_records=read_records(spark, data_dir)
    )
    return retry_pending_lines(spark, store_dir)


def adopt_imported_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the imported tables to a store that satisfies all constraints and return row counts by outcome."""
    return summarise_migration(
        migrate_store(
            spark,
            read_imported_store(spark, data_dir),
            new_workspace_path(spark, "store"),
        )
    )


def snapshot_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five extracts during a concurrent store load and return their row counts.

    All extracts reflect ``store_version``, even though the load advances the store to ``latest_version``.
    """
    workspace_dir = new_workspace_path(spark, "snapshot")
    store = open_store(spark, f"{workspace_dir}/store")
    pinned_snapshot = store.begin(
        normalise_records(read_records(spark, data_dir))
    ).publish()
    extracts, latest_snapshot = run_concurrently(
        spark,
        lambda: export_extracts(pinned_snapshot, f"{workspace_dir}/extracts"),
        lambda: merge_feeds(store.begin(), read_feeds(spark, data_dir)).publish(),
    )
    return row_counts(extracts, list(extracts)).selectExpr(
        "table_name AS extract_name",
        "row_count",
        f"{extracts.notes['store_version']} AS store_version",
        f"{latest_snapshot.version} AS latest_version",
    )
