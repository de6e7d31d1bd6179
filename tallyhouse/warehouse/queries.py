"""Standalone warehouse jobs that each run against a data directory.

Dimension and fact queries write their tables to a new directory using the same code as the full
load, and return the written rows with natural keys in place of surrogate keys. Facts and views use
the data directory's account history unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_count, sum_amount
from tallyhouse.lazy import Tables, run_concurrently
from tallyhouse.model.entities import JOBS, METRICS, NODES, PAYOUTS, TRANSACTIONS
from tallyhouse.model.store import LEDGER_TABLES
from tallyhouse.model.warehouse import FACTS
from tallyhouse.operators.merge import INSERTED, UNCHANGED, UPDATED, upsert
from tallyhouse.operators.rows import union_all
from tallyhouse.session import materialize, new_workspace_path
from tallyhouse.sources.data_folder import (
    EXPORT_TIME,
    read_feeds,
    read_history,
    read_records,
)
from tallyhouse.sources.layer import Snapshot, save_table
from tallyhouse.store.load import read_store
from tallyhouse.store.preview import Preview
from tallyhouse.warehouse import extracts
from tallyhouse.warehouse.accounts import (
    account_emails,
    accounts_with_organization_names,
    rebuild_account_history,
)
from tallyhouse.warehouse.facts import FACT_BUILDERS
from tallyhouse.warehouse.load import (
    merge_records,
    open_warehouse,
    read_warehouse,
    build_initial_warehouse,
)
from tallyhouse.warehouse.prices import rebuild_price_history
from tallyhouse.warehouse.reconciliation import (
    reconcile_source_rows,
    summarise_reconciliation,
)
from tallyhouse.warehouse.restatement import restate_finance_dates, touched_dates
from tallyhouse.warehouse.views import expose_view

_STALE = "stale"
_WORKLOAD_NK = "lower(hex(workload_sk)) AS workload_nk"

# Feed entities that can affect each fact, in addition to their parent entities.
_SOURCE_FEEDS_BY_FACT = {
    "fact_task_daily": (JOBS,),
    "fact_job_execution_daily": (NODES, METRICS),
    "fact_finance_daily": (TRANSACTIONS, PAYOUTS),
}


def extract_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract users with the attributes tracked in the account history: name, role and organization."""
    return extracts.user_extract(read_store(spark, data_dir))


def extract_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nodes with their provider, specs and prices."""
    return extracts.node_extract(read_store(spark, data_dir))


def extract_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tasks with their buyer, configuration and job count."""
    return extracts.task_extract(read_store(spark, data_dir))


def extract_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract jobs with their task, buyer, provider, node, outcome, runtime, costs and mean usage."""
    return extracts.job_extract(read_store(spark, data_dir))


def extract_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions and payouts as a single table of finance events with standardized codes."""
    return extracts.finance_extract(read_store(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering all task, job and finance event dates."""
    return _load_dimensions(spark, data_dir, "dim_date")["dim_date"]


def dim_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current and historical organizations, returning each with an ``is_new`` flag and user count."""
    organizations_df = _load_dimensions(spark, data_dir, "dim_organization")[
        "dim_organization"
    ]
    history_df = read_history(spark, data_dir).selectExpr(
        "organization_name", "0 AS users", "false AS is_new"
    )
    current_df = extract_users(spark, data_dir).selectExpr(
        "organization_name", "1 AS users", "true AS is_new"
    )
    by_organization = history_df.union(current_df).groupBy("organization_name")
    stats_df = by_organization.agg(
        F.expr("bool_and(is_new) AS is_new"), F.expr("sum(users) AS user_count")
    )
    return organizations_df.select("organization_name").join(
        stats_df, "organization_name"
    )


def dim_user_merge(
    spark: SparkSession, data_dir: str, batch_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Merge users into the SCD Type 2 account history at ``batch_time``, writing skipped changes to an audit table."""
    table_names = ("dim_user_account", "dim_organization", "skipped_account_changes")
    return accounts_with_organization_names(
        _load_dimensions(spark, data_dir, *table_names, batch_time=batch_time)
    ).select(
        "user_nk",
        "effective_from",
        "user_name",
        "role_code",
        "organization_name",
        "effective_to",
        "is_current",
    )


def dim_user_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account history by replaying all user feed deliveries, preserving intermediate changes."""
    return save_table(
        "account_history",
        rebuild_account_history(read_feeds(spark, data_dir)["feed_users"]),
    )


def dim_solver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the solver dimension and return each solver in use with its family."""
    snapshot = _load_dimensions(spark, data_dir, "dim_solver", "dim_solver_family")
    solvers_df = snapshot["dim_solver"].join(
        snapshot["dim_solver_family"], "solver_family_sk"
    )
    return solvers_df.select("solver_type", "solver_family_code", "solver_family_name")


def dim_workload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one workload profile per solver, image and parameter set, with its signature and cost band."""
    snapshot = _load_dimensions(spark, data_dir, "dim_workload_profile", "dim_solver")
    profiles_df = snapshot["dim_workload_profile"].join(
        snapshot["dim_solver"], "solver_sk"
    )
    return profiles_df.select(
        "workload_nk",
        "solver_type",
        "docker_image",
        "parameter_signature",
        "estimated_cost_band",
    )


def dim_parameter_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build distinct key-value tags from task parameters, writing untagged parameters to an audit table."""
    snapshot = _load_dimensions(
        spark, data_dir, "dim_parameter_tag", "untagged_parameters"
    )
    return snapshot["dim_parameter_tag"].drop("parameter_tag_sk")


def bridge_workload_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the workload-to-tag bridge table used to slice facts by parameter."""
    snapshot = _load_dimensions(
        spark, data_dir, "bridge_workload_tag", "dim_parameter_tag"
    )
    bridge_df = snapshot["bridge_workload_tag"].join(
        snapshot["dim_parameter_tag"], "parameter_tag_sk"
    )
    return bridge_df.selectExpr(
        _WORKLOAD_NK, "tag_key", "tag_value", "allocation_weight"
    )


def dim_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the node dimension, including the unassigned member, with GPU family, performance tier and price band."""
    snapshot = _load_dimensions(spark, data_dir, "dim_node", "dim_gpu_family")
    nodes_df = snapshot["dim_node"].join(
        snapshot["dim_gpu_family"], "gpu_family_sk", "left"
    )
    spec_columns = ["cpu_cores", "ram_gb", "gpu_vram_gb", "disk_gb"]
    return nodes_df.select(
        "node_nk",
        "gpu_family_name",
        "gpu_model",
        *spec_columns,
        "performance_tier",
        "price_band",
    )


def dim_node_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild node price history from the node feed so bills can be checked against historical prices."""
    return save_table(
        "node_price_history",
        rebuild_price_history(read_feeds(spark, data_dir)["feed_nodes"]),
    )


def fact_task_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task counts and estimated and actual costs by day, buyer version, workload and status."""
    warehouse = read_warehouse(spark, data_dir)
    return _denormalize_task_fact(
        _write_fact(spark, warehouse, "fact_task_daily")["fact_task_daily"], warehouse
    )


def fact_job_execution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate job counts, runtime, costs and usage by day, buyer and provider version, node, workload and outcome."""
    warehouse = read_warehouse(spark, data_dir)
    fact_name = "fact_job_execution_daily"
    return (
        _write_fact(spark, warehouse, fact_name)[fact_name]
        .join(account_emails(warehouse, "buyer_user_sk", "buyer"), "buyer_user_sk")
        .join(
            account_emails(warehouse, "provider_user_sk", "provider"),
            "provider_user_sk",
        )
        .join(warehouse["dim_node"], "node_sk")
        .join(warehouse["dim_job_outcome"], "job_outcome_sk")
        .selectExpr(
            "date_key",
            "buyer_email",
            "buyer_from",
            "provider_email",
            "provider_from",
            "node_nk AS node_code",
            _WORKLOAD_NK,
            "outcome_label",
            *FACTS[fact_name].attributes,
        )
    )


def fact_finance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges, top-ups, and pending and paid payouts by day, user version and finance event."""
    warehouse = read_warehouse(spark, data_dir)
    return _denormalize_finance_fact(
        _write_fact(spark, warehouse, "fact_finance_daily")["fact_finance_daily"],
        warehouse,
    )


def fact_task_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the task fact after a feed load, labeling rows superseded by a status change as 'stale'."""
    warehouse = read_warehouse(spark, data_dir)
    return _denormalize_task_fact(
        _upsert_after_load(spark, data_dir, warehouse, "fact_task_daily"),
        warehouse,
        "action",
    )


def fact_job_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the job fact after a feed load and summarize merge actions and stale row totals by date."""
    upserted_df = _upsert_after_load(
        spark, data_dir, read_warehouse(spark, data_dir), "fact_job_execution_daily"
    )
    is_stale = F.col("action") == _STALE
    return upserted_df.groupBy("date_key").agg(
        *(
            F.expr(f"count_if(action = '{action}') AS {action}")
            for action in (INSERTED, UPDATED, UNCHANGED, _STALE)
        ),
        sum_count("jobs_count").alias("jobs_count"),
        sum_amount("total_job_cost").alias("total_job_cost"),
        sum_count(F.when(is_stale, F.col("jobs_count"))).alias("stale_jobs"),
        sum_amount(F.when(is_stale, F.col("total_job_cost"))).alias("stale_cost"),
    )


def fact_finance_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finance fact after restating only the dates affected by late-arriving or corrected entries."""
    warehouse = read_warehouse(spark, data_dir)
    fact_name = "fact_finance_daily"
    records = read_records(spark, data_dir)
    preview = Preview(
        read_feeds(spark, data_dir), records, _SOURCE_FEEDS_BY_FACT[fact_name]
    )

    def find_affected_dates() -> set[int]:
        changed_df = union_all(preview.changed_rows(table) for table in LEDGER_TABLES)
        return touched_dates(records["ledger"], changed_df)

    snapshot, date_keys = run_concurrently(
        spark, lambda: _write_fact(spark, warehouse, fact_name), find_affected_dates
    )
    batch = snapshot.layer.begin()
    restate_finance_dates(
        batch, preview.records, warehouse["dim_user_account"], date_keys
    )
    restated_df = _denormalize_finance_fact(batch.publish()[fact_name], warehouse)
    return restated_df.selectExpr(
        "*", f"{FACTS[fact_name].among(date_keys)} AS date_replaced"
    )


def fact_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every task, job and ledger entry, and save the rows that are not counted exactly once."""
    reconciled_df = materialize(
        reconcile_source_rows(
            read_records(spark, data_dir), read_history(spark, data_dir)
        )
    )
    save_table("miscounted_rows", reconciled_df.filter("times_counted != 1"))
    return summarise_reconciliation(reconciled_df)


def view_task_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the daily task view with buyer, organization, solver and status names."""
    return expose_view(read_warehouse(spark, data_dir), "view_task_summary")


def view_job_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the daily job view with buyer, provider, organizations, node, solver and outcome."""
    return expose_view(read_warehouse(spark, data_dir), "view_job_execution")


def view_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the daily finance view with user, organization, event group and flow direction."""
    return expose_view(read_warehouse(spark, data_dir), "view_finance")


def _load_dimensions(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    batch_time: datetime = EXPORT_TIME,
) -> Snapshot:
    initial_warehouse = build_initial_warehouse(read_history(spark, data_dir))
    initial_tables = {
        name: initial_warehouse[name]
        for name in table_names
        if name in initial_warehouse
    }
    batch = open_warehouse(spark, new_workspace_path(spark, "warehouse")).begin(
        initial_tables
    )
    merge_records(batch, read_records(spark, data_dir), batch_time, only=table_names)
    return batch.publish()


def _write_fact(spark: SparkSession, warehouse: Tables, fact_name: str) -> Snapshot:
    batch = open_warehouse(spark, new_workspace_path(spark, "warehouse")).begin()
    batch.write(fact_name, warehouse[fact_name])
    return batch.publish()


def _upsert_after_load(
    spark: SparkSession, data_dir: str, warehouse: Tables, fact_name: str
) -> DataFrame:
    """Upsert post-load rows into the fact built from the export, and label each stored row with its merge action."""

    def rebuild_fact() -> DataFrame:
        preview = Preview(
            read_feeds(spark, data_dir),
            read_records(spark, data_dir),
            _SOURCE_FEEDS_BY_FACT[fact_name],
        )
        return FACT_BUILDERS[fact_name](preview.records, warehouse["dim_user_account"])

    snapshot, rebuilt_df = run_concurrently(
        spark, lambda: _write_fact(spark, warehouse, fact_name), rebuild_fact
    )
    batch = snapshot.layer.begin()
    changes = upsert(batch, fact_name, rebuilt_df)
    return changes.label(batch.publish()[fact_name], otherwise=_STALE)


def _denormalize_task_fact(
    fact_df: DataFrame, warehouse: Tables, *extra_columns: str
) -> DataFrame:
    columns = ["date_key", "buyer_email", "buyer_from", _WORKLOAD_NK, "status_code"]
    return (
        fact_df.join(
            account_emails(warehouse, "buyer_user_sk", "buyer"), "buyer_user_sk"
        )
        .join(warehouse["dim_task_status"], "task_status_sk")
        .selectExpr(*columns, *FACTS["fact_task_daily"].attributes, *extra_columns)
    )


def _denormalize_finance_fact(fact_df: DataFrame, warehouse: Tables) -> DataFrame:
    columns = [
        "date_key",
        "user_email",
        "user_from",
        "finance_event_code AS event_code",
    ]
    return (
        fact_df.join(account_emails(warehouse, "user_sk", "user"), "user_sk")
        .join(warehouse["dim_finance_event"], "finance_event_sk")
        .selectExpr(*columns, *FACTS["fact_finance_daily"].attributes)
    )
