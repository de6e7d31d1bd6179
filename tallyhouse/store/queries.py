"""Standalone entry points that run each store job against a data folder.

The ``load_*`` queries are dry runs: they write the merged tables and the quarantine to a new folder
using the same code as the full load, but publish nothing. They return the merged records with an
action: 'inserted', 'updated', 'unchanged', or 'kept' if the feed had no accepted line for the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parameters import TOO_LARGE, normal_form
from tallyhouse.functions.workloads import CONFIGURATION_COLUMNS, workload_nk
from tallyhouse.model.feeds import FEEDS, USAGE_COLUMNS
from tallyhouse.model.store import (
    DETAIL_TABLES,
    KEY_DEFINITIONS,
    LEDGER_TABLES,
    OPERATIONAL_TABLES,
    OTHER_LEDGER_ENTRIES,
    PERIOD_COLUMN,
)
from tallyhouse.operators.profile import profile_columns
from tallyhouse.operators.rows import union_all
from tallyhouse.session import new_workspace_path
from tallyhouse.sources.csv_feeds import read_feed_folder, write_feeds
from tallyhouse.sources.data_folder import read_feeds, read_records
from tallyhouse.sources.layer import Layer
from tallyhouse.store.key_map import extend_key_map
from tallyhouse.store.load import MergedFeeds, merge_feeds, open_store
from tallyhouse.store.records import normalise_records
from tallyhouse.store.routing import ROUTE_TABLES, route_lines, summarise_routes


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the staged feeds through CSV and profile every column to show that no data is lost."""
    feed_dir = new_workspace_path(spark, "feeds")
    write_feeds(spark, read_feeds(spark, data_dir), feed_dir)
    return profile_columns(read_feed_folder(spark, feed_dir)).withColumnRenamed(
        "table_name", "feed"
    )


def route_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the event feed into one table per record type and summarise each table by delivery."""
    batch = Layer(spark, new_workspace_path(spark, "routes"), ROUTE_TABLES).begin()
    route_lines(batch, read_feeds(spark, data_dir)["feed_operations"])
    return summarise_routes(batch.publish())


def canonical_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task line's canonical parameters and the workload key shared by equal configurations."""
    tasks_df = (
        read_feeds(spark, data_dir)["feed_tasks"]
        .select("line_id", *CONFIGURATION_COLUMNS)
        .distinct()
    )
    return (
        tasks_df.withColumn("form", normal_form("parameters_json"))
        .withColumns(
            {
                "is_valid": F.isnotnull("form"),
                "canonical_json": F.nullif("form", F.lit(TOO_LARGE)),
            }
        )
        .select(
            "line_id",
            "is_valid",
            "canonical_json",
            workload_nk("canonical_json").alias("workload_nk"),
        )
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to every incoming user, node, task and job, preserving existing keys."""
    records = read_records(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    return extend_key_map(
        spark,
        {name: records[name] for name in DETAIL_TABLES},
        feeds,
        new_workspace_path(spark, "store"),
    )


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account feed into users and profiles by email."""
    merged = _dry_run_load(spark, data_dir, "users", *DETAIL_TABLES["users"])
    return _join_detail_tables(merged, "users").select(
        *FEEDS["feed_users"].attributes, "action"
    )


def load_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the node feed into nodes, specs and prices, resolving each provider by email."""
    merged = _dry_run_load(spark, data_dir, "nodes", *DETAIL_TABLES["nodes"])
    providers_df = merged.known_ids["users"].toDF("provider_email", "provider_user_id")
    nodes_df = _join_detail_tables(merged, "nodes").join(
        providers_df, "provider_user_id", "left"
    )
    return nodes_df.select(*FEEDS["feed_nodes"].attributes, "action")


def load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the task feed into tasks and configurations, resolving buyers and normalising the parameters."""
    merged = _dry_run_load(spark, data_dir, "tasks", *DETAIL_TABLES["tasks"])
    buyers_df = merged.known_ids["users"].toDF("buyer_email", "user_id")
    tasks_df = _join_detail_tables(merged, "tasks").join(buyers_df, "user_id", "left")
    return tasks_df.select(*FEEDS["feed_tasks"].attributes, "action")


def load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the job feed into jobs. A job requires a known task; an unknown node is set to null."""
    merged = _dry_run_load(spark, data_dir, "jobs")
    known_ids = merged.known_ids
    jobs_df = (
        _rows_with_action(merged, "jobs")
        .join(known_ids["tasks"], "task_id", "left")
        .join(known_ids["nodes"], "node_id", "left")
    )
    timestamp_columns = ["created_at", "started_at", "finished_at"]
    return jobs_df.select(
        "job_ref",
        "task_ref",
        "node_code",
        "status_code",
        "retry_count",
        *timestamp_columns,
        "action",
    )


def load_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each job's result, validation and costs. Each detail has its own action, null if the detail is absent."""
    action_columns = {
        "job_results": "result_action",
        "validations": "validation_action",
        "job_costs": "cost_action",
    }
    merged = _dry_run_load(spark, data_dir, *action_columns)
    jobs_df = merged.known_ids["jobs"]
    for table_name, action_column in action_columns.items():
        jobs_df = jobs_df.join(
            _rows_with_action(merged, table_name).withColumnRenamed(
                "action", action_column
            ),
            "job_id",
            "left",
        )
    detail_columns = [
        column
        for table_name in action_columns
        for column in OPERATIONAL_TABLES[table_name].attributes
    ]
    return jobs_df.select("job_ref", *detail_columns, *action_columns.values())


def load_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert usage samples from the event feed by job and timestamp."""
    merged = _dry_run_load(spark, data_dir, "job_metrics")
    metrics_df = _rows_with_action(merged, "job_metrics").join(
        merged.known_ids["jobs"], "job_id"
    )
    return metrics_df.select("job_ref", "metric_timestamp", *USAGE_COLUMNS, "action")


def load_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log lines from the event feed by job and sequence number."""
    merged = _dry_run_load(spark, data_dir, "job_logs")
    logs_df = merged.batch["job_logs"].join(merged.known_ids["jobs"], "job_id")
    return logs_df.select("job_ref", "log_sequence", "log_text", "created_at")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions and payouts from the event feed, including amount corrections and payouts marked as paid."""
    merged = _dry_run_load(spark, data_dir, *LEDGER_TABLES)
    ledger_dfs = [
        _rows_with_action(merged, name).withColumn("record_type", F.lit(record_type))
        for name, record_type in LEDGER_TABLES.items()
    ]
    # Writing an empty DataFrame persists the store's initial entries, as publishing would.
    merged.batch.write(OTHER_LEDGER_ENTRIES.name, OTHER_LEDGER_ENTRIES.of(spark))
    return (
        union_all(
            [
                *ledger_dfs,
                merged.batch[OTHER_LEDGER_ENTRIES.name].withColumn(
                    "action", F.lit("kept")
                ),
            ]
        )
        .join(merged.known_ids["users"], "user_id", "left")
        .select(
            "record_type",
            "event_ref",
            "email",
            "event_code",
            "amount",
            "created_at",
            "action",
        )
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its rejection reason, so that senders can fix and resend it."""
    rejected_df = (
        _dry_run_load(spark, data_dir, "quarantine")
        .batch["quarantine"]
        .filter("scope = 'line'")
    )
    return rejected_df.select("feed", "line_id", "batch_ts", "reason")


def _dry_run_load(spark: SparkSession, data_dir: str, *table_names: str) -> MergedFeeds:
    batch = open_store(spark, new_workspace_path(spark, "store")).begin(
        normalise_records(read_records(spark, data_dir))
    )
    return merge_feeds(batch, read_feeds(spark, data_dir), only=table_names)


def _rows_with_action(merged: MergedFeeds, table_name: str) -> DataFrame:
    return (
        merged.changes[table_name]
        .label(merged.batch[table_name], otherwise="kept")
        .drop(PERIOD_COLUMN)
    )


def _join_detail_tables(merged: MergedFeeds, parent_table: str) -> DataFrame:
    """Join a parent table to its detail tables, marking a record as updated if any of its rows was updated."""
    records_df = _rows_with_action(merged, parent_table)
    for detail_table in DETAIL_TABLES[parent_table]:
        detail_df = _rows_with_action(merged, detail_table).withColumnRenamed(
            "action", "part_action"
        )
        records_df = (
            records_df.join(detail_df, KEY_DEFINITIONS[parent_table].column)
            .withColumn(
                "action", F.expr("if(part_action = 'updated', part_action, action)")
            )
            .drop("part_action")
        )
    return records_df
