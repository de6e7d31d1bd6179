"""Data quality checks over a data folder. Checks that save their failing rows write them under ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.rehearsal import ScenarioWorkspace
from tallyhouse.quality import consistency, constraints, feeds
from tallyhouse.sources.data_folder import (
    EXPORT_TIME,
    read_feeds,
    read_history,
    read_records,
)
from tallyhouse.sources.layer import save_table
from tallyhouse.store.load import open_store, read_store
from tallyhouse.store.records import normalise_records
from tallyhouse.warehouse.load import open_warehouse


def check_key_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate keys within a delivery and save the rows of keys with conflicting values."""
    findings = feeds.find_key_conflicts(read_feeds(spark, data_dir))
    save_table("conflicting_lines", findings.lines, output_dir)
    return findings.summary


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every feed column that the store requires."""
    return feeds.count_missing_values(read_feeds(spark, data_dir))


def check_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the role, status and event codes in the feeds that are missing from the lookup tables."""
    return feeds.find_unknown_codes(read_feeds(spark, data_dir))


def check_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize how the feeds' foreign keys resolve and save the orphaned rows."""
    findings = feeds.classify_parent_references(
        read_feeds(spark, data_dir), read_records(spark, data_dir)
    )
    save_table("unknown_parents", findings.lines, output_dir)
    return findings.summary


def check_ranges_and_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range feed values and job finish times that precede the start time."""
    return feeds.count_range_violations(read_feeds(spark, data_dir))


def check_log_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each job's log sequence."""
    return feeds.find_log_sequence_gaps(read_feeds(spark, data_dir)["feed_operations"])


def check_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions with empty or overlapping validity intervals, gaps or an incorrect current flag."""
    return consistency.find_history_problems(read_history(spark, data_dir))


def check_tasks_against_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose status or billed total is inconsistent with their jobs."""
    return consistency.find_inconsistent_tasks(read_store(spark, data_dir))


def check_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per node, jobs that ran without samples and samples recorded outside their job's run interval."""
    return consistency.sample_coverage(read_store(spark, data_dir))


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store rows that violate a unique key, not-null, accepted-values, range or foreign key constraint."""
    snapshot = open_store(spark, data_dir).snapshot()
    return constraints.audit_store(
        snapshot
        if snapshot.version
        else normalise_records(read_records(spark, data_dir))
    )


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse rows with a duplicate key, a missing value or no matching dimension row.

    If ``data_dir`` is a data folder rather than a published warehouse, build a warehouse from it first.
    """
    warehouse = open_warehouse(spark, data_dir).snapshot()
    if not warehouse.version:
        warehouse = (
            ScenarioWorkspace(spark, data_dir).build_warehouse(EXPORT_TIME).published
        )
    return constraints.audit_warehouse(warehouse)
