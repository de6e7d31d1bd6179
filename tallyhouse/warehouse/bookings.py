"""Surrogate key lookups for tasks, jobs and ledger entries against account versions and seed dimensions.

An event joins to every version valid at its event time. With ``how="inner"``, it is dropped if its buyer
or user has no valid version or its code is unknown; with ``how="left"``, those keys are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import digest
from tallyhouse.functions.workloads import workload_nk
from tallyhouse.lazy import Tables
from tallyhouse.model.entities import TRANSACTIONS
from tallyhouse.operators.as_of import VersionedRows
from tallyhouse.warehouse.dimensions import build_seed_dimension
from tallyhouse.warehouse.extracts import finance_events, job_events, task_events


def resolve_task_keys(
    records: Tables, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return task events with ``buyer_user_sk``, ``workload_sk`` and ``task_status_sk``."""
    tasks = _join_seed_dimension(
        task_events(records), "dim_task_status", ["status_code"], how
    )
    tasks = tasks.withColumn("workload_sk", F.unhex(workload_nk()))
    return (
        _account_versions(records, accounts)
        .join(tasks, "event_ts", how)
        .withColumnRenamed("user_sk", "buyer_user_sk")
    )


def resolve_job_keys(
    records: Tables, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return job events with buyer, provider, node, workload and outcome keys.

    The provider and node keys are nullable regardless of ``how``.
    """
    versions = _account_versions(records, accounts)
    tasks = records["tasks"].select(
        "task_id", "user_id", F.unhex(workload_nk()).alias("workload_sk")
    )
    nodes = records["nodes"].withColumnRenamed("provider_user_id", "user_id")
    nodes = nodes.select("node_id", "user_id", digest("node_code").alias("node_sk"))
    jobs = _join_seed_dimension(
        job_events(records),
        "dim_job_outcome",
        ["job_status_code", "validation_status_code"],
        how,
    )
    jobs = versions.join_through(jobs, tasks, "task_id", "event_ts", how)
    jobs = jobs.drop("user_id").withColumnRenamed("user_sk", "buyer_user_sk")
    jobs = versions.join_through(
        jobs, nodes, "node_id", "event_ts", "left", few_owners=True
    )
    return jobs.drop("user_id").withColumnRenamed("user_sk", "provider_user_sk")


def resolve_finance_keys(
    records: Tables, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return finance events with ``user_sk`` and ``finance_event_sk``. Transactions never match payout codes."""
    event_code = F.expr(
        f"if(record_type = 'payout' OR {TRANSACTIONS.codes_known}, event_code, NULL)"
    )
    events = finance_events(records).withColumn("finance_event_code", event_code)
    events = _join_seed_dimension(
        events, "dim_finance_event", ["finance_event_code"], how
    )
    return _account_versions(records, accounts).join(events, "event_ts", how)


def _account_versions(records: Tables, accounts: DataFrame) -> VersionedRows:
    """Build a point-in-time lookup from each stored user's ``user_id`` to ``user_sk``."""
    intervals = accounts.selectExpr(
        "user_nk AS email", "user_sk", "effective_from", "effective_to"
    )
    return VersionedRows.of(intervals, "email").known_as(records["users"], "user_id")


def _join_seed_dimension(
    df: DataFrame, dimension: str, join_keys: list[str], how: str
) -> DataFrame:
    return df.join(
        F.broadcast(build_seed_dimension(df.sparkSession, dimension)), join_keys, how
    )
