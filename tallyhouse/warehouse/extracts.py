"""The five denormalized extracts used to load the warehouse.

Child rows are aggregated before joining to their parent, so a task's jobs or a job's samples are
reduced to one row, however many there are. The task, job and finance extracts are built in two
steps: the ``*_events`` functions reference users by ID, which is all the facts need, and the
``*_extract`` functions replace IDs with emails and codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_mean, rounded_quotient
from tallyhouse.functions.times import MICROS_PER_MINUTE
from tallyhouse.functions.workloads import CONFIGURATION_COLUMNS, workload_nk
from tallyhouse.lazy import Tables
from tallyhouse.model.feeds import (
    NODE_PRICE_COLUMNS,
    NODE_CAPACITY_COLUMNS,
    USAGE_COLUMNS,
)
from tallyhouse.model.warehouse import NO_ORGANIZATION

_JOB_KEYS = ("job_id", "job_ref", "task_id", "node_id")


def organization_name(column: str = "organization") -> Column:
    """Return the user's organization name, defaulting to 'Independent' when null or empty."""
    return F.expr(f"coalesce(nullif({column}, ''), '{NO_ORGANIZATION}')")


def job_event_time() -> Column:
    """Return a job's event time: the first non-null of its finish, start and creation times."""
    return F.expr("coalesce(finished_at, started_at, created_at)")


def finance_event_code() -> Column:
    """Normalize the event code. Transactions keep theirs; payouts become 'payout_pending' or otherwise 'payout_paid'."""
    return F.expr(
        """CASE record_type WHEN 'transaction' THEN event_code
                            WHEN 'payout' THEN if(event_code = 'pending', 'payout_pending', 'payout_paid') END"""
    )


def _user_emails(records: Tables, id_column: str, email_column: str) -> DataFrame:
    """Select each user's ID and email, aliased to the given column names."""
    return records["users"].selectExpr(
        f"user_id AS {id_column}", f"email AS {email_column}"
    )


def mean_usage(metrics: DataFrame) -> DataFrame:
    """Average each usage column per ``job_id`` as ``avg_<column>``, rounded once to two decimal places."""
    return metrics.groupBy("job_id").agg(
        *(rounded_mean(column).alias(f"avg_{column}") for column in USAGE_COLUMNS)
    )


def user_extract(records: Tables) -> DataFrame:
    """Return each user with the attributes tracked in the account history."""
    return records["users"].select(
        "email",
        "name",
        organization_name().alias("organization_name"),
        "role_code",
        "created_at",
    )


def with_gpu_defaults(nodes: DataFrame) -> DataFrame:
    """Fill null GPU models with 'CPU_ONLY' and null VRAM with 0."""
    return nodes.withColumns(
        {
            "gpu_model": F.expr("coalesce(gpu_model, 'CPU_ONLY')"),
            "gpu_vram_gb": F.expr("coalesce(gpu_vram_gb, 0.00)"),
        }
    )


def node_extract(records: Tables) -> DataFrame:
    """Return nodes whose provider exists in the store, with their specs and prices."""
    nodes = records["nodes"].join(
        _user_emails(records, "provider_user_id", "provider_email"), "provider_user_id"
    )
    columns = [
        "node_code",
        "provider_email",
        *NODE_CAPACITY_COLUMNS,
        "gpu_model",
        "gpu_vram_gb",
        *NODE_PRICE_COLUMNS,
    ]
    return with_gpu_defaults(nodes).select(*columns)


def task_events(records: Tables) -> DataFrame:
    """Return each task with its ``event_ts`` and ``job_count``."""
    job_counts = records["jobs"].groupBy("task_id").count()
    tasks = records["tasks"].join(job_counts, "task_id", "left")
    return tasks.selectExpr(
        "* EXCEPT (count)", "created_at AS event_ts", "zeroifnull(count) AS job_count"
    )


def task_extract(records: Tables) -> DataFrame:
    """Return tasks whose buyer exists in the store, with their configuration and job count."""
    task_columns = [
        "status_code",
        "created_at",
        "total_cost",
        *CONFIGURATION_COLUMNS,
        "estimated_cost",
        "job_count",
    ]
    tasks = task_events(records).join(
        _user_emails(records, "user_id", "buyer_email"), "user_id"
    )
    return tasks.select("task_ref", "buyer_email", *task_columns)


def job_events(records: Tables) -> DataFrame:
    """Return each job with its ``event_ts``, outcome, runtime, costs and average usage.

    Runtime is measured up to the event time, so it is 0 for an unfinished job and negative for a job
    with no start time that finished before it was created. Missing costs and usage default to 0.
    """
    runtime_micros_sql = (
        "(unix_micros(event_ts) - unix_micros(coalesce(started_at, created_at)))"
    )
    runtime_minutes_sql = f"({rounded_quotient(runtime_micros_sql, str(MICROS_PER_MINUTE // 10_000))}) * 0.0001"
    return (
        records["jobs"]
        .join(mean_usage(records["metrics"]), "job_id", "left")
        .withColumn("event_ts", job_event_time())
        .selectExpr(
            *_JOB_KEYS,
            "event_ts",
            "status_code AS job_status_code",
            "coalesce(validation_status_code, 'not_checked') AS validation_status_code",
            f"cast({runtime_minutes_sql} AS decimal(16,4)) AS runtime_minutes",
            "coalesce(cpu_cost, 0.00) AS cpu_cost",
            "coalesce(gpu_cost, 0.00) AS gpu_cost",
            "coalesce(total_cost, 0.00) AS total_job_cost",
            *(
                f"coalesce(avg_{column}, 0.00) AS avg_{column}"
                for column in USAGE_COLUMNS
            ),
        )
    )


def job_extract(records: Tables) -> DataFrame:
    """Return jobs that have a stored task and buyer, with provider, node, outcome, runtime, costs, average usage and workload."""
    tasks = (
        records["tasks"]
        .select(
            "task_id",
            "task_ref",
            "user_id",
            "solver_type",
            workload_nk().alias("workload_nk"),
        )
        .join(_user_emails(records, "user_id", "buyer_email"), "user_id")
    )
    nodes = records["nodes"].join(
        _user_emails(records, "provider_user_id", "provider_email"),
        "provider_user_id",
        "left",
    )
    jobs = job_events(records)
    job_columns = [column for column in jobs.columns if column not in _JOB_KEYS]
    return (
        jobs.join(tasks, "task_id")
        .join(nodes, "node_id", "left")
        .select(
            "job_ref",
            "task_ref",
            "buyer_email",
            "provider_email",
            "node_code",
            *job_columns,
            "solver_type",
            "workload_nk",
        )
    )


def finance_events(records: Tables) -> DataFrame:
    """Return ledger entries with ``event_ts`` and a normalized ``event_code``, which is null for unknown record types."""
    return records["ledger"].withColumns(
        {"event_ts": F.col("created_at"), "event_code": finance_event_code()}
    )


def finance_extract(records: Tables) -> DataFrame:
    """Return the transactions and payouts of stored users as a single DataFrame of finance events."""
    return (
        finance_events(records)
        .filter("event_code IS NOT NULL")
        .join(_user_emails(records, "user_id", "user_email"), "user_id")
        .select(
            "record_type", "event_ref", "event_ts", "user_email", "event_code", "amount"
        )
    )


EXTRACTS = {
    "users": user_extract,
    "nodes": node_extract,
    "tasks": task_extract,
    "jobs": job_extract,
    "finance": finance_extract,
}
