"""The three daily fact tables, aggregated from the events in ``bookings``. See ``reconciliation`` for excluded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_mean, sum_amount
from tallyhouse.functions.text import digest
from tallyhouse.functions.times import date_key
from tallyhouse.lazy import Tables
from tallyhouse.model.feeds import USAGE_COLUMNS
from tallyhouse.model.warehouse import FACTS, UNASSIGNED_NODE
from tallyhouse.warehouse.accounts import unassigned_provider_key
from tallyhouse.warehouse.bookings import (
    resolve_finance_keys,
    resolve_job_keys,
    resolve_task_keys,
)


def task_fact(records: Tables, accounts: DataFrame) -> DataFrame:
    """Aggregate tasks by creation date, buyer version, workload and status."""
    return _group_by_grain(resolve_task_keys(records, accounts), "fact_task_daily").agg(
        F.expr("count(*) AS tasks_created_count"),
        F.expr("sum(job_count) AS jobs_requested_count"),
        sum_amount("estimated_cost").alias("total_estimated_cost"),
        sum_amount("total_cost").alias("total_actual_cost"),
        F.expr("count_if(status_code = 'completed') AS completed_tasks_count"),
        F.expr("count_if(status_code = 'failed') AS failed_tasks_count"),
    )


def job_fact(records: Tables, accounts: DataFrame) -> DataFrame:
    """Aggregate jobs by event date, buyer and provider version, node, workload and outcome.

    Jobs without a node or a valid provider version map to the unassigned member. Usage is the
    unweighted average of the per-job averages, where a job without samples counts as 0.
    """
    jobs = resolve_job_keys(records, accounts).withColumns(
        {
            "provider_user_sk": F.coalesce(
                "provider_user_sk", unassigned_provider_key(accounts)
            ),
            "node_sk": F.coalesce("node_sk", digest(F.lit(UNASSIGNED_NODE))),
        }
    )
    return _group_by_grain(jobs, "fact_job_execution_daily").agg(
        F.expr("count(*) AS jobs_count"),
        sum_amount("runtime_minutes").alias("total_runtime_minutes"),
        sum_amount("cpu_cost").alias("total_cpu_cost"),
        sum_amount("gpu_cost").alias("total_gpu_cost"),
        sum_amount("total_job_cost").alias("total_job_cost"),
        *(
            rounded_mean(f"avg_{column}").alias(f"avg_{column}")
            for column in USAGE_COLUMNS
        ),
    )


def finance_fact(records: Tables, accounts: DataFrame) -> DataFrame:
    """Aggregate finance events by date, user version and event type. Amounts keep their sign."""
    return _group_by_grain(
        resolve_finance_keys(records, accounts), "fact_finance_daily"
    ).agg(F.expr("count(*) AS event_count"), sum_amount("amount").alias("total_amount"))


def _group_by_grain(events: DataFrame, fact_name: str) -> GroupedData:
    return events.withColumn("date_key", date_key("event_ts")).groupBy(
        *FACTS[fact_name].key
    )


FACT_BUILDERS = {
    "fact_task_daily": task_fact,
    "fact_job_execution_daily": job_fact,
    "fact_finance_daily": finance_fact,
}

# The (event count, total amount) measure columns for each fact table.
HEADLINE_MEASURES = {
    "fact_task_daily": ("tasks_created_count", "total_actual_cost"),
    "fact_job_execution_daily": ("jobs_count", "total_job_cost"),
    "fact_finance_daily": ("event_count", "total_amount"),
}
