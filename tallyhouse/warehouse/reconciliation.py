"""Reconcile facts with the store to find source rows that are dropped, overcounted or unassigned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_amount
from tallyhouse.lazy import Tables
from tallyhouse.operators.rows import union_all
from tallyhouse.warehouse.bookings import (
    resolve_finance_keys,
    resolve_job_keys,
    resolve_task_keys,
)

_RECONCILIATION_STATUS_SQL = """CASE WHEN has_parent IS NULL THEN 'missing_parent'
                WHEN bookings = 0 THEN 'no_user_version'
                WHEN NOT code_known THEN 'unknown_code'
                WHEN bookings > 1 THEN 'counted_repeatedly'
                WHEN unassigned THEN 'unassigned'
                ELSE 'counted' END"""


def reconcile_source_rows(records: Tables, accounts_df: DataFrame) -> DataFrame:
    """Return each task, job and ledger entry with its fact name, ID, amount, status (``fate``) and ``times_counted``."""
    users_df = records["users"].selectExpr("user_id", "true AS has_parent")
    buyers_df = records["tasks"].select("task_id", "user_id").join(users_df, "user_id")
    tasks_df = _classify_source_rows(
        "fact_task_daily",
        resolve_task_keys(records, accounts_df, "left").join(
            users_df, "user_id", "left"
        ),
        source_id="task_id",
        amount="total_cost",
        version="buyer_user_sk",
        code="task_status_sk",
    )
    jobs_df = _classify_source_rows(
        "fact_job_execution_daily",
        resolve_job_keys(records, accounts_df, "left").join(
            buyers_df, "task_id", "left"
        ),
        source_id="job_id",
        amount="total_job_cost",
        version="buyer_user_sk",
        code="job_outcome_sk",
        unassigned="provider_user_sk IS NULL",
    )
    entries_df = _classify_source_rows(
        "fact_finance_daily",
        resolve_finance_keys(records, accounts_df, "left").join(
            users_df, "user_id", "left"
        ),
        source_id="entry_id",
        amount="amount",
        version="user_sk",
        code="finance_event_sk",
    )
    return union_all([tasks_df, jobs_df, entries_df])


def summarise_reconciliation(reconciled_df: DataFrame) -> DataFrame:
    """Aggregate source row counts, amounts and ``times_counted`` by fact and reconciliation status."""
    return reconciled_df.groupBy("fact_name", "fate").agg(
        F.expr("count(*) AS source_rows"),
        sum_amount("amount").alias("source_amount"),
        F.expr("sum(times_counted) AS times_counted"),
    )


def _classify_source_rows(
    fact_name: str,
    resolved_df: DataFrame,
    *,
    source_id: str,
    amount: str,
    version: str,
    code: str,
    unassigned: str = "false",
) -> DataFrame:
    return (
        resolved_df.groupBy(
            F.expr(f"{source_id} AS source_id"),
            F.expr(f"{amount} AS amount"),
            F.expr(f"{code} IS NOT NULL AS code_known"),
            F.expr(f"{unassigned} AS unassigned"),
            "has_parent",
        )
        .agg(F.expr(f"count({version}) AS bookings"))
        .selectExpr(
            f"'{fact_name}' AS fact_name",
            "source_id",
            "amount",
            f"{_RECONCILIATION_STATUS_SQL} AS fate",
            "if(code_known, bookings, 0) AS times_counted",
        )
    )
