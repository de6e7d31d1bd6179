"""Denormalized views for dashboards: one row per fact row, with names in place of keys.

Snowflaked dimensions are flattened first, so a fact joins to each one only once. The date is derived
from the fact's partition column, so filtering on ``full_date`` enables partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.times import key_to_date, month_start
from tallyhouse.lazy import Tables
from tallyhouse.model.warehouse import FACTS
from tallyhouse.warehouse.accounts import accounts_with_organization_names


def get_fact_with_dates(warehouse: Tables, fact_name: str) -> DataFrame:
    """Return a fact table with added ``full_date`` and ``month`` (first day of the month) columns."""
    return warehouse[fact_name].withColumns(
        {"full_date": key_to_date(), "month": month_start(key_to_date())}
    )


def workloads_with_solver(warehouse: Tables) -> DataFrame:
    """Join each workload to its solver and solver family."""
    solvers_df = warehouse["dim_solver"].join(
        warehouse["dim_solver_family"], "solver_family_sk"
    )
    workloads_df = warehouse["dim_workload_profile"].join(solvers_df, "solver_sk")
    return workloads_df.select(
        "workload_sk", "workload_nk", "solver_type", "solver_family_name"
    )


def _get_role_playing_user_dim(
    warehouse: Tables, key_alias: str, name_alias: str, organization_alias: str
) -> DataFrame:
    return (
        accounts_with_organization_names(warehouse)
        .select("user_sk", "user_name", "organization_name")
        .toDF(key_alias, name_alias, organization_alias)
    )


def task_summary(warehouse: Tables) -> DataFrame:
    """Denormalize the task fact with buyer, organization, solver and status names."""
    return (
        get_fact_with_dates(warehouse, "fact_task_daily")
        .join(
            _get_role_playing_user_dim(
                warehouse, "buyer_user_sk", "buyer_name", "organization_name"
            ),
            "buyer_user_sk",
        )
        .join(workloads_with_solver(warehouse), "workload_sk")
        .join(warehouse["dim_task_status"], "task_status_sk")
        .selectExpr(
            "full_date",
            "buyer_name",
            "organization_name",
            "solver_family_name",
            "solver_type",
            "status_code AS task_status",
            *FACTS["fact_task_daily"].attributes,
        )
    )


def job_execution(warehouse: Tables) -> DataFrame:
    """Denormalize the job fact with buyer, provider, their organizations, node, solver and outcome."""
    return (
        get_fact_with_dates(warehouse, "fact_job_execution_daily")
        .join(
            _get_role_playing_user_dim(
                warehouse, "buyer_user_sk", "buyer_name", "buyer_organization"
            ),
            "buyer_user_sk",
        )
        .join(
            _get_role_playing_user_dim(
                warehouse, "provider_user_sk", "provider_name", "provider_organization"
            ),
            "provider_user_sk",
        )
        .join(
            warehouse["dim_node"].selectExpr("node_sk", "node_nk AS node_code"),
            "node_sk",
        )
        .join(workloads_with_solver(warehouse), "workload_sk")
        .join(warehouse["dim_job_outcome"], "job_outcome_sk")
        .selectExpr(
            "full_date",
            "buyer_name",
            "provider_name",
            "buyer_organization",
            "provider_organization",
            "node_code",
            "solver_type",
            "solver_family_name",
            "outcome_label",
            *FACTS["fact_job_execution_daily"].attributes,
        )
    )


def finance(warehouse: Tables) -> DataFrame:
    """Denormalize the finance fact with user, organization, event group and flow direction."""
    return (
        get_fact_with_dates(warehouse, "fact_finance_daily")
        .join(
            _get_role_playing_user_dim(
                warehouse, "user_sk", "user_name", "organization_name"
            ),
            "user_sk",
        )
        .join(warehouse["dim_finance_event"], "finance_event_sk")
        .selectExpr(
            "full_date",
            "user_name",
            "organization_name",
            "finance_event_group",
            "finance_event_code",
            "flow_direction",
            *FACTS["fact_finance_daily"].attributes,
        )
    )


VIEWS = {
    "view_task_summary": task_summary,
    "view_job_execution": job_execution,
    "view_finance": finance,
}

FACT_OF_VIEW = {
    "view_task_summary": "fact_task_daily",
    "view_job_execution": "fact_job_execution_daily",
    "view_finance": "fact_finance_daily",
}


def expose_view(warehouse: Tables, view_name: str) -> DataFrame:
    """Register ``view_name`` as a temporary view for ``spark.sql`` and return its DataFrame."""
    view_df = VIEWS[view_name](warehouse)
    view_df.createOrReplaceTempView(view_name)
    return view_df
