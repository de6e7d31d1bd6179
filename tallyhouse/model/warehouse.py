"""Warehouse table definitions: a snowflake schema with three daily fact tables.

Dimensions that grow with the data use a 16-byte hash of the natural key as their surrogate key. Hash
keys are deterministic, need no coordination, and let facts be built without joining to the dimension;
8 bytes would collide at a few billion members. Account versions are the exception: their start time
can change, so they use numeric ids. Seeded dimensions use small fixed integers.
"""

from __future__ import annotations

from tallyhouse.functions.numbers import TOTAL_TYPE
from tallyhouse.model.table import (
    COUNT,
    DIGEST,
    ID,
    QUANTITY,
    TEXT,
    TIME,
    Table,
    index_by_name,
)

UNASSIGNED_PROVIDER = "__UNASSIGNED_PROVIDER__"
UNASSIGNED_NODE = "__UNASSIGNED_NODE__"
NO_ORGANIZATION = "Independent"


def _dimension(name: str, /, **columns: str) -> Table:
    return Table(name, columns, key=tuple(columns)[:1])


def _fact(name: str, grain: dict[str, str], measures: dict[str, str]) -> Table:
    return Table(
        name,
        {"date_key": "int", **grain, **measures},
        key=("date_key", *grain),
        partition="date_key",
    )


DIMENSIONS = index_by_name(
    _dimension(
        "dim_date",
        date_key="int",
        full_date="date",
        day_of_week="int",
        day_name=TEXT,
        day_of_month="int",
        month_number="int",
        month_name=TEXT,
        quarter_number="int",
        year_number="int",
        week_of_year="int",
        is_weekend="boolean",
    ),
    _dimension("dim_organization", organization_sk=DIGEST, organization_name=TEXT),
    _dimension(
        "dim_user_account",
        user_sk=ID,
        user_nk=TEXT,
        user_name=TEXT,
        role_code=TEXT,
        organization_sk=DIGEST,
        effective_from=TIME,
        effective_to=TIME,
        is_current="boolean",
    ),
    _dimension(
        "dim_solver_family",
        solver_family_sk=DIGEST,
        solver_family_code=TEXT,
        solver_family_name=TEXT,
    ),
    _dimension(
        "dim_solver", solver_sk=DIGEST, solver_type=TEXT, solver_family_sk=DIGEST
    ),
    _dimension(
        "dim_workload_profile",
        workload_sk=DIGEST,
        workload_nk=TEXT,
        solver_sk=DIGEST,
        docker_image=TEXT,
        parameter_signature=TEXT,
        estimated_cost_band=TEXT,
    ),
    _dimension(
        "dim_parameter_tag",
        parameter_tag_sk=DIGEST,
        tag_key=TEXT,
        tag_value=TEXT,
        tag_label=TEXT,
    ),
    Table(
        "bridge_workload_tag",
        dict(
            workload_sk=DIGEST,
            parameter_tag_sk=DIGEST,
            allocation_weight="decimal(8,4)",
        ),
        key=("workload_sk", "parameter_tag_sk"),
    ),
    _dimension("dim_gpu_family", gpu_family_sk=DIGEST, gpu_family_name=TEXT),
    _dimension(
        "dim_node",
        node_sk=DIGEST,
        node_nk=TEXT,
        gpu_family_sk=DIGEST,
        gpu_model=TEXT,
        cpu_cores="int",
        ram_gb=QUANTITY,
        gpu_vram_gb=QUANTITY,
        disk_gb=QUANTITY,
        performance_tier=TEXT,
        price_band=TEXT,
    ),
    _dimension(
        "dim_task_status", task_status_sk="int", status_code=TEXT, status_group=TEXT
    ),
    _dimension(
        "dim_job_outcome",
        job_outcome_sk="int",
        job_status_code=TEXT,
        validation_status_code=TEXT,
        outcome_label=TEXT,
    ),
    _dimension(
        "dim_finance_event",
        finance_event_sk="int",
        finance_event_code=TEXT,
        finance_event_group=TEXT,
        flow_direction=TEXT,
    ),
)

FACTS = index_by_name(
    _fact(
        "fact_task_daily",
        grain=dict(buyer_user_sk=ID, workload_sk=DIGEST, task_status_sk="int"),
        measures=dict(
            tasks_created_count=COUNT,
            jobs_requested_count=COUNT,
            total_estimated_cost=TOTAL_TYPE,
            total_actual_cost=TOTAL_TYPE,
            completed_tasks_count=COUNT,
            failed_tasks_count=COUNT,
        ),
    ),
    _fact(
        "fact_job_execution_daily",
        grain=dict(
            buyer_user_sk=ID,
            provider_user_sk=ID,
            node_sk=DIGEST,
            workload_sk=DIGEST,
            job_outcome_sk="int",
        ),
        measures=dict(
            jobs_count=COUNT,
            total_runtime_minutes=TOTAL_TYPE,
            total_cpu_cost=TOTAL_TYPE,
            total_gpu_cost=TOTAL_TYPE,
            total_job_cost=TOTAL_TYPE,
            avg_cpu_usage=QUANTITY,
            avg_gpu_usage=QUANTITY,
            avg_memory_usage=QUANTITY,
        ),
    ),
    _fact(
        "fact_finance_daily",
        grain=dict(user_sk=ID, finance_event_sk="int"),
        measures=dict(event_count=COUNT, total_amount=TOTAL_TYPE),
    ),
)

REPORTING_TABLES = {**DIMENSIONS, **FACTS}

# Records rejected during a load: parameters that produced no tag, and skipped account changes.
AUDIT_TABLES = index_by_name(
    _dimension(
        "untagged_parameters",
        fault_sk=DIGEST,
        workload_nk=TEXT,
        reason=TEXT,
        content=TEXT,
    ),
    Table(
        "skipped_account_changes",
        dict(user_nk=TEXT, batch_ts=TIME, latest_start=TIME),
        key=("user_nk", "batch_ts"),
    ),
)

WAREHOUSE_TABLES = {**REPORTING_TABLES, **AUDIT_TABLES}

# Seed data for the three static dimensions, which loads never modify.
SEED_ROWS = {
    "dim_task_status": [
        (1, "created", "Open"),
        (2, "running", "In Progress"),
        (3, "completed", "Closed"),
        (4, "failed", "Closed"),
    ],
    "dim_job_outcome": [
        (1, "queued", "not_checked", "Queued"),
        (2, "running", "not_checked", "Running"),
        (3, "completed", "valid", "Completed and valid"),
        (4, "completed", "invalid", "Completed but invalid"),
        (5, "completed", "not_checked", "Completed without validation"),
        (6, "failed", "not_checked", "Failed"),
    ],
    "dim_finance_event": [
        (1, "debit", "Buyer Transactions", "outflow"),
        (2, "credit", "Buyer Transactions", "inflow"),
        (3, "payout_pending", "Provider Payouts", "outflow"),
        (4, "payout_paid", "Provider Payouts", "outflow"),
    ],
}

# Schema for exchanging account history with other systems: organization names replace surrogate keys.
USER_HISTORY = _dimension(
    "user_history",
    user_sk=ID,
    user_nk=TEXT,
    user_name=TEXT,
    role_code=TEXT,
    organization_name=TEXT,
    effective_from=TIME,
    effective_to=TIME,
    is_current="boolean",
)
