"""Schemas of the operational store's tables and the denormalised records built from them."""

from __future__ import annotations

from dataclasses import dataclass

from tallyhouse.model.codes import LOOKUPS
from tallyhouse.model.table import (
    ID,
    MONEY,
    PERCENT,
    QUANTITY,
    TEXT,
    TIME,
    Table,
    index_by_name,
)

PERIOD_COLUMN = "period_key"


def _define_unpartitioned_table(name: str, /, **columns: str) -> Table:
    """Define a table keyed by its first column. Updates can touch any row, so partitioning would not help."""
    return Table(name, columns, key=tuple(columns)[:1])


def _define_partitioned_table(
    name: str, key_length: int = 1, /, **columns: str
) -> Table:
    """Define a table keyed by its leading columns and partitioned by each row's day, week or month, fixed on insert.

    A load rewrites only the partitions with changed rows, so larger tables use shorter periods.
    """
    return Table(
        name,
        {**columns, PERIOD_COLUMN: "int"},
        key=tuple(columns)[:key_length],
        partition=PERIOD_COLUMN,
    )


def _ledger(name: str) -> Table:
    return _define_partitioned_table(
        name,
        entry_id=ID,
        event_ref=TEXT,
        user_id=ID,
        event_code=TEXT,
        amount=MONEY,
        created_at=TIME,
    )


OPERATIONAL_TABLES = index_by_name(
    _define_unpartitioned_table(
        "users",
        user_id=ID,
        email=TEXT,
        password_hash=TEXT,
        role_code=TEXT,
        created_at=TIME,
    ),
    _define_unpartitioned_table(
        "profiles", user_id=ID, name=TEXT, organization=TEXT, balance=MONEY
    ),
    _define_unpartitioned_table(
        "nodes",
        node_id=ID,
        node_code=TEXT,
        provider_user_id=ID,
        status_code=TEXT,
        created_at=TIME,
    ),
    _define_unpartitioned_table(
        "node_specs",
        node_id=ID,
        cpu_cores="int",
        ram_gb=QUANTITY,
        gpu_model=TEXT,
        gpu_vram_gb=QUANTITY,
        disk_gb=QUANTITY,
    ),
    _define_unpartitioned_table(
        "node_pricing",
        node_id=ID,
        price_cpu_hour=QUANTITY,
        price_gpu_hour=QUANTITY,
        price_ram_gb_hour=QUANTITY,
    ),
    _define_partitioned_table(
        "tasks",
        task_id=ID,
        task_ref=TEXT,
        user_id=ID,
        status_code=TEXT,
        created_at=TIME,
        total_cost=MONEY,
    ),
    _define_partitioned_table(
        "task_configs",
        task_id=ID,
        solver_type=TEXT,
        parameters_json=TEXT,
        docker_image=TEXT,
        estimated_cost=MONEY,
    ),
    _define_partitioned_table(
        "jobs",
        job_id=ID,
        job_ref=TEXT,
        task_id=ID,
        node_id=ID,
        status_code=TEXT,
        retry_count="int",
        created_at=TIME,
        started_at=TIME,
        finished_at=TIME,
    ),
    _define_partitioned_table(
        "job_results",
        job_id=ID,
        output_path=TEXT,
        checksum=TEXT,
        result_created_at=TIME,
    ),
    _define_partitioned_table(
        "validations",
        job_id=ID,
        validation_status_code=TEXT,
        validation_reason=TEXT,
        validation_created_at=TIME,
    ),
    _define_partitioned_table(
        "job_costs", job_id=ID, cpu_cost=MONEY, gpu_cost=MONEY, total_cost=MONEY
    ),
    _define_partitioned_table(
        "job_metrics",
        2,
        job_id=ID,
        metric_timestamp=TIME,
        cpu_usage=PERCENT,
        gpu_usage=PERCENT,
        memory_usage=QUANTITY,
    ),
    _define_partitioned_table(
        "job_logs", 2, job_id=ID, log_sequence="int", log_text=TEXT, created_at=TIME
    ),
    _ledger("transactions"),
    _ledger("payouts"),
)

LOOKUP_TABLES = index_by_name(
    *(
        _define_unpartitioned_table(name, code=TEXT, description=TEXT)
        for name in LOOKUPS
    )
)

# ``scope`` is 'line' for a rejected line, or the name of the detail rejected from an accepted line.
# ``line`` is the full line as JSON, and ``key`` identifies its target row.
QUARANTINE = Table(
    "quarantine",
    dict(
        feed=TEXT,
        line_id=ID,
        batch_ts=TIME,
        scope=TEXT,
        reason=TEXT,
        line=TEXT,
        key=TEXT,
        month_key="int",
    ),
    key=("feed", "line_id", "batch_ts", "scope"),
    partition="month_key",
)

# Tracks accepted lines that wrote a ``part`` of a row whose ``key`` also has a quarantined line.
CLAIMS = Table(
    "claims",
    dict(key=TEXT, part=TEXT, batch_ts=TIME, line_id=ID),
    key=("part", "batch_ts", "line_id"),
)

KEY_MAP = Table(
    "key_map",
    dict(entity=TEXT, natural_key=TEXT, stored_id=ID, surrogate_id=ID),
    ("entity", "natural_key"),
)

# Ledger entries from the store's initial data that are neither transactions nor payouts. Loads never modify them.
OTHER_LEDGER_ENTRIES = _define_unpartitioned_table(
    "other_ledger_entries",
    entry_id=ID,
    event_ref=TEXT,
    user_id=ID,
    event_code=TEXT,
    amount=MONEY,
    created_at=TIME,
    record_type=TEXT,
)

# Rows of an imported store that were not migrated as is, each preserved in full as JSON.
EXCLUDED_ROWS = Table("set_aside", dict(table_name=TEXT, id=ID, fate=TEXT, row=TEXT))

STORE_TABLES = {
    **OPERATIONAL_TABLES,
    **LOOKUP_TABLES,
    **index_by_name(QUARANTINE, CLAIMS, KEY_MAP, OTHER_LEDGER_ENTRIES, EXCLUDED_ROWS),
}

# Per-table mapping from our column names to those of an imported store, where they differ.
IMPORTED_COLUMN_NAMES = {
    "job_results": {"result_created_at": "created_at"},
    "validations": {
        "validation_status_code": "status_code",
        "validation_reason": "reason",
        "validation_created_at": "created_at",
    },
    "transactions": {
        "entry_id": "transaction_id",
        "event_ref": "transaction_ref",
        "event_code": "transaction_type_code",
    },
    "payouts": {
        "entry_id": "payout_id",
        "event_ref": "payout_ref",
        "user_id": "provider_user_id",
        "event_code": "payout_status_code",
    },
}

# Maps each parent table to its detail tables, which hold at most one row per parent row.
DETAIL_TABLES = {
    "users": ("profiles",),
    "nodes": ("node_specs", "node_pricing"),
    "tasks": ("task_configs",),
    "jobs": ("job_results", "validations", "job_costs"),
}

# Maps each ledger table to the record type of its entries.
LEDGER_TABLES = {"transactions": "transaction", "payouts": "payout"}


def _define_record(name: str, *tables: str, **extra_columns: str) -> Table:
    columns = {
        column: dtype
        for table in tables
        for column, dtype in OPERATIONAL_TABLES[table].columns.items()
    }
    columns.pop(PERIOD_COLUMN, None)
    return Table(
        name, {**columns, **extra_columns}, key=OPERATIONAL_TABLES[tables[0]].key
    )


RECORDS = index_by_name(
    *(
        _define_record(parent, parent, *details)
        for parent, details in DETAIL_TABLES.items()
    ),
    _define_record("metrics", "job_metrics"),
    _define_record("ledger", "transactions", record_type=TEXT),
)


@dataclass(frozen=True)
class KeyDefinition:
    """A record type's surrogate key column, its natural key, and each (table, column) storing the surrogate key."""

    column: str
    natural_key: tuple[str, ...]
    held_in: tuple[tuple[str, str], ...]


KEY_DEFINITIONS = {
    "users": KeyDefinition(
        "user_id",
        ("email",),
        (
            ("users", "user_id"),
            ("nodes", "provider_user_id"),
            ("tasks", "user_id"),
            ("transactions", "user_id"),
            ("payouts", "user_id"),
            (OTHER_LEDGER_ENTRIES.name, "user_id"),
        ),
    ),
    "nodes": KeyDefinition(
        "node_id", ("node_code",), (("nodes", "node_id"), ("jobs", "node_id"))
    ),
    "tasks": KeyDefinition(
        "task_id", ("task_ref",), (("tasks", "task_id"), ("jobs", "task_id"))
    ),
    "jobs": KeyDefinition(
        "job_id",
        ("job_ref",),
        (("jobs", "job_id"), ("job_metrics", "job_id"), ("job_logs", "job_id")),
    ),
    "ledger": KeyDefinition(
        "entry_id",
        ("record_type", "event_ref"),
        tuple(
            (table, "entry_id") for table in (*LEDGER_TABLES, OTHER_LEDGER_ENTRIES.name)
        ),
    ),
}
