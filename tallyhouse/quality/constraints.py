"""Store and warehouse constraints. Loads enforce them, but imports or manual fixes may violate them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.parameters import normal_form
from tallyhouse.lazy import LazyMapping, Tables
from tallyhouse.model.store import (
    DETAIL_TABLES,
    KEY_DEFINITIONS,
    LEDGER_TABLES,
    OPERATIONAL_TABLES,
)
from tallyhouse.model.table import Table
from tallyhouse.model.warehouse import DIMENSIONS, REPORTING_TABLES
from tallyhouse.operators.constraints import Check, ForeignKey, Unique, count_violations
from tallyhouse.store.intake import ENTITY_OF_TABLE

# Nullable columns by table; all other columns are required.
_NULLABLE_COLUMNS = {
    "profiles": ("organization",),
    "node_specs": ("gpu_model", "gpu_vram_gb"),
    "jobs": ("node_id", "started_at", "finished_at"),
    "validations": ("validation_reason",),
    "dim_user_account": ("organization_sk",),
    "dim_node": ("gpu_family_sk",),
}


def _not_null_checks(tables: Mapping[str, Table]) -> list[Check]:
    return [
        Check(name, "not_null", column, f"{column} IS NOT NULL")
        for name, table in tables.items()
        for column in (*table.key, *table.attributes)
        if column not in _NULLABLE_COLUMNS.get(name, ())
    ]


def _primary_key_constraints(tables: Mapping[str, Table]) -> list[Unique]:
    return [Unique(name, table.key) for name, table in tables.items()]


STORE_CHECKS = [
    *_not_null_checks(OPERATIONAL_TABLES),
    *(
        Check(
            name,
            check_type,
            rule.column,
            rule.known if check_type == "code" else rule.holds,
        )
        for name, entity in ENTITY_OF_TABLE.items()
        for check_type, rules in (("code", entity.codes), ("range", entity.ranges))
        for rule in rules
        if rule.column in OPERATIONAL_TABLES[name].columns
    ),
    Check("job_logs", "range", "log_sequence", "log_sequence > 0"),
    Check(
        "task_configs", "json", "parameters_json", "is_json OR parameters_json IS NULL"
    ),
]
STORE_UNIQUE_CONSTRAINTS = [
    *_primary_key_constraints(OPERATIONAL_TABLES),
    *(
        Unique(name, ENTITY_OF_TABLE[name].key)
        for name in (*DETAIL_TABLES, *LEDGER_TABLES)
    ),
]
STORE_FOREIGN_KEYS = [
    ForeignKey(table, column, parent, KEY_DEFINITIONS[parent].column)
    for parent, details in DETAIL_TABLES.items()
    for table, column in (
        *((detail, KEY_DEFINITIONS[parent].column) for detail in details),
        *KEY_DEFINITIONS[parent].held_in,
    )
    if table != parent and table in OPERATIONAL_TABLES
]


def with_parsed_values(table_name: str, df: DataFrame) -> DataFrame:
    """Add any derived columns that ``STORE_CHECKS`` requires for a store table."""
    return (
        df.withColumn("is_json", normal_form("parameters_json").isNotNull())
        if table_name == "task_configs"
        else df
    )


def audit_store(tables: Tables) -> DataFrame:
    """Count violations of each constraint on the fifteen operational tables."""
    parsed_tables = LazyMapping(
        OPERATIONAL_TABLES, lambda name: with_parsed_values(name, tables[name])
    )
    return count_violations(
        parsed_tables, STORE_CHECKS, STORE_UNIQUE_CONSTRAINTS, STORE_FOREIGN_KEYS
    )


def audit_warehouse(tables: Tables) -> DataFrame:
    """Count violations of each constraint on the sixteen warehouse tables."""
    interval_check = Check(
        "dim_user_account", "range", "effective_to", "effective_to > effective_from"
    )
    version_key = Unique("dim_user_account", ("user_nk", "effective_from"))
    # Infer foreign keys by suffix: a column ending in a dimension's key (e.g. buyer_user_sk) references that dimension.
    foreign_keys = [
        ForeignKey(table.name, column, dimension.name, *dimension.key)
        for table in REPORTING_TABLES.values()
        for column in table.columns
        for dimension in DIMENSIONS.values()
        if dimension is not table
        and len(dimension.key) == 1
        and column.endswith(dimension.key)
    ]
    checks = [*_not_null_checks(REPORTING_TABLES), interval_check]
    unique_keys = [*_primary_key_constraints(REPORTING_TABLES), version_key]
    return count_violations(
        LazyMapping(REPORTING_TABLES, tables.get), checks, unique_keys, foreign_keys
    )
