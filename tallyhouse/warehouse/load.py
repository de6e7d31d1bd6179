"""Load changes from the store into the warehouse tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.lazy import LazyMapping, Tables, memoize, map_concurrently
from tallyhouse.model.warehouse import FACTS, REPORTING_TABLES, WAREHOUSE_TABLES
from tallyhouse.operators.merge import (
    UNCHANGED,
    UPDATED,
    Changes,
    insert_missing,
    mirror,
    upsert,
)
from tallyhouse.session import materialize
from tallyhouse.sources.data_folder import read_history, read_records, require_export
from tallyhouse.sources.layer import Batch, Guard, Layer
from tallyhouse.warehouse.accounts import (
    detect_account_changes,
    accounts_from_history,
    build_version_upserts,
    with_unassigned_provider,
)
from tallyhouse.warehouse.dimensions import (
    build_dimensions,
    build_organization_dimension,
)
from tallyhouse.warehouse.facts import FACT_BUILDERS
from tallyhouse.warehouse.store_delta import StoreDelta

_ACCOUNTS = "dim_user_account"

# SCD Type 1 dimensions, which are updated in place. The other unversioned dimensions are insert-only.
_SCD1_DIMENSIONS = ("dim_solver", "dim_workload_profile", "dim_node")


@dataclass(frozen=True)
class FactPolicy:
    """Options for updating the fact tables. Only date partitions with changes are ever written.

    By default, stale fact rows (those no longer produced) are retained, so a task that changes status
    is counted under both statuses. With ``restate``, they are deleted, so the facts match a full rebuild.

    With ``since``, facts for earlier dates are frozen, e.g. for a closed month. Changes to those dates
    are deferred until the next load without ``since``, which recomputes all dates.
    """

    restate: bool = False
    since: date | None = None

    @property
    def first_date_key(self) -> int:
        """The minimum ``date_key`` included in the load."""
        return int(f"{self.since:%Y%m%d}") if self.since else 0


def open_warehouse(
    spark: SparkSession, warehouse_dir: str, guard: Guard | None = None
) -> Layer:
    """Open the warehouse at ``warehouse_dir``, which does not have to exist yet."""
    return Layer(spark, warehouse_dir, WAREHOUSE_TABLES, guard)


def read_warehouse(spark: SparkSession, data_dir: str) -> Tables:
    """Read the latest warehouse snapshot in ``data_dir``, or derive the tables from the export there if none exists."""
    snapshot = open_warehouse(spark, data_dir).snapshot()
    if snapshot.version:
        return snapshot
    require_export(spark, data_dir, "a published warehouse")
    return derive_warehouse(
        read_records(spark, data_dir), read_history(spark, data_dir)
    )


def build_initial_warehouse(history: DataFrame) -> Tables:
    """Bootstrap the account and organization dimensions from an existing history before the first load."""
    return {
        _ACCOUNTS: accounts_from_history(history),
        "dim_organization": build_organization_dimension(history),
    }


def merge_records(
    batch: Batch,
    records: Tables,
    batch_time: datetime,
    only: Collection[str] | None = None,
    fact_policy: FactPolicy = FactPolicy(),
    delta: StoreDelta | None = None,
) -> dict[str, Changes]:
    """Merge ``records`` into all tables, or those listed in ``only``, and return the changes per table.

    Tables are processed concurrently, except that the facts wait for the account history merge. If the
    ``delta`` that produced ``records`` is given, the facts are recomputed only for the affected dates.
    ``batch.notes["stale"]`` counts, per fact table and date, the retained rows that are no longer produced.
    """
    spark = batch.layer.spark
    dimensions = build_dimensions(spark, records, share=materialize)
    get_account_changes = memoize(
        lambda: detect_account_changes(batch.before(_ACCOUNTS), records, batch_time)
    )
    merge_accounts = memoize(
        lambda: upsert(
            batch,
            _ACCOUNTS,
            build_version_upserts(batch.before(_ACCOUNTS), get_account_changes()),
        )
    )
    get_shifted_accounts = memoize(
        lambda: delta.shifted_accounts(batch.before(_ACCOUNTS), batch[_ACCOUNTS])
    )
    stale_counts = batch.notes["stale"] = {
        name: {} for name in FACTS
    } | batch.previous.notes.get("stale", {})

    def merge_fact(name: str) -> Changes:
        date_keys = None
        if delta:
            date_keys = delta.touched_dates(name, get_shifted_accounts()) | set(
                map(int, stale_counts[name] if fact_policy.restate else ())
            )
        fact_rows = FACT_BUILDERS[name](
            delta.records_on(name, date_keys) if delta else records, batch[_ACCOUNTS]
        )
        changes, stale_counts[name] = _merge_fact(
            batch, name, fact_rows, date_keys, fact_policy, stale_counts[name]
        )
        return changes

    def merge_table(name: str) -> Changes:
        if name == _ACCOUNTS:
            return merge_accounts()
        if name == "skipped_account_changes":
            return insert_missing(
                batch,
                name,
                get_account_changes().skipped.withColumn(
                    "batch_ts", timestamp_literal(batch_time)
                ),
            )
        if name in FACTS:
            merge_accounts()
            return merge_fact(name)
        return (upsert if name in _SCD1_DIMENSIONS else insert_missing)(
            batch, name, dimensions[name]
        )

    return map_concurrently(spark, only or WAREHOUSE_TABLES, merge_table)


def _merge_fact(
    batch: Batch,
    name: str,
    fact_rows: DataFrame,
    date_keys: set[int] | None,
    policy: FactPolicy,
    stale_counts: dict[str, int],
) -> tuple[Changes, dict[str, int]]:
    """Merge ``fact_rows`` for ``date_keys`` (all dates if None) and return the changes and updated stale row counts."""
    target_partitions = {
        key
        for key in (batch.partitions(name) if date_keys is None else date_keys)
        if key >= policy.first_date_key
    }
    if policy.since:
        # Spark pushes this predicate down through the aggregate and joins to the event scan.
        fact_rows = fact_rows.filter(f"date_key >= {policy.first_date_key}")
    existing_rows = batch.read(name, target_partitions)
    changes = (mirror if policy.restate else upsert)(
        batch, name, fact_rows, existing_rows
    )
    new_stale_counts = Counter(
        {
            int(key): count
            for key, count in stale_counts.items()
            if int(key) not in target_partitions
        }
    )
    if target_partitions and not policy.restate:
        new_stale_counts += Counter(
            dict(existing_rows.groupBy("date_key").count().collect())
        ) - changes.sizes(UPDATED, UNCHANGED)
    return changes, {str(key): count for key, count in new_stale_counts.items()}


def derive_warehouse(records: Tables, history: DataFrame) -> Tables:
    """Build the warehouse tables as lazy DataFrames without writing them, using the account history as is.

    Views and reports accept the result in place of a published snapshot, and Spark computes only what they use.
    """
    dimensions = build_dimensions(history.sparkSession, records)
    accounts = accounts_from_history(history)

    def derive_table(name: str) -> DataFrame:
        if name in FACTS:
            return FACT_BUILDERS[name](records, accounts)
        if name == _ACCOUNTS:
            return with_unassigned_provider(accounts)
        return (
            build_organization_dimension(history)
            if name == "dim_organization"
            else dimensions[name]
        )

    return LazyMapping(REPORTING_TABLES, derive_table)
