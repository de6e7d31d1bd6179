"""Detect which fact date partitions may be affected by store changes since the last warehouse load.

Two store versions share most of their directories. Only the unshared ones are compared, using just the
columns a fact depends on. The changed keys are then used to filter scans of the large tables.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.functions.times import date_key
from tallyhouse.functions.workloads import CONFIGURATION_COLUMNS
from tallyhouse.lazy import Tables, run_concurrently
from tallyhouse.model.store import LEDGER_TABLES, OPERATIONAL_TABLES
from tallyhouse.operators.as_of import VersionedRows
from tallyhouse.operators.joins import broadcast_if_small, apply_bloom_filter
from tallyhouse.operators.merge import collect_partition_values
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.layer import Snapshot
from tallyhouse.store.records import denormalise_tables
from tallyhouse.warehouse.extracts import job_event_time


@dataclass(frozen=True)
class StoreDelta:
    """Changes between the store snapshot used by the last warehouse load and the current snapshot."""

    before: Snapshot
    after: Snapshot

    @classmethod
    def since(
        cls, watermark: Mapping[str, Any] | None, store: Snapshot
    ) -> StoreDelta | None:
        """Return the delta since ``watermark``, or None if it matches no fully readable version of this store."""
        if not watermark or watermark["version"] > store.version:
            return None
        before = store.layer.snapshot(watermark["version"])
        return (
            cls(before, store)
            if before.mark == watermark and before.without(store).is_readable()
            else None
        )

    def shifted_accounts(
        self, previous_accounts_df: DataFrame, accounts_df: DataFrame
    ) -> VersionedRows:
        """Return the time intervals, per ``user_id``, in which the two histories have different effective versions."""

        def get_validity_intervals(
            store: Snapshot, history_df: DataFrame, prefix: str
        ) -> DataFrame:
            return history_df.join(
                store["users"].withColumnRenamed("email", "user_nk"), "user_nk"
            ).selectExpr(
                "user_sk",
                "user_id",
                f"effective_from AS {prefix}_from",
                f"effective_to AS {prefix}_to",
            )

        old_df = get_validity_intervals(self.before, previous_accounts_df, "old")
        new_df = get_validity_intervals(self.after, accounts_df, "new")
        # A version missing from one history is treated as an empty interval on that side.
        intervals_df = old_df.join(new_df, ["user_sk", "user_id"], "full").selectExpr(
            "user_id",
            "stack(2, old_from, new_from, coalesce(old_to, new_from), coalesce(new_to, old_from)) AS (one, other)",
        )
        intervals_df = intervals_df.filter("one != other").selectExpr(
            "user_id",
            "least(one, other) AS effective_from",
            "greatest(one, other) AS effective_to",
        )
        return VersionedRows.of(broadcast_if_small(intervals_df), "user_id")

    def touched_dates(
        self, fact_name: str, changed_intervals: VersionedRows
    ) -> set[int]:
        """Return the date keys on which a fact may have changed, given the result of ``shifted_accounts``."""
        change_detectors = {
            "fact_task_daily": (self._touched_tasks, "created_at"),
            "fact_job_execution_daily": (self._touched_jobs, job_event_time()),
            "fact_finance_daily": (self._touched_entries, "created_at"),
        }
        detect_changes, event_time = change_detectors[fact_name]
        return collect_partition_values(
            union_all(
                df.select(date_key(event_time).alias("day"))
                for df in detect_changes(changed_intervals)
            ),
            "day",
        )

    def records_on(self, fact_name: str, date_keys: Collection[int]) -> Tables:
        """Return a fact's source records for ``date_keys``, filtering out metrics for jobs on other dates."""
        store = self.after
        if fact_name == "fact_finance_daily":
            filtered_tables = {
                name: store[name].filter(date_key("created_at").isin(list(date_keys)))
                for name in LEDGER_TABLES
            }
        elif fact_name == "fact_task_daily":
            tasks_df = store["tasks"].filter(
                date_key("created_at").isin(list(date_keys))
            )
            filtered_tables = {
                "tasks": tasks_df,
                **self._among(tasks_df.select("task_id"), "task_configs", "jobs"),
            }
        else:
            jobs_df = store["jobs"].filter(
                date_key(job_event_time()).isin(list(date_keys))
            )
            filtered_tables = {
                "jobs": jobs_df,
                **self._among(
                    jobs_df.select("job_id"), "validations", "job_costs", "job_metrics"
                ),
                **self._among(jobs_df.select("task_id"), "tasks", "task_configs"),
            }
        return denormalise_tables(ChainMap(filtered_tables, store))

    def _touched_tasks(self, changed_intervals: VersionedRows) -> list[DataFrame]:
        child_changes = [
            self._changed("task_configs"),
            self._changed("jobs", "task_id"),
        ]
        tasks_in_intervals_df = changed_intervals.join(
            self.after["tasks"], "created_at"
        )
        return [
            self._changed("tasks"),
            self._with("tasks", "task_id", child_changes),
            tasks_in_intervals_df,
        ]

    def _touched_jobs(self, changed_intervals: VersionedRows) -> list[DataFrame]:
        def find_jobs_in_intervals(
            parent_table: str, join_key: str, user_column: str
        ) -> DataFrame:
            parents_df = (
                self.after[parent_table]
                .selectExpr(join_key, f"{user_column} AS user_id")
                .join(changed_intervals.rows, "user_id", "left_semi")
            )
            jobs_df = self.after["jobs"].join(broadcast_if_small(parents_df), join_key)
            return changed_intervals.join(
                jobs_df.withColumn("event_ts", job_event_time()), "event_ts"
            )

        child_changes = [
            self._changed(name) for name in ("validations", "job_costs", "job_metrics")
        ]
        task_changes = [
            self._changed("tasks", "user_id"),
            self._changed("task_configs", *CONFIGURATION_COLUMNS),
        ]
        return run_concurrently(
            self.after.layer.spark,
            lambda: self._changed("jobs"),
            lambda: self._with("jobs", "job_id", child_changes),
            lambda: self._with("jobs", "task_id", task_changes),
            lambda: self._with(
                "jobs", "node_id", [self._changed("nodes", "provider_user_id")]
            ),
            lambda: find_jobs_in_intervals("tasks", "task_id", "user_id"),
            lambda: find_jobs_in_intervals("nodes", "node_id", "provider_user_id"),
        )

    def _touched_entries(self, changed_intervals: VersionedRows) -> list[DataFrame]:
        entries_in_intervals = (
            changed_intervals.join(self.after[name], "created_at")
            for name in LEDGER_TABLES
        )
        return [*map(self._changed, LEDGER_TABLES), *entries_in_intervals]

    def _changed(self, table_name: str, *columns: str) -> DataFrame:
        """Return the old and new versions of rows that differ in ``columns`` (all attributes by default)."""
        table = OPERATIONAL_TABLES[table_name]
        removed = self.before.without(self.after)
        added = self.after.without(self.before)
        compare_columns = [*table.key, *(columns or table.attributes)]
        rewritten_partitions = removed.partitions(table_name)
        diff_df = (
            removed[table_name]
            .union(added.read(table_name, rewritten_partitions))
            .groupBy(*compare_columns)
            .count()
            .filter("count != 2")
        )
        # Keys never move between partitions, so rows in partitions that were only appended to need no comparison.
        return diff_df.drop("count").union(
            added.read(
                table_name, added.partitions(table_name) - rewritten_partitions
            ).select(*compare_columns)
        )

    def _with(
        self, table_name: str, join_key: str, changes: list[DataFrame]
    ) -> DataFrame:
        keys_df = union_all(df.select(join_key) for df in changes).distinct()
        return self.after[table_name].join(
            broadcast_if_small(keys_df), join_key, "left_semi"
        )

    def _among(self, keys_df: DataFrame, *table_names: str) -> dict[str, DataFrame]:
        """Prefilter each table with a Bloom filter on ``keys_df``. Downstream fact joins drop false positives."""
        return {
            name: apply_bloom_filter(self.after[name], keys_df) for name in table_names
        }
