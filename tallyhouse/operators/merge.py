"""Incremental writes to a layer's tables, with change detection.

Each operator detects changes first and writes only those: new rows are appended, a partition is
rewritten only if one of its rows changed, and unchanged input is a no-op.
Incoming rows must have unique, non-null keys (see ``rows.get_latest_records`` and ``rows.require_unique``).

They are compared with the whole table unless the caller passes a subset as ``against``: selected partitions,
or the result of ``read_rows_for_keys``. The subset must contain every existing row with an incoming key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.table import WHOLE_TABLE_PARTITION, Table
from tallyhouse.operators.joins import (
    broadcast_by_row_count,
    broadcast_if_small,
    lookup,
)
from tallyhouse.session import materialize
from tallyhouse.sources.layer import Batch

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"

LARGE_TABLE_FILES = 200


@dataclass(frozen=True)
class Changes:
    """Result of a write to ``table``. ``rows`` holds the incoming rows, each labelled with its ``action``."""

    table: Table
    rows: DataFrame

    @cached_property
    def _tally(self) -> list[tuple[int, str, int]]:
        partition = self.table.partition or WHOLE_TABLE_PARTITION
        counts = (
            self.rows.selectExpr(f"{partition} AS part", "action")
            .groupBy("part", "action")
            .count()
        )
        return [tuple(row) for row in counts.collect()]

    @property
    def counts(self) -> Counter[str]:
        """Row counts by action."""
        counts: Counter[str] = Counter()
        for _, action, count in self._tally:
            counts[action] += count
        return counts

    def sizes(self, *actions: str) -> Counter[int]:
        """Count the rows with any of the given ``actions`` in each partition."""
        sizes: Counter[int] = Counter()
        for partition, action, count in self._tally:
            if action in actions:
                sizes[partition] += count
        return sizes

    def partitions(self, *actions: str) -> set[int]:
        """Return the partitions containing rows with any of the given ``actions``."""
        return set(self.sizes(*actions))

    def label(self, df: DataFrame, otherwise: str) -> DataFrame:
        """Add each key's ``action`` to ``df``, defaulting to ``otherwise`` for keys that were not in the write."""
        actions = self.rows.select(*self.table.key, "action")
        return df.join(actions, list(self.table.key), "left").fillna(
            {"action": otherwise}
        )


def classify_changes(table: Table, target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label incoming rows with their ``action`` using null-safe comparison. Existing keys keep their partition."""
    values = f"struct({', '.join(table.attributes)})"
    existing = target.selectExpr(
        *table.key,
        f"{values} AS _stored",
        f"{table.partition or WHOLE_TABLE_PARTITION} AS _partition",
    )
    action = f"if(_stored IS NULL, '{INSERTED}', if(_stored = {values}, '{UNCHANGED}', '{UPDATED}'))"
    columns = [
        f"coalesce(_partition, {name}) AS {name}" if name == table.partition else name
        for name in table.columns
    ]
    return (
        table.conform(incoming)
        .join(existing, list(table.key), "left")
        .selectExpr(*columns, f"{action} AS action")
    )


def upsert(
    batch: Batch,
    name: str,
    incoming: DataFrame,
    against: DataFrame | None = None,
    delete_where: str = "false",
    new: DataFrame | None = None,
) -> Changes:
    """Insert rows with new keys and update existing rows that have changed.

    An incoming row matching ``delete_where`` deletes its key instead; nothing else is deleted.
    ``new`` holds additional rows whose keys are known not to be in the table, so they skip change detection.
    """
    if batch.is_blank(name):
        df = incoming if new is None else incoming.unionByName(new)
        return _initial_load(batch, name, df.filter(f"NOT ({delete_where})"))
    table = batch.layer.tables[name]
    classified = classify_changes(
        table, _get_merge_target(batch, name, against), incoming
    )
    if new is not None:
        classified = classified.unionByName(
            table.conform(new).withColumn("action", F.lit(INSERTED))
        )
    action = F.expr(f"if({delete_where}, '{DELETED}', action)")
    changes = Changes(table, materialize(classified.withColumn("action", action)))
    to_rewrite = changes.partitions(UPDATED, DELETED)
    if to_rewrite or changes.counts[INSERTED]:
        key_cols, counts = list(table.key), changes.counts
        superseded = changes.rows.filter(
            f"action IN ('{UPDATED}', '{DELETED}')"
        ).selectExpr(*key_cols)
        superseded = broadcast_by_row_count(
            superseded, counts[UPDATED] + counts[DELETED]
        )
        unchanged = batch.read(name, to_rewrite).join(superseded, key_cols, "left_anti")
        changed = changes.rows.filter(f"action IN ('{INSERTED}', '{UPDATED}')")
        batch.write(
            name,
            changed,
            replacing=to_rewrite,
            keeping=unchanged,
            sizes=changes.sizes(INSERTED, UPDATED),
        )
    return changes


def upsert_aggregates(
    batch: Batch,
    name: str,
    partials: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    delete_where: str = "false",
) -> Changes:
    """Merge the partial aggregates in ``partials``, which may have duplicate keys, into the existing rows.

    ``combine`` reduces rows of the table to one per key. It is applied in stages, so it must be associative.
    """
    if batch.is_blank(name):
        return upsert(batch, name, combine(partials), delete_where=delete_where)
    table = batch.layer.tables[name]
    incoming = materialize(table.conform(combine(partials)))
    partitions = (
        collect_partition_values(incoming, table.partition)
        if table.partition in table.key
        else None
    )
    existing = read_rows_for_keys(batch, name, incoming.select(*table.key), partitions)
    return upsert(
        batch, name, combine(incoming.unionByName(existing)), existing, delete_where
    )


def mirror(
    batch: Batch, name: str, incoming: DataFrame, against: DataFrame | None = None
) -> Changes:
    """Like ``upsert``, but also delete keys missing from ``incoming``. ``against`` must be whole partitions."""
    if batch.is_blank(name):
        return _initial_load(batch, name, incoming)
    table = batch.layer.tables[name]
    target = _get_merge_target(batch, name, against)
    changes = Changes(table, materialize(classify_changes(table, target, incoming)))
    deleted = target.join(changes.rows, list(table.key), "left_anti").withColumn(
        "action", F.lit(DELETED)
    )
    to_rewrite = changes.partitions(INSERTED, UPDATED) | Changes(
        table, deleted
    ).partitions(DELETED)
    replace_partitions(
        batch,
        name,
        changes.rows,
        to_rewrite,
        changes.sizes(INSERTED, UPDATED, UNCHANGED),
    )
    return changes


def insert_missing(
    batch: Batch, name: str, incoming: DataFrame, against: DataFrame | None = None
) -> Changes:
    """Append incoming rows whose keys are not in the table. The returned changes contain only those rows."""
    if batch.is_blank(name):
        return _initial_load(batch, name, incoming)
    table = batch.layer.tables[name]
    target = _get_merge_target(batch, name, against)
    missing = materialize(
        table.conform(incoming).join(target, list(table.key), "left_anti")
    )
    if not missing.isEmpty():
        batch.write(name, missing)
    return Changes(table, missing.withColumn("action", F.lit(INSERTED)))


def replace_partitions(
    batch: Batch,
    name: str,
    df: DataFrame,
    partitions: Collection[int],
    sizes: Mapping[int, int] | None = None,
) -> None:
    """Overwrite only the given ``partitions`` with their rows from ``df``, emptying any that have no rows there."""
    if partitions:
        batch.write(
            name,
            df.filter(batch.layer.tables[name].among(partitions)),
            replacing=partitions,
            sizes=sizes,
        )


def read_rows_for_keys(
    batch: Batch, name: str, keys: DataFrame, partitions: Collection[int] | None = None
) -> DataFrame:
    """Read the table rows that match the distinct ``keys``, optionally limited to ``partitions``.

    For a large table, the keys are measured and broadcast if small, so the table is scanned without a shuffle.
    """
    existing = batch.read(name, partitions)
    is_large = len(existing.inputFiles()) >= LARGE_TABLE_FILES
    return lookup(
        existing,
        broadcast_if_small(keys) if is_large else keys,
        keys.columns,
        "left_semi",
    )


def collect_partition_values(df: DataFrame, column: str) -> set[int]:
    """Collect the distinct values of a date or month key, whose cardinality is bounded by the calendar."""
    return {row[0] for row in df.select(column).distinct().collect()}


def _get_merge_target(batch: Batch, name: str, against: DataFrame | None) -> DataFrame:
    return batch[name] if against is None else against


def _initial_load(batch: Batch, name: str, incoming: DataFrame) -> Changes:
    batch.write(name, incoming)
    return Changes(
        batch.layer.tables[name], batch[name].withColumn("action", F.lit(INSERTED))
    )
