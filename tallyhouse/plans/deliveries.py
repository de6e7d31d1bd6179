"""Load a backlog of deliveries, publishing one store version per delivery.

A delivery's journal entry is committed in the same version as its rows. A delivery is therefore marked
complete if and only if its data is visible, so a restart never skips or reprocesses one.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lazy import Tables
from tallyhouse.model.store import OPERATIONAL_TABLES
from tallyhouse.model.table import COUNT, TEXT, TIME, Table
from tallyhouse.operators.merge import INSERTED, UPDATED
from tallyhouse.operators.rows import row_counts
from tallyhouse.sources.layer import Batch, Guard, Layer
from tallyhouse.store.load import merge_feeds, open_store
from tallyhouse.store.precedence import LateDeliveryError
from tallyhouse.store.records import normalise_records

_JOURNAL = Table(
    "journal",
    dict(
        batch_ts=TIME, table_name=TEXT, inserted=COUNT, updated=COUNT, row_count=COUNT
    ),
)


def catch_up(
    spark: SparkSession,
    deliveries: Mapping[datetime, Tables],
    store_dir: str,
    *,
    initial_records: Tables | None = None,
    guard: Guard | None = None,
) -> list[datetime]:
    """Load unprocessed deliveries in chronological order and return their timestamps.

    Each delivery is validated against the store state after the previous one, so a line whose parent
    arrives in a later delivery is rejected and quarantined for retry. Raises ``LateDeliveryError``
    without loading anything if a pending delivery is older than one already loaded.
    """
    store = open_store(spark, store_dir, guard)
    initial_tables = (
        None if initial_records is None else normalise_records(initial_records)
    )
    processed = _read_journal_entries(store).keys()
    pending = sorted(deliveries.keys() - processed)
    if pending and processed and pending[0] < max(processed):
        raise LateDeliveryError(
            f"the delivery of {pending[0]} would overwrite that of {max(processed)}, which is loaded"
        )
    for batch_ts in pending:
        batch = store.begin(initial_tables)
        previous_row_counts = _get_previous_row_counts(batch)
        merged = merge_feeds(batch, deliveries[batch_ts])
        counts = {
            name: {
                "inserted": changes.counts[INSERTED],
                "updated": changes.counts[UPDATED],
                "row_count": previous_row_counts[name] + changes.counts[INSERTED],
            }
            for name, changes in merged.changes.items()
        }
        merged.publish(delivery=batch_ts.isoformat(), counts=counts)
    return pending


def read_delivery_journal(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return inserted and updated key counts and the resulting row count per completed delivery and table."""
    entries = [
        (batch_ts, name, counts["inserted"], counts["updated"], counts["row_count"])
        for batch_ts, counts_by_table in _read_journal_entries(
            open_store(spark, store_dir)
        ).items()
        for name, counts in counts_by_table.items()
    ]
    return _JOURNAL.of(spark, entries)


def _read_journal_entries(store: Layer) -> dict[datetime, dict[str, dict[str, int]]]:
    version_notes = (store.snapshot(version).notes for version in store.versions())
    return {
        datetime.fromisoformat(notes["delivery"]): notes["counts"]
        for notes in version_notes
        if "delivery" in notes
    }


def _get_previous_row_counts(batch: Batch) -> dict[str, int]:
    """Return row counts, reusing the previous journal entry if present so tables are counted once per backlog."""
    if "counts" in batch.previous.notes:
        return {
            name: counts["row_count"]
            for name, counts in batch.previous.notes["counts"].items()
        }
    return dict(row_counts(batch, OPERATIONAL_TABLES).collect())
