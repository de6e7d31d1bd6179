"""Prevent a late-arriving delivery from overwriting a newer one.

Stored rows do not track their source line, so the store keeps its latest delivery time as a high-water mark.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from tallyhouse.sources.layer import Batch, Snapshot

_LATEST_DELIVERY_KEY = "newest_delivery"


class LateDeliveryError(ValueError):
    """Raised when a delivery arrives after a newer one has been loaded."""


def record_deliveries(batch: Batch, timestamps: Collection[datetime]) -> None:
    """Update the high-water mark in ``batch`` from the delivery ``timestamps``, or raise ``LateDeliveryError``.

    Older deliveries are allowed only together with the latest loaded one, as in a rerun, so it still takes precedence.
    """
    latest = _get_latest_delivery_time(batch.previous)
    if timestamps and latest and min(timestamps) < latest and latest not in timestamps:
        raise LateDeliveryError(
            f"the delivery of {min(timestamps)} would overwrite that of {latest}, which is loaded"
        )
    if latest := max(timestamps, default=latest):
        batch.notes[_LATEST_DELIVERY_KEY] = latest.isoformat()


def _get_latest_delivery_time(store: Snapshot) -> datetime | None:
    """Return the latest recorded delivery time, skipping versions not published by a load, such as retries."""
    timestamp = store.notes.get(_LATEST_DELIVERY_KEY)
    if not timestamp and store.version > 1:
        history = (
            store.layer.snapshot(version).notes
            for version in reversed(store.layer.versions())
        )
        timestamp = next(
            (
                notes[_LATEST_DELIVERY_KEY]
                for notes in history
                if _LATEST_DELIVERY_KEY in notes
            ),
            None,
        )
    return datetime.fromisoformat(timestamp) if timestamp else None
