"""Fault-injection guards that abort a load to test its recovery."""

from __future__ import annotations

import threading
from collections.abc import Collection

from tallyhouse.sources.layer import PUBLISH, Batch, Guard


class RunStopped(RuntimeError):
    """Raised when a guard aborts a run before it publishes."""


def stop_after(
    max_writes: int, table_names: Collection[str], version: int | None = None
) -> Guard:
    """Return a guard that allows ``max_writes`` writes to ``table_names`` and raises on any more, or on publish.

    If ``version`` is given, batches for other versions are unaffected.
    """
    permits = threading.Semaphore(max_writes)

    def guard(batch: Batch, step: str) -> None:
        if version not in (None, batch.version):
            return
        if step == PUBLISH or (
            step in table_names and not permits.acquire(blocking=False)
        ):
            raise RunStopped(f"stopped before step {step} of version {batch.version}")

    return guard
