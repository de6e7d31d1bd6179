"""Export the five extracts from a consistent store snapshot while loads continue."""

from __future__ import annotations

from tallyhouse.sources.layer import Snapshot, publish_tables
from tallyhouse.store.records import denormalise_tables
from tallyhouse.warehouse.extracts import EXTRACTS


def export_extracts(store: Snapshot, output_dir: str) -> Snapshot:
    """Publish all extracts of a store snapshot together and record its ``store_version``.

    Published versions are immutable, so a job is never exported without its task and loads are not blocked.
    """
    records = denormalise_tables(store)
    extracts = {name: extract(records) for name, extract in EXTRACTS.items()}
    return publish_tables(
        store.layer.spark, output_dir, extracts, store_version=store.version
    )
