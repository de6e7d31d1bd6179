"""Preview the result of loading feeds into exported records, without writing to a store."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyhouse.lazy import LazyMapping, Tables
from tallyhouse.model.entities import ENTITIES, Entity
from tallyhouse.model.store import OPERATIONAL_TABLES
from tallyhouse.operators.merge import UNCHANGED, classify_changes
from tallyhouse.store.intake import StagedBatch
from tallyhouse.store.records import denormalise_tables, normalise_records


class Preview:
    """A load preview whose ``records`` attribute lazily merges ``feeds`` into the input records.

    ``scope`` limits processing to the given entities and the parents they require.
    """

    def __init__(
        self, feeds: Tables, records: Tables, scope: Iterable[Entity] = ENTITIES
    ) -> None:
        self._stored = normalise_records(records)
        self._intake = StagedBatch(feeds, self._stored, scope=scope)
        self.records = denormalise_tables(
            ChainMap(LazyMapping(OPERATIONAL_TABLES, self._merged), self._stored)
        )

    def changed_rows(self, table_name: str) -> DataFrame:
        """Return the rows that the load would insert or update in a store table."""
        changes_df = classify_changes(
            OPERATIONAL_TABLES[table_name],
            self._stored[table_name],
            self._intake.rows_for(table_name),
        )
        return changes_df.filter(f"action != '{UNCHANGED}'")

    def _merged(self, table_name: str) -> DataFrame:
        incoming_df = self._intake.rows_for(table_name)
        join_keys = list(OPERATIONAL_TABLES[table_name].key)
        return incoming_df.unionByName(
            self._stored[table_name].join(incoming_df, join_keys, "left_anti")
        )
