"""A persistent mapping from the natural keys of users, nodes, tasks and jobs to their surrogate ids.

The key map is a store table and shares its id counters with the loads. A load that later accepts
a mapped key uses the id reserved here, so the two stay consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.lazy import LazyMapping, Tables
from tallyhouse.model.entities import PARENT_ENTITIES, Entity
from tallyhouse.model.store import KEY_DEFINITIONS, KEY_MAP, STORE_TABLES
from tallyhouse.operators.ids import assign_ids
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.rows import require_unique, union_all
from tallyhouse.store.load import open_store
from tallyhouse.store.numbering import advance_id_counters, init_id_counters
from tallyhouse.store.records import RECORD_OF_TABLE, normalise_records


def extend_key_map(
    spark: SparkSession, records: Tables, feeds: Tables, store_dir: str
) -> DataFrame:
    """Upsert the keys from ``feeds`` and the store under ``store_dir`` into its key map, and return the map.

    ``records`` is the fallback for tables that the store does not have yet. Stored keys keep their ids and
    other keys get unused ones; mapped ids never change. Nothing is published if two keys of the same
    entity would share an id.
    """
    batch = open_store(spark, store_dir).begin()
    initial = normalise_records(records)
    available = [
        name
        for name in STORE_TABLES
        if name in batch.contents or RECORD_OF_TABLE.get(name) in records
    ]
    tables = LazyMapping(
        available, lambda name: batch[name] if name in batch.contents else initial[name]
    )
    counters = init_id_counters(
        tables,
        [entity.name for entity in PARENT_ENTITIES],
        batch.previous.notes.get("next_ids"),
    )

    def build_entity_key_map(entity: Entity) -> DataFrame:
        name, (key,) = entity.name, entity.key
        stored_df = tables[name].selectExpr(
            f"{key} AS natural_key",
            f"{KEY_DEFINITIONS[name].column} AS id",
            "true AS stored",
        )
        mapped_df = (
            batch[KEY_MAP.name]
            .filter(f"entity = '{name}'")
            .selectExpr("natural_key", "surrogate_id", "false")
        )
        feed_df = (
            feeds[entity.feed]
            .filter(f"{key} IS NOT NULL")
            .selectExpr(f"trim({key})", "bigint(NULL)", "false")
        )
        grouped = (
            stored_df.union(mapped_df)
            .union(feed_df)
            .groupBy(F.lit(name).alias("entity"), "natural_key")
        )
        keys_df = grouped.agg(
            F.expr("max(if(stored, id, NULL)) AS stored_id"),
            F.expr("max(id) AS surrogate_id"),
        )
        return assign_ids(keys_df, "surrogate_id", ["natural_key"], counters[name])

    upsert(batch, KEY_MAP.name, union_all(map(build_entity_key_map, PARENT_ENTITIES)))
    key_map_df = batch[KEY_MAP.name]
    require_unique(key_map_df, ["entity", "surrogate_id"])
    batch.publish(
        next_ids=advance_id_counters(
            counters,
            key_map_df.filter("stored_id IS NULL").select("entity", "surrogate_id"),
        )
    )
    return key_map_df
