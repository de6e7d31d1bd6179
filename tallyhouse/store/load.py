"""Open the store and merge one batch of feeds into it."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import date_key
from tallyhouse.lazy import LazyMapping, Tables, map_concurrently, run_concurrently
from tallyhouse.model.codes import LOOKUPS
from tallyhouse.model.entities import JOBS, LOGS, METRICS, NODES, USERS
from tallyhouse.model.feeds import ARRIVAL_KEY, FEEDS
from tallyhouse.model.store import (
    CLAIMS,
    KEY_MAP,
    OPERATIONAL_TABLES,
    QUARANTINE,
    STORE_TABLES,
)
from tallyhouse.operators.joins import (
    lookup,
    apply_bloom_filter,
    apply_bloom_filter_if_large,
)
from tallyhouse.operators.merge import (
    Changes,
    insert_missing,
    collect_partition_values,
    upsert,
)
from tallyhouse.operators.rows import get_latest_records, union_all
from tallyhouse.sources.csv_feeds import damage_blamed_on
from tallyhouse.sources.data_folder import read_records, require_export
from tallyhouse.sources.deliveries import delivery_times
from tallyhouse.sources.layer import Batch, Guard, Layer, Snapshot
from tallyhouse.store.intake import ENTITY_OF_TABLE, StagedBatch
from tallyhouse.store.precedence import record_deliveries
from tallyhouse.store.records import denormalise_tables
from tallyhouse.store.screening import (
    IS_PENDING,
    accepted,
    claims,
    build_quarantine_rows,
    get_pending_keys,
)

# The feeds whose lines reference a parent record.
CHILD_FEEDS = [feed for feed in FEEDS if feed != USERS.feed]


def open_store(
    spark: SparkSession, store_dir: str, guard: Guard | None = None
) -> Layer:
    """Open the store under ``store_dir``, which need not exist yet."""
    return Layer(spark, store_dir, STORE_TABLES, guard)


def read_store(spark: SparkSession, path: str) -> Tables:
    """Read the records of the latest store version under ``path``, falling back to an export at that path.

    All records come from the same snapshot, even if a load publishes a new version while they are read.
    """
    return get_store_records(open_store(spark, path).snapshot())


def get_store_records(store: Snapshot) -> Tables:
    """The records of a version of the store, or of the export in its folder if nothing is published there."""
    if store.version:
        return denormalise_tables(store)
    spark = store.layer.spark
    path = store.layer.folder.path
    require_export(spark, path, "a published store")
    return read_records(spark, path)


@dataclass(frozen=True)
class MergedFeeds:
    """A load that is written but not yet published, with the ``changes`` to each table."""

    batch: Batch
    changes: dict[str, Changes]
    known_ids: Tables
    next_ids: dict[str, int]

    def publish(self, **notes: Any) -> Snapshot:
        """Publish all tables atomically and save the id counters for the next load."""
        return self.batch.publish(next_ids=self.next_ids, **notes)


def merge_feeds(
    batch: Batch,
    feeds: Tables,
    only: Collection[str] | None = None,
    ordered: bool = True,
) -> MergedFeeds:
    """Validate the feeds, quarantine invalid lines and upsert the rest into the store's tables.

    Tables are processed concurrently; each waits only for its parents' ids. A full load also seeds missing
    lookup tables. A trial load, which should not be published, writes the tables in ``only`` and quarantines
    lines from their feeds alone; listing just the quarantine table validates all feeds and merges none.

    A full load scans all feeds first. Before shuffling or writing any line, it raises ``FeedError`` on a
    malformed record, or ``LateDeliveryError`` if its lines would overwrite those of a newer delivery.
    """
    spark = batch.layer.spark
    if not only:
        _register_deliveries(batch, feeds)
    tables = [name for name in OPERATIONAL_TABLES if only is None or name in only]
    entities = list(
        dict.fromkeys(ENTITY_OF_TABLE[name] for name in tables or OPERATIONAL_TABLES)
    )
    feed_names = dict.fromkeys(entity.feed for entity in entities)
    scope = [*entities, NODES] if "jobs" in tables else entities
    staged = StagedBatch(
        feeds,
        stored_tables(batch),
        batch.previous.notes.get("next_ids"),
        scope,
        ordered,
    )

    def write_table(name: str) -> Changes:
        if name in LOOKUPS:
            return seed_lookup(batch, name)
        if name == QUARANTINE.name:
            rejected_by_feed = {
                feed: build_quarantine_rows(feed, staged.screened[feed])
                for feed in feed_names
            }
            return _append_new(batch, staged, name, rejected_by_feed)
        return (
            record_superseding_lines(batch, staged)
            if name == CLAIMS.name
            else merge_table(batch, staged, name)
        )

    auxiliary_tables = (
        []
        if only
        else [CLAIMS.name, *(name for name in LOOKUPS if batch.is_blank(name))]
    )
    targets = [*tables, QUARANTINE.name, *auxiliary_tables]
    next_ids, changes = run_concurrently(
        spark, staged.next_ids, lambda: map_concurrently(spark, targets, write_table)
    )
    return MergedFeeds(
        batch, {name: changes[name] for name in tables}, staged.known_ids, next_ids
    )


def _register_deliveries(batch: Batch, feeds: Tables) -> None:
    """Record the delivery timestamps. Scanning for them also parses every field of a CSV feed."""

    def get_delivery_times(feed: str) -> list[datetime]:
        with damage_blamed_on(feed):
            return delivery_times({feed: feeds[feed].dropna(subset="batch_ts")})

    record_deliveries(
        batch,
        set().union(
            *map_concurrently(batch.layer.spark, FEEDS, get_delivery_times).values()
        ),
    )


def stored_tables(batch: Batch) -> Tables:
    """Return the store's tables as of the start of ``batch``, omitting the key map if there is none."""
    return LazyMapping(
        [
            name
            for name in STORE_TABLES
            if name != KEY_MAP.name or not batch.is_blank(name)
        ],
        batch.before,
    )


def seed_lookup(batch: Batch, name: str) -> Changes:
    """Insert any missing codes into a lookup table."""
    return insert_missing(
        batch, name, STORE_TABLES[name].of(batch.layer.spark, LOOKUPS[name].items())
    )


def merge_table(batch: Batch, staged: StagedBatch, name: str) -> Changes:
    """Upsert one operational table. Only records with existing keys are shuffled for the join with stored rows."""
    if ENTITY_OF_TABLE[name] in (METRICS, LOGS):
        return _merge_job_events(batch, staged, name)
    updates_df = staged.rows_for(name, is_new=False)
    keys_df = updates_df.select(*STORE_TABLES[name].key)
    stored_df = _find_merge_candidates(
        staged, batch.read(name), keys_df, keys_df, ENTITY_OF_TABLE[name].feed
    )
    if name == "jobs":
        stored_df = _with_known_nodes_only(batch, staged, stored_df)
    return upsert(
        batch, name, updates_df, stored_df, new=staged.rows_for(name, is_new=True)
    )


def _merge_job_events(batch: Batch, staged: StagedBatch, name: str) -> Changes:
    entity = ENTITY_OF_TABLE[name]
    events_df = staged.rows_for(name)
    days = None
    lines_df = accepted(staged.screened[entity.feed], entity)
    if entity is METRICS:
        # A sample's key determines its day partition, so the scan of the largest table can be pruned to these days.
        days = collect_partition_values(
            lines_df.select(date_key("event_timestamp").alias("day")), "day"
        )
    keys_df = events_df.select(*STORE_TABLES[name].key)
    job_ids_df = lines_df.selectExpr("parent_id AS job_id")
    return upsert(
        batch,
        name,
        events_df,
        _find_merge_candidates(
            staged, batch.read(name, days), keys_df, job_ids_df, entity.feed
        ),
    )


def _find_merge_candidates(
    staged: StagedBatch,
    stored_df: DataFrame,
    keys_df: DataFrame,
    ids_df: DataFrame,
    feed: str,
) -> DataFrame:
    """Prefilter ``stored_df`` by ``keys_df`` for a small feed, or by the record ids in ``ids_df`` for a large one."""
    filtered_df = staged.narrow(stored_df, keys_df, feed)
    return (
        apply_bloom_filter_if_large(stored_df, ids_df)
        if filtered_df is stored_df
        else filtered_df
    )


def _with_known_nodes_only(
    batch: Batch, staged: StagedBatch, jobs_df: DataFrame
) -> DataFrame:
    """Null out dangling node ids for comparison. A feed cannot express them, so they must not trigger an update."""
    nodes_df = staged.narrow(
        batch.before("nodes").select("node_id"), jobs_df.select("node_id"), JOBS.feed
    )
    joined_df = lookup(
        jobs_df, nodes_df.selectExpr("node_id", "true AS node_known"), "node_id", "left"
    )
    return joined_df.withColumn("node_id", F.expr("if(node_known, node_id, NULL)"))


def record_superseding_lines(batch: Batch, staged: StagedBatch) -> Changes:
    """Record the accepted lines that a retry of a pending line with the same key must not overwrite."""
    pending_df = batch.before(QUARANTINE.name).filter(IS_PENDING)

    def find_superseding_lines(feed: str) -> DataFrame:
        validated_df = staged.screened[feed]
        claims_df = claims(feed, validated_df)
        prior_keys_df = pending_df.filter(f"feed = '{feed}'").select("key")
        keys_df = staged.narrow(prior_keys_df, claims_df.select("key"), feed).union(
            get_pending_keys(feed, validated_df)
        )
        return get_latest_records(
            apply_bloom_filter(claims_df, keys_df), ["key", "part"], ARRIVAL_KEY
        ).join(keys_df.distinct(), "key", "left_semi")

    return _append_new(
        batch,
        staged,
        CLAIMS.name,
        map_concurrently(batch.layer.spark, CHILD_FEEDS, find_superseding_lines),
    )


def _append_new(
    batch: Batch, staged: StagedBatch, name: str, rows_by_feed: Tables
) -> Changes:
    """Idempotently append rows about feed lines, skipping any inserted by an earlier run over the same lines."""
    df = union_all(rows_by_feed.values())
    return insert_missing(
        batch,
        name,
        df,
        staged.narrow(batch.before(name), df.select(*ARRIVAL_KEY), *rows_by_feed),
    )
