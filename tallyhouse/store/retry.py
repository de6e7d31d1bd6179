"""Reprocess quarantined lines whose parent has since arrived, without overwriting newer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import json_to_row
from tallyhouse.lazy import LazyMapping, map_concurrently
from tallyhouse.model.entities import Entity, get_feed_entities, build_entity_case_sql
from tallyhouse.model.feeds import ARRIVAL_KEY, FEEDS
from tallyhouse.model.store import CLAIMS, OPERATIONAL_TABLES, QUARANTINE
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.rows import union_all
from tallyhouse.session import materialize
from tallyhouse.sources.layer import Batch
from tallyhouse.store.intake import StagedBatch
from tallyhouse.store.load import (
    CHILD_FEEDS,
    merge_table,
    record_superseding_lines,
    open_store,
    stored_tables,
)
from tallyhouse.store.screening import IS_PENDING, claims, build_quarantine_rows


class _RetryBatch(StagedBatch):
    """Pending quarantined lines staged as feeds. A retried line writes only the parts no later line has superseded."""

    def __init__(self, batch: Batch) -> None:
        pending_df = batch.before(QUARANTINE.name).filter(IS_PENDING)

        def parse_pending_lines(feed: str) -> DataFrame:
            parsed_line = json_to_row("line", FEEDS[feed].schema).alias("line")
            return (
                pending_df.filter(f"feed = '{feed}'")
                .select(parsed_line)
                .select("line.*")
            )

        super().__init__(
            LazyMapping(FEEDS, parse_pending_lines),
            stored_tables(batch),
            batch.previous.notes.get("next_ids"),
        )
        self._earlier_claims = batch.before(CLAIMS.name)
        self.lost = LazyMapping(FEEDS, self._lost_parts)

    def _lost_parts(self, feed: str) -> DataFrame:
        claims_df = claims(feed, self.screened[feed])
        latest_df = (
            claims_df.unionByName(self._earlier_claims)
            .groupBy("key", "part")
            .agg(F.max(F.struct(*ARRIVAL_KEY)).alias("last"))
        )
        superseded_df = lookup(claims_df, latest_df, ["key", "part"]).filter(
            F.struct(*ARRIVAL_KEY) < F.col("last")
        )
        return materialize(
            superseded_df.groupBy(*ARRIVAL_KEY).agg(F.collect_set("part").alias("lost"))
        )

    def _accepted(self, *entities: Entity) -> DataFrame:
        accepted_df = (
            super()
            ._accepted(*entities)
            .join(self.lost[entities[0].feed], list(ARRIVAL_KEY), "left")
        )
        remaining_df = accepted_df.withColumn(
            "parts", F.expr("coalesce(array_except(parts, lost), parts)")
        )
        return remaining_df.filter("size(parts) > 0").drop("lost")

    def outcomes(self, feed: str) -> DataFrame:
        """Return the retry outcome of each pending line in a feed."""
        return (
            self.screened[feed]
            .join(self.lost[feed], list(ARRIVAL_KEY), "left")
            .selectExpr(
                f"'{feed}' AS feed",
                "line_id",
                "batch_ts",
                f"{build_entity_case_sql(get_feed_entities(feed), lambda entity: f'trim({entity.parent.column})')} AS parent_key",
                """CASE WHEN reason IS NOT NULL THEN 'waiting' WHEN array_contains(lost, route) THEN 'superseded'
                        ELSE 'applied' END AS outcome""",
            )
        )


def retry_pending_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Retry every line rejected for an unknown parent, and publish the tables and quarantine together.

    Parents are processed first, so loading a task unblocks its jobs and their events. Returns each line with
    its ``parent_key`` and ``outcome``: still 'waiting', 'superseded' by a later line with the same key, or 'applied'.
    A superseded job line still writes any result, validation or costs that no later line provides.
    """
    store = open_store(spark, store_dir)
    batch = Batch(store.published(), {})
    retry_batch = _RetryBatch(batch)

    def build_quarantine_updates(feed: str) -> DataFrame:
        resolved_df = (
            retry_batch.screened[feed]
            .filter("reason IS NULL")
            .selectExpr(f"'{feed}' AS feed", *ARRIVAL_KEY, "'line' AS scope")
        )
        return build_quarantine_rows(feed, retry_batch.screened[feed]).unionByName(
            resolved_df, allowMissingColumns=True
        )

    def write_table(name: str) -> None:
        if name == QUARANTINE.name:
            upsert(
                batch,
                name,
                union_all(map(build_quarantine_updates, CHILD_FEEDS)),
                delete_where="reason IS NULL",
            )
        elif name == CLAIMS.name:
            record_superseding_lines(batch, retry_batch)
        else:
            merge_table(batch, retry_batch, name)

    map_concurrently(
        spark, [*OPERATIONAL_TABLES, QUARANTINE.name, CLAIMS.name], write_table
    )
    batch.publish(next_ids=retry_batch.next_ids())
    return union_all(map(retry_batch.outcomes, CHILD_FEEDS))
