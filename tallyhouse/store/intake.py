"""Stage one batch of feeds as the rows to merge into each store table.

Lines are deduplicated to the latest accepted one per key. A line's parent may be stored or accepted in the
same batch, so entities are resolved in dependency order: users, nodes and tasks, jobs, then job events.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null
from tallyhouse.lazy import LazyMapping, Tables, memoize
from tallyhouse.model.entities import (
    ENTITIES,
    JOBS,
    LOGS,
    METRICS,
    NODES,
    PARENT_ENTITIES,
    PAYOUTS,
    TASKS,
    TRANSACTIONS,
    USERS,
    Entity,
    get_feed_entities,
    with_ancestors,
)
from tallyhouse.model.feeds import ARRIVAL_KEY, FEEDS, USAGE_COLUMNS
from tallyhouse.model.store import (
    DETAIL_TABLES,
    KEY_DEFINITIONS,
    KEY_MAP,
    OPERATIONAL_TABLES,
)
from tallyhouse.operators.ids import assign_ids
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.rows import last_where, get_latest_records, union_all
from tallyhouse.session import materialize
from tallyhouse.sources.csv_feeds import damage_blamed_on
from tallyhouse.sources.layer import save_table
from tallyhouse.store.numbering import advance_id_counters, init_id_counters
from tallyhouse.store.records import (
    RECORD_OF_TABLE,
    denormalise_tables,
    extract_table_rows,
)
from tallyhouse.store.screening import accepted, validate_lines

ENTITY_OF_TABLE = {
    **{
        table: entity
        for entity in PARENT_ENTITIES
        for table in (entity.name, *DETAIL_TABLES[entity.name])
    },
    "job_metrics": METRICS,
    "job_logs": LOGS,
    "transactions": TRANSACTIONS,
    "payouts": PAYOUTS,
}


class StagedBatch:
    """One batch of feeds, validated against the ``stored`` tables.

    Each step is evaluated lazily and only once, so tables may be requested in any order and from
    multiple threads. ``next_ids`` holds the previous load's id counter for each record type.
    ``scope`` limits processing to the given entities and their ancestors. If the lines are not
    ``ordered``, no line is selected for a key whose lines conflict.

    ``screened`` holds the validated lines by feed, and ``known_ids`` the natural key and id of every
    stored or accepted record by record type.
    """

    def __init__(
        self,
        feeds: Tables,
        stored: Tables,
        next_ids: Mapping[str, int] | None = None,
        scope: Iterable[Entity] = ENTITIES,
        ordered: bool = True,
    ) -> None:
        self._feeds = feeds
        self._stored = stored
        self._scope = with_ancestors(scope)
        record_types = {
            RECORD_OF_TABLE.get(table)
            for table, entity in ENTITY_OF_TABLE.items()
            if entity in self._scope
        }
        self._ordered = ordered
        self._numbered_records = [
            record_type
            for record_type in KEY_DEFINITIONS
            if record_type in record_types
        ]
        scoped_tables = LazyMapping(
            [table for table in stored if RECORD_OF_TABLE.get(table) in record_types],
            stored.get,
        )
        self._first_ids = memoize(
            lambda: init_id_counters(scoped_tables, self._numbered_records, next_ids)
        )
        self._winners = LazyMapping.of(
            {
                "users": self._users,
                "nodes": self._nodes,
                "tasks": self._tasks,
                "jobs": self._jobs,
                "ledger": self._ledger,
                "metrics": self._metrics,
            }
        )
        self.screened = LazyMapping(FEEDS, self._screen)
        self.known_ids = LazyMapping(
            KEY_DEFINITIONS,
            lambda record_type: self._with_new_ids(
                record_type, _stored_ids(stored, record_type)
            ),
        )

    def rows_for(self, table: str, is_new: bool | None = None) -> DataFrame:
        """Return the deduplicated rows for one store table, with natural keys resolved to ids.

        For records with their own surrogate ids, ``is_new`` selects only new (True) or existing (False) records.
        """
        if table == "job_logs":
            return extract_table_rows(table, self._logs())
        latest_df = self._winners[RECORD_OF_TABLE[table]]
        if is_new is not None:
            latest_df = latest_df.filter(F.col("is_new") == is_new)
        if table == "jobs":
            nodes_df = (
                OPERATIONAL_TABLES["nodes"]
                .of(latest_df.sparkSession)
                .select("node_code", "node_id")
            )
            if NODES in self._scope:
                nodes_df = self._ids_among(
                    "nodes", latest_df.select("node_code"), JOBS.feed
                )
            latest_df = latest_df.filter("task_id IS NOT NULL").join(
                nodes_df, "node_code", "left"
            )
        return extract_table_rows(table, latest_df)

    def narrow(
        self, stored_df: DataFrame, keys_df: DataFrame, *feeds: str
    ) -> DataFrame:
        """Prefilter ``stored_df`` by ``keys_df`` if its source ``feeds`` are small; otherwise extra rows may remain."""
        return prefilter_by_keys(
            stored_df, keys_df, [self._feeds[feed] for feed in feeds]
        )

    def next_ids(self) -> dict[str, int]:
        """Return the first id available to the next load for each record type."""
        assigned_dfs = (
            self._winners[record_type]
            .filter("is_new")
            .selectExpr(
                f"'{record_type}' AS record",
                f"{KEY_DEFINITIONS[record_type].column} AS id",
            )
            for record_type in self._numbered_records
        )
        return advance_id_counters(self._first_ids(), union_all(assigned_dfs))

    def _screen(self, feed: str) -> DataFrame:
        lines_df, entities = self._feeds[feed], []
        for entity in get_feed_entities(feed):
            if entity in self._scope:
                entities.append(entity)
            else:
                lines_df = lines_df.filter(f"NOT ({entity.selects})")

        def get_parent_ids(parent: str) -> DataFrame:
            fk_exprs = {
                f"trim({entity.parent.column})"
                for entity in entities
                if entity.parent.parent == parent
            }
            return self._ids_among(
                parent,
                lines_df.selectExpr(f"explode(array({', '.join(sorted(fk_exprs))}))"),
                feed,
            )

        with damage_blamed_on(feed):
            validated_df = validate_lines(
                lines_df,
                entities,
                LazyMapping(KEY_DEFINITIONS, get_parent_ids),
                self._ordered,
            )
            if feed != METRICS.feed:
                return materialize(validated_df)
            # Partition the mixed feed by route so each target table reads only the files and columns it needs.
            return save_table("screened", validated_df, partition="route")

    def _accepted(self, *entities: Entity) -> DataFrame:
        return accepted(self.screened[entities[0].feed], *entities)

    def _users(self) -> DataFrame:
        return self._with_ids(
            "users",
            get_latest_records(self._accepted(USERS), USERS.key, ARRIVAL_KEY),
            USERS.feed,
        )

    def _nodes(self) -> DataFrame:
        lines_df = self._accepted(NODES).withColumn(
            "gpu_model", empty_to_null("gpu_model")
        )
        latest_df = get_latest_records(lines_df, NODES.key, ARRIVAL_KEY)
        return self._with_ids(
            "nodes",
            latest_df.withColumnRenamed("parent_id", "provider_user_id"),
            NODES.feed,
        )

    def _tasks(self) -> DataFrame:
        latest_df = get_latest_records(
            self._accepted(TASKS).drop("parameters_json"), TASKS.key, ARRIVAL_KEY
        )
        renamed_df = latest_df.withColumnsRenamed(
            {"canonical_json": "parameters_json", "parent_id": "user_id"}
        )
        return self._with_ids("tasks", renamed_df, TASKS.feed)

    def _jobs(self) -> DataFrame:
        """Take each job's own columns from its latest line, and each detail from the latest line that has it."""
        reported_at = F.coalesce("finished_at", "created_at")
        lines_df = self._accepted(JOBS).withColumns(
            {
                "task_id": F.col("parent_id"),
                "node_code": empty_to_null("node_code"),
                "validation_reason": empty_to_null("validation_reason"),
                "result_created_at": reported_at,
                "validation_created_at": reported_at,
            }
        )
        job_cols = [
            "task_id",
            "node_code",
            "status_code",
            "retry_count",
            "created_at",
            "started_at",
            "finished_at",
        ]
        columns = {
            "jobs": job_cols,
            **{
                detail: OPERATIONAL_TABLES[detail].attributes
                for detail in DETAIL_TABLES["jobs"]
            },
        }
        aggs = {
            part: last_where(
                f"array_contains(parts, '{part}')", columns[part], ARRIVAL_KEY
            )
            for part in columns
        }
        # Details are partitioned by the job's creation time, even when no line supplies the job's own columns.
        latest_df = (
            lines_df.groupBy("job_ref")
            .agg(
                F.max("created_at").alias("filed_at"),
                *(agg.alias(name) for name, agg in aggs.items()),
            )
            .select("job_ref", "filed_at", *(f"{name}.*" for name in aggs))
            .withColumn("created_at", F.coalesce("created_at", "filed_at"))
        )
        return self._with_ids("jobs", latest_df, JOBS.feed)

    def _ledger(self) -> DataFrame:
        key_cols = KEY_DEFINITIONS["ledger"].natural_key
        lines_df = self._accepted(TRANSACTIONS, PAYOUTS).selectExpr(
            *key_cols,
            *ARRIVAL_KEY,
            "parent_id AS user_id",
            "event_code",
            "amount",
            "event_timestamp AS created_at",
        )
        return self._with_ids(
            "ledger", get_latest_records(lines_df, key_cols, ARRIVAL_KEY), PAYOUTS.feed
        )

    def _metrics(self) -> DataFrame:
        lines_df = self._accepted(METRICS).selectExpr(
            "parent_id AS job_id",
            "event_timestamp AS metric_timestamp",
            *USAGE_COLUMNS,
            *ARRIVAL_KEY,
        )
        return get_latest_records(
            lines_df, ["job_id", "metric_timestamp"], ARRIVAL_KEY, keep_order=False
        )

    def _logs(self) -> DataFrame:
        lines_df = self._accepted(LOGS).selectExpr(
            "parent_id AS job_id",
            "log_sequence",
            "message AS log_text",
            "event_timestamp AS created_at",
            *ARRIVAL_KEY,
        )
        return get_latest_records(
            lines_df, ["job_id", "log_sequence"], ARRIVAL_KEY, keep_order=False
        )

    def _with_ids(self, record_type: str, latest_df: DataFrame, feed: str) -> DataFrame:
        """Assign each natural key its stored id, falling back to the id reserved in the key map, then to a new id."""
        id_col = KEY_DEFINITIONS[record_type].column
        key_cols = list(KEY_DEFINITIONS[record_type].natural_key)
        stored_df = self.narrow(
            _stored_ids(self._stored, record_type), latest_df.select(key_cols), feed
        )
        joined_df = (
            latest_df.drop("parts")
            .join(stored_df, key_cols, "left")
            .selectExpr("*", f"{id_col} IS NULL AS is_new")
        )
        if KEY_MAP.name in self._stored and record_type in DETAIL_TABLES:
            key_map_df = self._stored[KEY_MAP.name].filter(
                f"entity = '{record_type}' AND stored_id IS NULL"
            )
            key_map_df = key_map_df.selectExpr(
                f"natural_key AS {key_cols[0]}", "surrogate_id"
            )
            reserved_df = self.narrow(key_map_df, latest_df.select(key_cols), feed)
            joined_df = joined_df.join(reserved_df, key_cols, "left").withColumn(
                id_col, F.coalesce(id_col, "surrogate_id")
            )
        return materialize(
            assign_ids(joined_df, id_col, key_cols, self._first_ids()[record_type])
        )

    def _ids_among(self, record_type: str, keys_df: DataFrame, feed: str) -> DataFrame:
        """Like ``known_ids``, but only guaranteed to cover the natural keys in ``keys_df``."""
        stored_df = self.narrow(
            _stored_ids(self._stored, record_type),
            keys_df.toDF(*KEY_DEFINITIONS[record_type].natural_key),
            feed,
        )
        return self._with_new_ids(record_type, stored_df)

    def _with_new_ids(self, record_type: str, stored_df: DataFrame) -> DataFrame:
        return stored_df.union(
            self._winners[record_type].filter("is_new").select(*stored_df.columns)
        )


def _stored_ids(stored: Tables, record_type: str) -> DataFrame:
    key_definition = KEY_DEFINITIONS[record_type]
    df = (
        denormalise_tables(stored)[record_type]
        if record_type == "ledger"
        else stored[record_type]
    )
    return df.select(*key_definition.natural_key, key_definition.column)
