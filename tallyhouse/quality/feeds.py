"""Data quality checks on the raw feeds, built from the same rules that the load enforces."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import log_sequence, row_to_json
from tallyhouse.lazy import Tables
from tallyhouse.model.entities import (
    ENTITIES,
    LOGS,
    PARENT_ENTITIES,
    TRIMMED_COLUMNS,
    Entity,
    ForeignKey,
    get_feed_entities,
    build_entity_case_sql,
)
from tallyhouse.model.feeds import FEEDS
from tallyhouse.model.table import TIME
from tallyhouse.operators.joins import broadcast_if_small, lookup, apply_bloom_filter
from tallyhouse.operators.ordered import Span, build_ordered_groups, max_of
from tallyhouse.operators.rows import union_all
from tallyhouse.session import materialize


@dataclass(frozen=True)
class CheckResult:
    """Summary counts for a check and the lines that failed it."""

    summary: DataFrame
    lines: DataFrame


def count_missing_values(feeds: Tables) -> DataFrame:
    """Count the distinct lines checked and those with a null value, per entity and required column."""

    def check_feed(feed: str) -> DataFrame:
        rules = {
            (
                entity.name,
                column,
            ): f"CASE WHEN {entity.selects} THEN {column} IS NOT NULL END"
            for entity in get_feed_entities(feed)
            for column in entity.required
        }
        return _count_violations(feeds[feed], "entity", rules)

    return union_all(check_feed(feed) for feed in FEEDS).drop("first_line_id")


def count_range_violations(feeds: Tables) -> DataFrame:
    """Count distinct checked and out-of-range lines per feed and range-checked column, with the first failing line ID."""

    def check_feed(feed: str) -> DataFrame:
        when_clauses: dict[tuple[str, str], list[str]] = {}
        for entity in get_feed_entities(feed):
            for rule in entity.ranges:
                when_clauses.setdefault((feed, rule.column), []).append(
                    f"WHEN {entity.selects} THEN {rule.holds}"
                )
        rules = {
            rule_key: f"CASE {' '.join(clauses)} END"
            for rule_key, clauses in when_clauses.items()
        }
        return _count_violations(feeds[feed], "feed", rules)

    return union_all(check_feed(feed) for feed in FEEDS)


def _count_violations(
    df: DataFrame, label_col: str, rules: dict[tuple[str, str], str]
) -> DataFrame:
    """Evaluate all rules in one pass. Each maps (label, column) to a SQL predicate that is null where not applicable."""
    results_df = df.selectExpr(
        "line_id",
        *(f"{predicate} AS rule_{i}" for i, predicate in enumerate(rules.values())),
    )
    aggregates_sql = ", ".join(
        f"""struct('{label}' AS {label_col}, '{column}' AS column_name, count(rule_{i}) AS checked,
                   count_if(NOT rule_{i}) AS violations, min(if(NOT rule_{i}, line_id, NULL)) AS first_line_id)"""
        for i, (label, column) in enumerate(rules)
    )
    return (
        results_df.distinct()
        .selectExpr(f"array({aggregates_sql}) AS results")
        .selectExpr("inline(results)")
    )


def find_unknown_codes(feeds: Tables) -> DataFrame:
    """Return each code missing from its lookup, with its distinct line count and first and last delivery times."""
    unknown_codes_df = union_all(
        feeds[entity.feed]
        .filter(f"{entity.selects} AND NOT {rule.holds}")
        .selectExpr(
            f"'{rule.lookup}' AS lookup_name",
            f"{rule.column} AS code",
            "line_id",
            "batch_ts",
        )
        for entity in ENTITIES
        for rule in entity.codes
    )
    return unknown_codes_df.groupBy("lookup_name", "code").agg(
        F.expr("count(DISTINCT line_id) AS line_count"),
        F.expr("min(batch_ts) AS first_batch"),
        F.expr("max(batch_ts) AS last_batch"),
    )


def find_key_conflicts(feeds: Tables) -> CheckResult:
    """Count rows, distinct keys, duplicate keys and keys with conflicting values per entity and delivery."""
    keyed_dfs = {feed: _keyed_lines(feeds[feed], feed) for feed in FEEDS}
    key_cols = ["entity", "batch_ts", "key", "subkey"]
    key_counts_df = (
        union_all(df.select(*key_cols) for df in keyed_dfs.values())
        .groupBy(*key_cols)
        .count()
    )
    # Only duplicate keys are needed downstream, so roll up the unique keys before materializing.
    key_stats_df = materialize(
        key_counts_df.withColumns(
            {name: F.expr(f"if(count > 1, {name}, NULL)") for name in ("key", "subkey")}
        )
        .groupBy(*key_cols)
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS key_count"))
    )
    duplicate_keys_df = broadcast_if_small(
        key_stats_df.filter("key IS NOT NULL").select(*key_cols)
    )
    duplicates_df = materialize(
        union_all(
            apply_bloom_filter(df, duplicate_keys_df)
            .join(duplicate_keys_df, key_cols)
            .select(
                *key_cols,
                "content",
                "line_id",
                row_to_json(FEEDS[feed].columns).alias("line"),
            )
            for feed, df in keyed_dfs.items()
        )
    )
    conflicts_df = (
        duplicates_df.groupBy(*key_cols)
        .agg(F.expr("min(content) != max(content) AS conflicts"))
        .filter("conflicts")
    )
    summary_df = (
        key_stats_df.join(conflicts_df, key_cols, "left")
        .groupBy("entity", "batch_ts")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(key_count) AS key_count"),
            F.expr("count(key) AS repeated_keys"),
            F.expr("count(conflicts) AS conflicting_keys"),
        )
    )
    return CheckResult(
        summary_df,
        lookup(duplicates_df, conflicts_df, key_cols, "left_semi").drop("content"),
    )


def _keyed_lines(df: DataFrame, feed: str) -> DataFrame:
    """Add each line's entity, its one or two key columns as strings and its other attributes as JSON; drop null keys."""

    def build_string_sql(column: str) -> str:
        if FEEDS[feed].columns[column] == TIME:
            return f"string(unix_micros({column}))"
        return f"string({column})"

    def build_key_sql(column: str) -> str:
        return (
            f"trim({column})" if column in TRIMMED_COLUMNS else build_string_sql(column)
        )

    def build_content_sql(entity: Entity) -> str:
        value_exprs = (
            build_string_sql(name)
            for name in FEEDS[feed].attributes
            if name not in entity.key
        )
        return f"to_json(array({', '.join(value_exprs)}))"

    sql_builders = {
        "entity": lambda entity: f"'{entity.name}'",
        "key": lambda entity: build_key_sql(entity.key[0]),
        "subkey": lambda entity: (
            build_key_sql(entity.key[1]) if entity.key[1:] else "''"
        ),
        "content": build_content_sql,
    }
    column_exprs = {
        name: F.expr(build_entity_case_sql(get_feed_entities(feed), builder))
        for name, builder in sql_builders.items()
    }
    return df.withColumns(column_exprs).dropna(subset=["key", "subkey"])


def classify_parent_references(feeds: Tables, records: Tables) -> CheckResult:
    """Count lines per foreign key by parent resolution: 'blank', 'stored', 'delivered', 'delivered_later' or 'unknown'."""
    required_fks = (
        {entity: entity.parent for entity in get_feed_entities(feed) if entity.parent}
        for feed in FEEDS
    )
    optional_fks = (
        {entity: entity.optional_parent}
        for entity in ENTITIES
        if entity.optional_parent
    )
    references_df = union_all(
        _parent_references(feeds, fks) for fks in [*required_fks, *optional_fks] if fks
    )
    key_cols = ["rule_name", "parent", "parent_key", "batch_ts"]
    # Pre-aggregate by key and delivery so that a frequently referenced parent is resolved only a few times.
    reference_counts_df = references_df.groupBy(*key_cols).agg(
        F.expr("count(DISTINCT line_id) AS line_count")
    )
    resolution_sql = """CASE WHEN parent_key IS NULL THEN 'blank'
                         WHEN is_stored THEN 'stored'
                         WHEN first_delivery <= batch_ts THEN 'delivered'
                         WHEN first_delivery > batch_ts THEN 'delivered_later'
                         ELSE 'unknown' END"""
    resolved_df = materialize(
        lookup(
            reference_counts_df,
            _parent_keys(feeds, records),
            ["parent", "parent_key"],
            "left",
        ).selectExpr(*key_cols, "line_count", f"{resolution_sql} AS resolution")
    )
    summary_df = resolved_df.groupBy("rule_name", "resolution").agg(
        F.expr("sum(line_count) AS line_count"),
        F.expr("count(DISTINCT parent_key) AS key_count"),
    )
    orphan_keys_df = broadcast_if_small(
        resolved_df.filter("resolution = 'unknown'").select(*key_cols)
    )
    return CheckResult(
        summary_df, references_df.join(orphan_keys_df, key_cols, "left_semi").distinct()
    )


def _parent_references(
    feeds: Tables, foreign_keys: dict[Entity, ForeignKey]
) -> DataFrame:
    """Return each line's parent reference, given one foreign key per entity. All entities must share one feed."""
    (feed,) = {entity.feed for entity in foreign_keys}
    sql_builders = {
        "rule_name": lambda entity: f"'{foreign_keys[entity].name}'",
        "parent": lambda entity: f"'{foreign_keys[entity].parent}'",
        "parent_key": lambda entity: f"nullif(trim({foreign_keys[entity].column}), '')",
    }
    column_exprs = (
        f"{build_entity_case_sql(foreign_keys, builder)} AS {name}"
        for name, builder in sql_builders.items()
    )
    return (
        feeds[feed]
        .selectExpr(*column_exprs, "batch_ts", "line_id")
        .filter("rule_name IS NOT NULL")
    )


def _parent_keys(feeds: Tables, records: Tables) -> DataFrame:
    def select_entity_keys(entity: Entity) -> DataFrame:
        (key_col,), parent_sql = entity.key, f"'{entity.name}' AS parent"
        delivered_df = feeds[entity.feed].selectExpr(
            parent_sql, f"trim({key_col}) AS parent_key", "batch_ts"
        )
        return delivered_df.union(
            records[entity.name].selectExpr(parent_sql, key_col, "NULL")
        )

    return (
        union_all(select_entity_keys(entity) for entity in PARENT_ENTITIES)
        .groupBy("parent", "parent_key")
        .agg(
            F.expr("bool_or(batch_ts IS NULL) AS is_stored"),
            F.expr("min(batch_ts) AS first_delivery"),
        )
    )


def find_log_sequence_gaps(events_df: DataFrame) -> DataFrame:
    """Return the ranges of missing log sequence numbers between 1 and each job's highest number."""
    sequence_df = events_df.filter(LOGS.selects).select(
        F.expr("trim(job_ref) AS job_ref"), log_sequence().alias("number")
    )
    return (
        build_ordered_groups(sequence_df.dropna().distinct(), ["job_ref"], ["number"])
        .fold(previous=max_of("number", Span.BEFORE))
        .rows.selectExpr(
            "job_ref",
            "zeroifnull(previous) + 1 AS missing_from",
            "number - 1 AS missing_to",
        )
        .selectExpr("*", "missing_to - missing_from + 1 AS missing_count")
        .filter("missing_count > 0")
    )
