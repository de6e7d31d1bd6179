"""Validate feed lines and assign a rejection reason to each invalid one."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parameters import TOO_LARGE, normal_form
from tallyhouse.functions.text import log_sequence, row_to_json
from tallyhouse.functions.times import month_key
from tallyhouse.lazy import Tables
from tallyhouse.model.entities import (
    EVENT_ENTITIES,
    JOBS,
    LOGS,
    TASKS,
    TRIMMED_COLUMNS,
    VALIDATION_STATUS,
    Entity,
    get_feed_entities,
    build_entity_case_sql,
)
from tallyhouse.model.feeds import ARRIVAL_KEY, FEEDS, JOB_COST_COLUMNS
from tallyhouse.model.store import KEY_DEFINITIONS
from tallyhouse.model.table import TIME
from tallyhouse.operators.joins import (
    broadcast_if_small,
    lookup,
    lookup_by_derived_key,
    apply_bloom_filter,
)
from tallyhouse.operators.rows import repeated_keys, union_all
from tallyhouse.session import materialize


class _ParsedColumn(NamedTuple):
    """A ``column`` parsed from the string column ``source``. Parse failures are rejected as 'bad_value'."""

    column: str
    source: str
    parse: Callable[[str], Column]


_PARSED_COLUMNS = {
    TASKS: _ParsedColumn("canonical_json", "parameters_json", normal_form),
    LOGS: _ParsedColumn("log_sequence", "event_ref", log_sequence),
}

# Rejection reasons for job details that can be rejected without rejecting the whole line.
_DETAIL_REASONS = {"validation": "unknown_code", "costs": "bad_value"}

# Predicates for whether a job line has a result, validation or costs. A missing detail leaves the stored one unchanged.
_HAS_DETAIL_CONDITIONS = {
    "job_results": "output_path != '' AND checksum != ''",
    "validations": VALIDATION_STATUS.known,
    "job_costs": " AND ".join(
        [
            *(f"{column} IS NOT NULL" for column in JOB_COST_COLUMNS),
            JOBS.detail_holds("costs"),
        ]
    ),
}

# Matches lines rejected only because their parent has not arrived yet.
IS_PENDING = "reason = 'unknown_parent'"


def trim_keys(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from the columns that identify a user, node, task or job."""
    return df.selectExpr(
        *(f"trim({c}) AS {c}" if c in TRIMMED_COLUMNS else c for c in df.columns)
    )


def validate_lines(
    lines_df: DataFrame,
    entities: Sequence[Entity],
    known_ids: Tables,
    ordered: bool = True,
) -> DataFrame:
    """Add parsed values, ``parent_id``, ``reason`` and ``route`` to a feed's lines, leaving input columns unchanged.

    ``entities`` are the entity types in the feed, and ``known_ids`` holds the natural and surrogate keys
    of their parents. ``reason`` is null for an accepted line; otherwise it is the first applicable of
    'unknown_record_type', 'missing_value', 'unknown_code', 'bad_value', 'too_large' and 'unknown_parent'.
    If ``ordered`` is false there is no latest line, so lines with the same key but different values are all
    rejected as 'conflicting_values'. ``route`` is the entity name for an accepted line, otherwise 'rejected'.
    """
    for column, source, parse in (
        _PARSED_COLUMNS[entity] for entity in entities if entity in _PARSED_COLUMNS
    ):
        lines_df = lines_df.withColumn(column, parse(source))
    child_entities = [entity for entity in entities if entity.parent]
    if child_entities:
        lines_df = _with_parent_id(lines_df, child_entities, known_ids)
    validated_df = lines_df.withColumn(
        "reason",
        F.expr(
            build_entity_case_sql(
                entities, _rejection_reason_sql, otherwise="'unknown_record_type'"
            )
        ),
    )
    if not ordered:
        validated_df = _reject_conflicts(validated_df, entities)
    entity_name_sql = build_entity_case_sql(entities, lambda entity: f"'{entity.name}'")
    return validated_df.withColumn(
        "route", F.expr(f"if(reason IS NULL, {entity_name_sql}, 'rejected')")
    )


def _rejection_reason_sql(entity: Entity) -> str:
    is_unparseable = (
        f"{_PARSED_COLUMNS[entity].column} IS NULL"
        if entity in _PARSED_COLUMNS
        else "false"
    )
    is_too_large = f"canonical_json = '{TOO_LARGE}'" if entity is TASKS else "false"
    is_orphaned = "parent_id IS NULL" if entity.parent else "false"
    return f"""CASE WHEN NOT ({entity.complete}) THEN 'missing_value'
                    WHEN NOT ({entity.codes_known}) THEN 'unknown_code'
                    WHEN NOT ({entity.in_range}) OR {is_unparseable} THEN 'bad_value'
                    WHEN {is_too_large} THEN 'too_large'
                    WHEN {is_orphaned} THEN 'unknown_parent' END"""


def _with_parent_id(
    lines_df: DataFrame, child_entities: Sequence[Entity], known_ids: Tables
) -> DataFrame:
    """Resolve all parent types in a single join, so that a mixed feed is shuffled at most once."""
    parents_df = union_all(
        known_ids[name].selectExpr(
            f"'{name}' AS parent_kind",
            f"{KEY_DEFINITIONS[name].natural_key[0]} AS parent_key",
            f"{KEY_DEFINITIONS[name].column} AS parent_id",
        )
        for name in sorted({entity.parent.parent for entity in child_entities})
    )
    parent_kind_sql = build_entity_case_sql(
        child_entities, lambda child: f"'{child.parent.parent}'"
    )
    parent_key_sql = build_entity_case_sql(
        child_entities, lambda child: f"trim({child.parent.column})"
    )
    return lookup_by_derived_key(
        lines_df,
        parents_df,
        {"parent_kind": parent_kind_sql, "parent_key": parent_key_sql},
        "left",
    )


def _canonical_value_sql(
    entity: Entity, column: str, available_columns: Collection[str]
) -> str:
    """Return SQL for a canonical string that two lines share if and only if they would store equal ``column`` values."""
    if FEEDS[entity.feed].columns[column] == TIME:
        return f"string(unix_micros({column}))"
    if (
        entity in _PARSED_COLUMNS
        and _PARSED_COLUMNS[entity].source == column
        and _PARSED_COLUMNS[entity].column in available_columns
    ):
        return f"string({_PARSED_COLUMNS[entity].column})"
    return f"trim({column})" if column in TRIMMED_COLUMNS else f"string({column})"


def _line_key(entities: Sequence[Entity], available_columns: Collection[str]) -> Column:
    """Concatenate the entity name and key with spaces. Only the first key column can contain one, so this is unambiguous."""

    def build_key_sql(entity: Entity) -> str:
        return " || ' ' || ".join(
            [
                f"'{entity.name}'",
                *(
                    _canonical_value_sql(entity, name, available_columns)
                    for name in entity.key
                ),
            ]
        )

    return F.expr(build_entity_case_sql(entities, build_key_sql))


def _reject_conflicts(validated_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    def build_values_sql(entity: Entity) -> str:
        columns = (
            entity.required
            if entity in EVENT_ENTITIES
            else FEEDS[entity.feed].attributes
        )
        return f"to_json(array({', '.join(_canonical_value_sql(entity, column, validated_df.columns) for column in columns)}))"

    keyed_df = materialize(
        validated_df.withColumn("key", _line_key(entities, validated_df.columns))
    )
    values_sql = build_entity_case_sql(entities, build_values_sql)
    # Only duplicate keys can conflict, and key hashes are enough to find the candidates.
    valid_df = keyed_df.filter("reason IS NULL").withColumn(
        "key_hash", F.xxhash64("key")
    )
    candidates_df = apply_bloom_filter(
        valid_df, repeated_keys(valid_df, ["key_hash"]).select("key_hash")
    )
    conflict_flags_df = candidates_df.groupBy("key").agg(
        F.expr(f"min({values_sql}) != max({values_sql}) AS torn")
    )
    conflicts_df = broadcast_if_small(conflict_flags_df.filter("torn"))
    reason = F.expr("coalesce(reason, if(torn, 'conflicting_values', NULL))")
    return (
        lookup(keyed_df, conflicts_df, "key", "left")
        .withColumn("reason", reason)
        .drop("key", "torn")
    )


def accepted(validated_df: DataFrame, *entities: Entity) -> DataFrame:
    """Return the accepted lines for ``entities``, with trimmed keys and the record ``parts`` each line writes."""
    detail_exprs = (
        f"if({condition}, '{detail}', NULL)"
        for detail, condition in _HAS_DETAIL_CONDITIONS.items()
    )
    accepted_df = validated_df.filter(
        F.col("route").isin([entity.name for entity in entities])
    )
    parts = F.expr(
        f"array_compact(array(route, {', '.join(detail_exprs)}))"
        if JOBS in entities
        else "array(route)"
    )
    return trim_keys(accepted_df.withColumn("parts", parts).drop("reason", "route"))


def claims(feed: str, validated_df: DataFrame) -> DataFrame:
    """Return one row per accepted line and ``part`` it writes, with the record ``key`` and the arrival key."""
    entities = get_feed_entities(feed)
    key = _line_key(entities, validated_df.columns).alias("key")
    return accepted(validated_df, *entities).select(
        key, F.explode("parts").alias("part"), *ARRIVAL_KEY
    )


def get_pending_keys(feed: str, validated_df: DataFrame) -> DataFrame:
    """Return the ``key`` of each feed line whose parent has not arrived yet."""
    return validated_df.filter(IS_PENDING).select(
        _line_key(get_feed_entities(feed), validated_df.columns).alias("key")
    )


def build_quarantine_rows(feed: str, validated_df: DataFrame) -> DataFrame:
    """Build the quarantine rows for a validated feed: one per rejected line and one per rejected detail."""
    return (
        validated_df.select("*", F.inline(_validation_errors(feed)))
        .filter("fault IS NOT NULL")
        .select(
            F.lit(feed).alias("feed"),
            "line_id",
            "batch_ts",
            "scope",
            F.expr("fault AS reason"),
            row_to_json(FEEDS[feed].columns).alias("line"),
            _line_key(get_feed_entities(feed), validated_df.columns).alias("key"),
            month_key("batch_ts").alias("month_key"),
        )
        .distinct()
    )


def _validation_errors(feed: str) -> Column:
    error_sql_by_scope = {"line": "reason"}
    if feed == JOBS.feed:
        for detail, reason in _DETAIL_REASONS.items():
            error_sql_by_scope[detail] = (
                f"CASE WHEN reason IS NULL AND NOT ({JOBS.detail_holds(detail)}) THEN '{reason}' END"
            )
    structs = (
        f"named_struct('scope', '{scope}', 'fault', {error_sql})"
        for scope, error_sql in error_sql_by_scope.items()
    )
    return F.expr(f"array({', '.join(structs)})")
