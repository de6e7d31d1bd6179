"""Feed entity definitions and their validation rules.

The load enforces these rules and the data quality checks count their violations, so the two stay
consistent. Predicates are Spark SQL expressions over the feed's columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from tallyhouse.model.codes import LOOKUPS
from tallyhouse.model.feeds import (
    FEEDS,
    JOB_COST_COLUMNS,
    NODE_PRICE_COLUMNS,
    NODE_CAPACITY_COLUMNS,
    USAGE_COLUMNS,
)


@dataclass(frozen=True)
class CodeRule:
    """Requires ``column`` to be a code in ``lookup``. If ``detail`` is set, a violation rejects only that detail."""

    column: str
    lookup: str
    detail: str | None = None

    @property
    def known(self) -> str:
        """SQL predicate that is true if the code is in the lookup, and null if the code is null."""
        return f"{self.column} IN ({', '.join(map(repr, LOOKUPS[self.lookup]))})"

    @property
    def holds(self) -> str:
        """Like ``known``, but detail rules also accept the empty string, which marks the detail as absent."""
        return f"({self.known} OR {self.column} = '')" if self.detail else self.known


@dataclass(frozen=True)
class RangeRule:
    """Range check on ``column``. The SQL predicate ``holds`` is true for valid values and null for null operands."""

    column: str
    holds: str
    detail: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A reference from the trimmed value of ``column`` to the key of the ``parent`` entity."""

    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class Entity:
    """A feed record type. A missing ``parent`` rejects the line; a missing ``optional_parent`` does not."""

    name: str
    feed: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    codes: tuple[CodeRule, ...] = ()
    ranges: tuple[RangeRule, ...] = ()
    parent: ForeignKey | None = None
    optional_parent: ForeignKey | None = None

    @property
    def selects(self) -> str:
        """Null-safe SQL predicate that selects this entity's lines from its feed."""
        return (
            f"record_type <=> '{self.name}'"
            if self.feed == "feed_operations"
            else "true"
        )

    @property
    def complete(self) -> str:
        """SQL predicate that is true if all required columns are non-null."""
        return " AND ".join(f"{column} IS NOT NULL" for column in self.required)

    @property
    def codes_known(self) -> str:
        """SQL predicate that is false if the line has an unknown code, ignoring detail rules."""
        return _build_validity_predicate(self.codes)

    @property
    def in_range(self) -> str:
        """SQL predicate that is false if the line has an out-of-range value, ignoring detail rules."""
        return _build_validity_predicate(self.ranges)

    @property
    def sound(self) -> str:
        """SQL predicate that selects this entity's lines that pass the completeness, code and range checks."""
        return " AND ".join(
            [self.selects, self.complete, self.codes_known, self.in_range]
        )

    def detail_holds(self, detail: str) -> str:
        """Return a SQL predicate that is false if the line violates any rule for ``detail``."""
        return _build_validity_predicate(self.codes + self.ranges, detail)


def _build_validity_predicate(
    rules: tuple[CodeRule | RangeRule, ...], detail: str | None = None
) -> str:
    return (
        " AND ".join(
            f"({rule.holds}) IS NOT FALSE" for rule in rules if rule.detail == detail
        )
        or "true"
    )


def _columns_except(feed: str, *excluded: str) -> tuple[str, ...]:
    return tuple(column for column in FEEDS[feed].attributes if column not in excluded)


def _positive_rules(*columns: str) -> tuple[RangeRule, ...]:
    return tuple(RangeRule(column, f"{column} > 0") for column in columns)


def _non_negative_rules(
    *columns: str, detail: str | None = None
) -> tuple[RangeRule, ...]:
    return tuple(RangeRule(column, f"{column} >= 0", detail) for column in columns)


def _percent_rules(*columns: str) -> tuple[RangeRule, ...]:
    return tuple(
        RangeRule(column, f"{column} >= 0 AND {column} < 10000") for column in columns
    )


JOB_STATUS = CodeRule("status_code", "job_statuses")
VALIDATION_STATUS = CodeRule(
    "validation_status_code", "validation_statuses", detail="validation"
)

USERS = Entity(
    "users",
    "feed_users",
    key=("email",),
    required=_columns_except("feed_users", "organization"),
    codes=(CodeRule("role_code", "role_types"),),
    ranges=_non_negative_rules("balance"),
)
NODES = Entity(
    "nodes",
    "feed_nodes",
    key=("node_code",),
    required=_columns_except("feed_nodes", "gpu_model", "gpu_vram_gb"),
    codes=(CodeRule("status_code", "node_statuses"),),
    ranges=_positive_rules(*NODE_CAPACITY_COLUMNS)
    + _non_negative_rules(*NODE_PRICE_COLUMNS),
    parent=ForeignKey("node_provider", "provider_email", "users"),
)
TASKS = Entity(
    "tasks",
    "feed_tasks",
    key=("task_ref",),
    required=_columns_except("feed_tasks"),
    codes=(CodeRule("status_code", "task_statuses"),),
    ranges=_non_negative_rules("total_cost", "estimated_cost"),
    parent=ForeignKey("task_buyer", "buyer_email", "users"),
)
JOBS = Entity(
    "jobs",
    "feed_jobs",
    key=("job_ref",),
    required=("job_ref", "task_ref", "status_code", "retry_count", "created_at"),
    codes=(JOB_STATUS, VALIDATION_STATUS),
    ranges=(
        *_non_negative_rules("retry_count"),
        RangeRule("finished_at", "finished_at >= started_at"),
        *_non_negative_rules(*JOB_COST_COLUMNS, detail="costs"),
    ),
    parent=ForeignKey("job_task", "task_ref", "tasks"),
    optional_parent=ForeignKey("job_node", "node_code", "nodes"),
)
METRICS = Entity(
    "job_metric",
    "feed_operations",
    key=("job_ref", "event_timestamp"),
    required=("job_ref", "event_timestamp", *USAGE_COLUMNS),
    ranges=_percent_rules("cpu_usage", "gpu_usage")
    + _non_negative_rules("memory_usage"),
    parent=ForeignKey("metric_job", "job_ref", "jobs"),
)
LOGS = Entity(
    "job_log",
    "feed_operations",
    key=("job_ref", "event_ref"),
    required=("job_ref", "event_ref", "event_timestamp", "message"),
    parent=ForeignKey("log_job", "job_ref", "jobs"),
)
TRANSACTIONS = Entity(
    "transaction",
    "feed_operations",
    key=("event_ref",),
    required=("event_ref", "user_email", "event_code", "amount", "event_timestamp"),
    codes=(CodeRule("event_code", "transaction_types"),),
    ranges=_positive_rules("amount"),
    parent=ForeignKey("transaction_user", "user_email", "users"),
)
PAYOUTS = Entity(
    "payout",
    "feed_operations",
    key=("event_ref",),
    required=("event_ref", "provider_email", "event_code", "amount", "event_timestamp"),
    codes=(CodeRule("event_code", "payout_statuses"),),
    ranges=_positive_rules("amount"),
    parent=ForeignKey("payout_provider", "provider_email", "users"),
)

# Entities referenced by foreign keys, and the four record types in the mixed event feed.
PARENT_ENTITIES = (USERS, NODES, TASKS, JOBS)
EVENT_ENTITIES = (METRICS, LOGS, TRANSACTIONS, PAYOUTS)
ENTITIES = PARENT_ENTITIES + EVENT_ENTITIES

# Columns holding the natural key of a user, node, task or job. Only these columns are trimmed.
TRIMMED_COLUMNS = (
    "email",
    "buyer_email",
    "provider_email",
    "user_email",
    "node_code",
    "task_ref",
    "job_ref",
)


def get_feed_entities(feed: str) -> list[Entity]:
    """Return the entities contained in ``feed``."""
    return [entity for entity in ENTITIES if entity.feed == feed]


def build_entity_case_sql(
    entities: Iterable[Entity],
    expr_fn: Callable[[Entity], str],
    otherwise: str = "NULL",
) -> str:
    """Build a SQL CASE expression with one ``expr_fn`` branch per entity, so a mixed feed is scanned only once."""
    cases = " ".join(
        f"WHEN {entity.selects} THEN {expr_fn(entity)}" for entity in entities
    )
    return f"CASE {cases} ELSE {otherwise} END"


def with_ancestors(entities: Iterable[Entity]) -> set[Entity]:
    """Return the given entities and their required parents, direct or transitive."""
    closure = set(entities)
    for parent in reversed(PARENT_ENTITIES):
        if any(
            entity.parent and entity.parent.parent == parent.name for entity in closure
        ):
            closure.add(parent)
    return closure
