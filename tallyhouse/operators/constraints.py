"""Count violations of the check, unique and foreign key constraints that a database would enforce on write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import digest, row_to_json
from tallyhouse.lazy import Tables
from tallyhouse.model.table import TEXT, Table
from tallyhouse.operators.rows import union_all

_RULES = Table(
    "rules", dict(rule="int", table_name=TEXT, constraint_kind=TEXT, column_name=TEXT)
)


@dataclass(frozen=True)
class Check:
    """Check constraint, violated when the SQL predicate ``holds`` is false. A null result passes."""

    table: str
    kind: str
    column: str
    holds: str


@dataclass(frozen=True)
class Unique:
    """Unique constraint on ``columns``. Each duplicate after the first row counts as a violation."""

    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key constraint: non-null values of ``column`` must exist in ``parent_column`` of ``parent``."""

    table: str
    column: str
    parent: str
    parent_column: str


def count_violations(
    tables: Tables,
    checks: Sequence[Check],
    unique_keys: Sequence[Unique],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Return one row per rule with ``table_name``, ``constraint_kind``, ``column_name`` and ``violations``.

    Rules of the same kind share their shuffles, and keys are pre-aggregated before being shuffled.
    """
    labels = {
        **{check: (check.table, check.kind, check.column) for check in checks},
        **{
            unique: (unique.table, "unique", ", ".join(unique.columns))
            for unique in unique_keys
        },
        **{fk: (fk.table, "foreign_key", fk.column) for fk in foreign_keys},
    }
    rule_ids = {rule: rule_id for rule_id, rule in enumerate(labels)}
    violations = union_all(
        [
            _count_check_violations(
                tables, {rule_ids[check]: check for check in checks}
            ),
            _count_unique_violations(
                tables, {rule_ids[unique]: unique for unique in unique_keys}
            ),
            _count_foreign_key_violations(
                tables, {rule_ids[fk]: fk for fk in foreign_keys}
            ),
        ]
    )
    rules = _RULES.of(
        violations.sparkSession,
        [(rule_ids[rule], *label) for rule, label in labels.items()],
    )
    totals = violations.groupBy("rule").agg(F.expr("sum(violations) AS violations"))
    return rules.join(totals, "rule", "left").fillna({"violations": 0}).drop("rule")


def _count_check_violations(tables: Tables, checks: dict[int, Check]) -> DataFrame:
    table_exprs: dict[str, list[str]] = {}
    for rule_id, check in checks.items():
        table_exprs.setdefault(check.table, []).append(
            f"if(NOT ({check.holds}), {rule_id}, NULL)"
        )
    failures = union_all(
        tables[table].selectExpr(f"explode(array({', '.join(exprs)})) AS rule")
        for table, exprs in table_exprs.items()
    )
    return failures.filter("rule IS NOT NULL").selectExpr("rule", "1 AS violations")


def _count_unique_violations(
    tables: Tables, unique_keys: dict[int, Unique]
) -> DataFrame:
    keys = union_all(
        tables[unique.table].select(
            F.lit(rule_id).alias("rule"),
            digest(row_to_json(unique.columns)).alias("key"),
        )
        for rule_id, unique in unique_keys.items()
    )
    return (
        keys.groupBy("rule", "key")
        .count()
        .selectExpr("rule", "count - 1 AS violations")
    )


def _count_foreign_key_violations(
    tables: Tables, foreign_keys: dict[int, ForeignKey]
) -> DataFrame:
    def select_keys(table: str, column: str, target: tuple[str, str]) -> DataFrame:
        return (
            tables[table]
            .selectExpr(f"'{'.'.join(target)}' AS target", f"hex({column}) AS key")
            .dropna()
        )

    targets = {
        rule_id: (fk.parent, fk.parent_column) for rule_id, fk in foreign_keys.items()
    }
    child_keys = union_all(
        select_keys(fk.table, fk.column, targets[rule_id]).withColumn(
            "rule", F.lit(rule_id)
        )
        for rule_id, fk in foreign_keys.items()
    )
    parent_keys = union_all(
        select_keys(*target, target) for target in dict.fromkeys(targets.values())
    )
    orphans = (
        child_keys.groupBy("rule", "target", "key")
        .count()
        .join(parent_keys, ["target", "key"], "left_anti")
    )
    return orphans.selectExpr("rule", "count AS violations")
