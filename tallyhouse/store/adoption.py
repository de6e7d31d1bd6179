"""Migrate a store that was imported or edited by hand without constraint enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import row_to_json
from tallyhouse.lazy import LazyMapping, Tables, map_concurrently
from tallyhouse.model.codes import LOOKUPS
from tallyhouse.model.store import (
    IMPORTED_COLUMN_NAMES,
    OPERATIONAL_TABLES,
    EXCLUDED_ROWS,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import repeated_keys, union_all
from tallyhouse.quality.constraints import (
    STORE_CHECKS,
    STORE_FOREIGN_KEYS,
    STORE_UNIQUE_CONSTRAINTS,
    audit_store,
    with_parsed_values,
)
from tallyhouse.session import materialize
from tallyhouse.sources.layer import Snapshot
from tallyhouse.store.load import open_store, seed_lookup
from tallyhouse.store.records import conform_with_partition


class StoreConstraintError(RuntimeError):
    """Raised when the tables about to be published violate a constraint."""


def migrate_store(spark: SparkSession, imported: Tables, store_dir: str) -> Snapshot:
    """Publish the valid rows of the ``imported`` tables as a new store under ``store_dir``, preserving their ids.

    Rejected rows are saved in full to ``set_aside``, with the first applicable reason in ``fate``: 'copy' (exact
    duplicate), 'invalid' (fails a check constraint), 'conflict' (shares a unique key with another valid row) or
    'orphan' (its parent is not published). A job whose node is not published is 'unlinked': it is both
    recorded in ``set_aside`` and published with a null ``node_id``.
    """
    batch = open_store(spark, store_dir).begin()
    if batch.previous.version:
        raise FileExistsError(f"{store_dir} holds a store already")
    classified: LazyMapping[DataFrame] = LazyMapping(
        OPERATIONAL_TABLES,
        lambda name: _classify_rows(name, imported[name], classified),
    )

    def write_table(name: str) -> None:
        if name in LOOKUPS:
            seed_lookup(batch, name)
        elif name == EXCLUDED_ROWS.name:
            batch.write(
                name,
                union_all(
                    _select_rejected_rows(
                        table, imported[table].columns, classified[table]
                    )
                    for table in classified
                ),
            )
        else:
            batch.write(
                name,
                conform_with_partition(
                    name,
                    _with_partition_time(
                        name,
                        _select_publishable_rows(name, classified[name]),
                        classified,
                    ),
                ),
            )

    map_concurrently(
        spark, [*OPERATIONAL_TABLES, EXCLUDED_ROWS.name, *LOOKUPS], write_table
    )
    if violations := audit_store(batch).filter("violations > 0").collect():
        raise StoreConstraintError(
            f"the adopted tables still break constraints: {violations}"
        )
    return batch.publish()


def _classify_rows(name: str, df: DataFrame, classified: Tables) -> DataFrame:
    """Deduplicate ``df``, adding each row's occurrence count (``copies``) and validation outcome (``fate``)."""
    valid_expr = " AND ".join(
        f"({check.holds}) IS NOT FALSE" for check in STORE_CHECKS if check.table == name
    )
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    checked_df = materialize(
        with_parsed_values(name, distinct_df).selectExpr(
            *distinct_df.columns, f"{valid_expr} AS valid"
        )
    )

    rules = [("NOT valid", "invalid")]
    flagged_df = checked_df
    for constraint in (
        constraint
        for constraint in STORE_UNIQUE_CONSTRAINTS
        if constraint.table == name
    ):
        flag_col = f"flag_{len(rules)}"
        key_cols = list(constraint.columns)
        duplicates_df = repeated_keys(
            checked_df.filter("valid"), key_cols
        ).withColumnRenamed("row_count", flag_col)
        flagged_df = lookup(flagged_df, duplicates_df, key_cols, "left")
        rules.append((f"{flag_col} IS NOT NULL", "conflict"))
    for fk in sorted(
        (fk for fk in STORE_FOREIGN_KEYS if fk.table == name),
        key=lambda fk: fk.parent == "nodes",
    ):
        flag_col = f"flag_{len(rules)}"
        parents_df = _select_publishable_rows(
            fk.parent, classified[fk.parent]
        ).selectExpr(fk.parent_column, "1")
        flagged_df = lookup(
            flagged_df, parents_df.toDF(fk.column, flag_col), fk.column, "left"
        )
        is_optional = (name, fk.parent) == ("jobs", "nodes")
        rules.append(
            (
                f"{fk.column} IS NOT NULL AND {flag_col} IS NULL",
                "unlinked" if is_optional else "orphan",
            )
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in rules
    )
    return materialize(
        flagged_df.selectExpr(
            *distinct_df.columns, f"CASE {when_clauses} ELSE 'kept' END AS fate"
        )
    )


def _select_publishable_rows(name: str, classified_df: DataFrame) -> DataFrame:
    df = classified_df.filter("fate IN ('kept', 'unlinked')")
    return (
        df.withColumn("node_id", F.expr("if(fate = 'kept', node_id, NULL)"))
        if name == "jobs"
        else df
    )


def _with_partition_time(name: str, df: DataFrame, classified: Tables) -> DataFrame:
    """Join the parent's ``created_at`` onto task and job detail rows, which are partitioned by it."""
    table = OPERATIONAL_TABLES[name]
    if not table.partition or {"created_at", "metric_timestamp"} & table.columns.keys():
        return df
    (parent,) = (fk.parent for fk in STORE_FOREIGN_KEYS if fk.table == name)
    return df.join(
        _select_publishable_rows(parent, classified[parent]).select(
            *table.key, "created_at"
        ),
        list(table.key),
    )


def _select_rejected_rows(
    name: str, columns: list[str], classified_df: DataFrame
) -> DataFrame:
    source_cols = (
        F.col(column).alias(IMPORTED_COLUMN_NAMES.get(name, {}).get(column, column))
        for column in columns
    )
    reasons_expr = "array_remove(array_append(array_repeat('copy', int(copies - 1)), fate), 'kept')"
    return classified_df.filter("copies > 1 OR fate != 'kept'").select(
        F.lit(name).alias("table_name"),
        F.col(columns[0]).alias("id"),
        F.explode(F.expr(reasons_expr)).alias("fate"),
        row_to_json(source_cols).alias("row"),
    )


def summarise_migration(store: Snapshot) -> DataFrame:
    """Return the row count and minimum id per table and ``fate`` for a newly migrated store."""
    rejected_df = store[EXCLUDED_ROWS.name].drop("row")
    unlinked_df = rejected_df.filter("fate = 'unlinked'").select("id")

    def select_valid_rows(name: str) -> DataFrame:
        id_col = OPERATIONAL_TABLES[name].key[0]
        df = store[name].selectExpr(
            f"'{name}' AS table_name", f"{id_col} AS id", "'kept' AS fate"
        )
        return df.join(unlinked_df, "id", "left_anti") if name == "jobs" else df

    outcomes_df = union_all([rejected_df, *map(select_valid_rows, OPERATIONAL_TABLES)])
    return outcomes_df.groupBy("table_name", "fate").agg(
        F.expr("count(*) AS row_count"), F.expr("min(id) AS first_id")
    )
