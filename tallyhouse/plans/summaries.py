"""Summary metrics for a run, computed from its published tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, sum_amount
from tallyhouse.functions.text import digest, row_to_json
from tallyhouse.lazy import Tables, map_concurrently
from tallyhouse.model.store import OPERATIONAL_TABLES
from tallyhouse.model.table import COUNT, TEXT, WHOLE_TABLE_PARTITION, Table
from tallyhouse.model.warehouse import FACTS, REPORTING_TABLES
from tallyhouse.operators.merge import INSERTED, UNCHANGED, UPDATED
from tallyhouse.operators.rows import row_counts, sum_by_table, union_all
from tallyhouse.plans.runs import Load
from tallyhouse.session import materialize
from tallyhouse.warehouse.facts import HEADLINE_MEASURES
from tallyhouse.warehouse.views import FACT_OF_VIEW

_ACTIONS = (INSERTED, UPDATED, UNCHANGED)
_CHANGE_COUNTS = Table(
    "change_counts", dict(table_name=TEXT, **dict.fromkeys(_ACTIONS, COUNT))
)


def store_changes(load: Load) -> DataFrame:
    """Return inserted, updated and unchanged key counts and the published row count per operational table."""
    return _change_counts(load, OPERATIONAL_TABLES).join(
        row_counts(load.published, OPERATIONAL_TABLES), "table_name"
    )


def warehouse_changes(load: Load) -> DataFrame:
    """Return inserted, updated and published row counts per warehouse table.

    For fact tables, ``stale`` counts rows that are retained but no longer produced, excluding frozen dates.
    """
    notes = load.published.notes
    stale_exprs = (
        F.when(
            F.col("table_name") == name,
            sum(
                n
                for date_key, n in counts.items()
                if int(date_key) >= notes["first_date_key"]
            ),
        )
        for name, counts in notes["stale"].items()
    )
    return (
        row_counts(load.published, REPORTING_TABLES)
        .join(_change_counts(load, REPORTING_TABLES), "table_name")
        .select(
            "table_name",
            INSERTED,
            UPDATED,
            F.coalesce(*stale_exprs).cast(COUNT).alias("stale"),
            "row_count",
        )
    )


def fact_changes_by_date(before: Tables, after: Tables) -> DataFrame:
    """Return change counts between two snapshots and the later snapshot's totals, per fact table and date."""

    def diff_fact(name: str) -> DataFrame:
        key_cols = list(FACTS[name].key)
        measures_sql = f"struct({', '.join(FACTS[name].attributes)})"
        count_measure, amount_measure = HEADLINE_MEASURES[name]
        old_df = before[name].selectExpr(*key_cols, f"{measures_sql} AS old")
        new_df = after[name].selectExpr(*key_cols, f"{measures_sql} AS new")
        return (
            old_df.join(new_df, key_cols, "full")
            .groupBy(F.lit(name).alias("fact_name"), "date_key")
            .agg(
                F.expr("count_if(old IS NULL) AS inserted"),
                F.expr("count_if(old != new) AS updated"),
                F.expr("count_if(new IS NULL) AS deleted"),
                F.expr("count_if(old = new) AS unchanged"),
                F.expr("count(new) AS row_count"),
                F.expr(f"zeroifnull(sum(new.{count_measure})) AS item_count"),
                F.expr(
                    f"CAST(zeroifnull(sum(new.{amount_measure})) AS {TOTAL_TYPE}) AS total_amount"
                ),
            )
        )

    return union_all(map(diff_fact, FACTS))


def _change_counts(load: Load, table_names: Collection[str]) -> DataFrame:
    spark = load.published.layer.spark
    counts_by_table = map_concurrently(
        spark, table_names, lambda name: load.changes[name].counts
    )
    return _CHANGE_COUNTS.of(
        spark,
        [
            (name, *(counts[action] for action in _ACTIONS))
            for name, counts in counts_by_table.items()
        ],
    )


def warehouse_totals(warehouse: Tables) -> DataFrame:
    """Return the row count per warehouse table, plus the event count and total amount for fact tables."""

    def select_measures(name: str) -> DataFrame:
        count_measure, amount_measure = HEADLINE_MEASURES.get(name, ("0", "0"))
        return warehouse[name].selectExpr(
            f"'{name}' AS table_name",
            "1 AS row_count",
            f"{count_measure} AS items",
            f"{amount_measure} AS amount",
        )

    is_fact = F.col("table_name").isin(*FACTS)
    return sum_by_table(
        union_all(select_measures(name) for name in REPORTING_TABLES), REPORTING_TABLES
    ).select(
        "table_name",
        "row_count",
        F.when(is_fact, F.col("items")).alias("item_count"),
        F.when(is_fact, F.col("amount")).cast(TOTAL_TYPE).alias("total_amount"),
    )


def monthly_view_totals(views: Tables) -> DataFrame:
    """Aggregate rows, events, amounts and distinct organizations (the buyer's, for jobs) by view and month."""

    def select_measures(name: str) -> DataFrame:
        count_measure, amount_measure = HEADLINE_MEASURES[FACT_OF_VIEW[name]]
        organization_col = (
            "buyer_organization"
            if name == "view_job_execution"
            else "organization_name"
        )
        return views[name].selectExpr(
            f"'{name}' AS view_name",
            "trunc(full_date, 'month') AS month",
            f"{count_measure} AS items",
            f"{amount_measure} AS amount",
            f"{organization_col} AS organization",
        )

    return (
        union_all(select_measures(name) for name in views)
        .groupBy("view_name", "month")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(items) AS item_count"),
            sum_amount("amount").alias("total_amount"),
            F.expr("count(DISTINCT organization) AS organization_count"),
        )
    )


def compare_states(
    first: Tables, second: Tables, table_names: Collection[str]
) -> DataFrame:
    """Diff two snapshots on all columns, returning both row counts and the added and removed counts per table.

    Each row is hashed to a 16-byte digest, and duplicate rows are counted individually. Digests are first summed
    into per-partition checksums, and shuffled only for partitions present in both snapshots whose checksums differ.
    """

    def hash_rows(name: str) -> DataFrame:
        first_df = first[name]
        combined_df = first_df.selectExpr("*", "1 AS in_first").union(
            second[name].selectExpr("*", "0")
        )
        return combined_df.select(
            F.lit(name).alias("table_name"),
            F.expr(f"{_partition_sql(name)} AS part"),
            digest(row_to_json(first_df.columns)).alias("row"),
            "in_first",
        )

    hashed_dfs = {name: hash_rows(name) for name in table_names}
    count_exprs = F.expr("sum(in_first) AS rows_first"), F.expr(
        "sum(1 - in_first) AS rows_second"
    )
    digest_halves = (
        f"CAST(conv(hex(substring(row, {start}, 8)), 16, 10) AS decimal(20,0))"
        for start in (1, 9)
    )
    checksum_mismatch_sql = " OR ".join(
        f"sum({half} * (2 * in_first - 1)) != 0" for half in digest_halves
    )
    needs_row_diff = F.expr(
        f"min(in_first) != max(in_first) AND ({checksum_mismatch_sql}) AS mixed"
    )
    partitions_df = materialize(
        union_all(hashed_dfs.values())
        .groupBy("table_name", "part")
        .agg(*count_exprs, needs_row_diff)
    )

    counts_df = partitions_df.filter("NOT mixed").drop("part", "mixed")
    if (
        changed_partitions := partitions_df.filter("mixed")
        .groupBy("table_name")
        .agg(F.collect_list("part"))
        .collect()
    ):
        candidates_df = union_all(
            hashed_dfs[name].filter(F.col("part").isin(values))
            for name, values in changed_partitions
        )
        counts_df = counts_df.unionByName(
            candidates_df.groupBy("table_name", "row").agg(*count_exprs).drop("row")
        )
    diff_df = counts_df.selectExpr(
        "*",
        "greatest(rows_second - rows_first, 0) AS rows_added",
        "greatest(rows_first - rows_second, 0) AS rows_removed",
    )
    return sum_by_table(diff_df, table_names)


def _partition_sql(table_name: str) -> str:
    """Return SQL for a row's non-null partition value. Partitions are date-based, which bounds their number."""
    table = OPERATIONAL_TABLES.get(table_name) or FACTS.get(table_name)
    return (
        f"zeroifnull({table.partition})"
        if table and table.partition
        else str(WHOLE_TABLE_PARTITION)
    )
