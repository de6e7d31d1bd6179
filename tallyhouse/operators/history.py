"""SCD Type 2 history: one row per version, valid over the interval [``effective_from``, ``effective_to``)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import MAX_TIMESTAMP, timestamp_literal
from tallyhouse.session import materialize


@dataclass(frozen=True)
class HistoryChanges:
    """Merge result: ``revised`` existing versions, newly ``opened`` ones and ``skipped`` keys with ``latest_start``."""

    revised: DataFrame
    opened: DataFrame
    skipped: DataFrame


def merge_history(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    batch_time: datetime,
) -> HistoryChanges:
    """Compute the changes that bring ``history`` up to date with ``snapshot`` (one row per key, with ``created_at``).

    If a key's only version is current, it is backdated to an earlier ``created_at``. A current version
    whose tracked columns differ is closed at the batch time. A key left without a current version gets
    one starting at the batch time, or at ``created_at`` if the key is new. A key with a version starting
    at or after the batch time is skipped instead, as closing that version would leave an empty interval.
    Keys missing from ``snapshot`` are left unchanged.
    """
    batch_ts = timestamp_literal(batch_time)
    values_match = f"struct({', '.join(tracked_cols)}) = wanted"
    incoming = snapshot.selectExpr(
        key, "created_at", f"struct({', '.join(tracked_cols)}) AS wanted"
    )
    key_status = (
        incoming.join(history, key, "left")
        .groupBy(key, "created_at", "wanted")
        .agg(
            F.expr("count(effective_from) AS versions"),
            F.expr("count_if(is_current) AS current_versions"),
            F.expr(f"count_if(is_current AND {values_match}) AS agreeing_versions"),
            F.expr("max(effective_from) AS stored_start"),
        )
        .selectExpr(
            "*",
            "versions = 1 AND current_versions = 1 AND stored_start > created_at AS backdated",
        )
        .selectExpr(
            "*",
            "agreeing_versions = 0 OR agreeing_versions < current_versions AS outdated",
        )
        .selectExpr("*", "if(backdated, created_at, stored_start) AS latest_start")
        .withColumn(
            "frozen", F.coalesce(F.col("latest_start") >= batch_ts, F.lit(False))
        )
    )
    affected = materialize(key_status.filter("backdated OR outdated"))

    revised = (
        history.filter("is_current")
        .join(affected, key)
        .selectExpr("*", f"NOT frozen AND NOT {values_match} AS closed")
        .filter("backdated OR closed")
        .withColumns(
            {
                "effective_from": F.expr("if(backdated, created_at, effective_from)"),
                "effective_to": F.when(F.col("closed"), batch_ts).otherwise(
                    F.col("effective_to")
                ),
                "is_current": F.expr("NOT closed"),
            }
        )
    )
    opened = affected.filter("NOT frozen AND agreeing_versions = 0").select(
        key,
        "wanted.*",
        F.when(F.expr("versions > 0"), batch_ts)
        .otherwise(F.col("created_at"))
        .alias("effective_from"),
        timestamp_literal(MAX_TIMESTAMP).alias("effective_to"),
        F.expr("true AS is_current"),
    )
    skipped = affected.filter("frozen AND outdated").select(key, "latest_start")
    return HistoryChanges(revised.select(*history.columns), opened, skipped)


def rebuild_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Rebuild the full history from ``snapshots`` (one row per key and ``batch_ts``, with ``created_at``).

    A snapshot that differs from the key's previous one opens the next ``version_number`` at its
    ``batch_ts``. Version 1 is backdated to the earliest time known when version 2 opened. Each window
    partition holds one row per batch.
    """
    window = Window.partitionBy(key).orderBy("batch_ts")
    values = F.struct(*tracked_cols)
    versioned = snapshots.withColumn(
        "opens", ~values.eqNullSafe(F.lag(values).over(window))
    ).withColumn("version_number", F.count_if("opens").over(window).cast("int"))
    candidate_start = F.expr(
        "CASE WHEN version_number - int(opens) <= 1 THEN least(created_at, batch_ts) END"
    )
    next_start = F.lead("batch_ts").over(window)
    return (
        versioned.withColumn(
            "first_known", F.min(candidate_start).over(Window.partitionBy(key))
        )
        .filter("opens")
        .select(
            key,
            "version_number",
            *tracked_cols,
            F.expr("if(version_number = 1, first_known, batch_ts) AS effective_from"),
            F.coalesce(next_start, timestamp_literal(MAX_TIMESTAMP)).alias(
                "effective_to"
            ),
            F.isnull(next_start).alias("is_current"),
        )
    )
