"""Surrogate id counters for new records. Each store version saves them in its commit metadata."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tallyhouse.lazy import Tables
from tallyhouse.model.store import KEY_DEFINITIONS
from tallyhouse.operators.ids import next_free_id_expr
from tallyhouse.operators.rows import union_all


def init_id_counters(
    stored: Tables,
    record_types: Iterable[str],
    saved_counters: Mapping[str, int] | None,
) -> dict[str, int]:
    """Return ``saved_counters`` plus a new counter for each of the ``record_types`` that lacks one.

    New counters start above the ids in any ``stored`` table, so a new record never matches orphaned child rows.
    """
    counters = dict(saved_counters or {})
    missing_types = [
        record_type for record_type in record_types if record_type not in counters
    ]
    if missing_types:
        used_ids_df = union_all(
            stored[table].selectExpr(f"'{record_type}' AS record", f"{column} AS id")
            for record_type in missing_types
            for table, column in KEY_DEFINITIONS[record_type].held_in
            if table in stored
        )
        counters |= dict.fromkeys(missing_types, 1) | dict(
            used_ids_df.groupBy("record").agg(next_free_id_expr("id")).collect()
        )
    return counters


def advance_id_counters(
    counters: Mapping[str, int], assigned_df: DataFrame
) -> dict[str, int]:
    """Return the counters advanced past the ids in ``assigned_df``, whose two columns are the record type and id."""
    max_ids = dict(
        assigned_df.toDF("record", "id").groupBy("record").max("id").collect()
    )
    return {
        record_type: max(next_id, max_ids.get(record_type, next_id - 1) + 1)
        for record_type, next_id in counters.items()
    }
