"""Restate only the finance fact's date partitions affected by a ledger load."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from tallyhouse.functions.times import date_key
from tallyhouse.lazy import Tables
from tallyhouse.operators.merge import collect_partition_values, replace_partitions
from tallyhouse.sources.layer import Batch
from tallyhouse.warehouse.facts import finance_fact


def touched_dates(
    previous_ledger_df: DataFrame, changed_entries_df: DataFrame
) -> set[int]:
    """Return the current and previous date keys of inserted or updated ledger entries."""
    previous_entries_df = previous_ledger_df.join(
        changed_entries_df, "entry_id", "left_semi"
    )
    timestamps_df = changed_entries_df.select("created_at").union(
        previous_entries_df.select("created_at")
    )
    return collect_partition_values(
        timestamps_df.select(date_key("created_at").alias("date_key")), "date_key"
    )


def restate_finance_dates(
    batch: Batch, records: Tables, accounts_df: DataFrame, date_keys: set[int]
) -> None:
    """Rebuild the ``date_keys`` partitions from their ledger entries so no payout counts as both pending and paid."""
    entries_df = records["ledger"].filter(date_key("created_at").isin(list(date_keys)))
    rebuilt_df = finance_fact(ChainMap({"ledger": entries_df}, records), accounts_df)
    replace_partitions(batch, "fact_finance_daily", rebuilt_df, date_keys)
