"""Maintain daily financial totals per organization, accounting for corrections to ledger entries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, sum_amount
from tallyhouse.functions.times import date_key, key_to_date
from tallyhouse.lazy import Tables, run_concurrently
from tallyhouse.model.entities import PAYOUTS, TRANSACTIONS
from tallyhouse.model.feeds import ARRIVAL_KEY
from tallyhouse.model.table import COUNT, ID, MONEY, TEXT, TIME, Table, index_by_name
from tallyhouse.operators.as_of import VersionedRows
from tallyhouse.operators.merge import upsert_aggregates, read_rows_for_keys, upsert
from tallyhouse.operators.rows import get_latest_records
from tallyhouse.session import materialize
from tallyhouse.sources.layer import Batch
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.extracts import finance_event_code

_GROUPING_COLUMNS = dict(date_key="int", organization_name=TEXT, event_code=TEXT)

# Store the current version of each entry, so that a correction can retract its exact contribution.
_ENTRIES = Table(
    "entries",
    dict(
        record_type=TEXT,
        event_ref=TEXT,
        batch_ts=TIME,
        line_id=ID,
        **_GROUPING_COLUMNS,
        amount=MONEY,
        delivery_key="int",
    ),
    key=("record_type", "event_ref"),
    partition="delivery_key",
)
_TOTALS = Table(
    "daily_totals",
    dict(**_GROUPING_COLUMNS, event_count=COUNT, total_amount=TOTAL_TYPE),
    key=tuple(_GROUPING_COLUMNS),
    partition="date_key",
)


def finance_job(history_df: DataFrame) -> StreamJob:
    """Build a job that totals each entry's latest valid line under its user's organization as of the event time."""
    intervals_df = history_df.selectExpr(
        "user_nk",
        "organization_name",
        "effective_from",
        "effective_to",
        "effective_from AS version_start",
    )
    versions = VersionedRows.of(intervals_df, "user_nk")
    return StreamJob(
        ("feed_operations",),
        index_by_name(_ENTRIES, _TOTALS),
        _select_ledger_entries,
        partial(_merge_ledger_entries, versions),
    )


def _select_ledger_entries(lines: DataFrame) -> DataFrame:
    return lines.filter(f"({TRANSACTIONS.sound}) OR ({PAYOUTS.sound})").select(
        *_ENTRIES.key,
        *ARRIVAL_KEY,
        F.expr(f"trim(if({PAYOUTS.selects}, provider_email, user_email)) AS user_nk"),
        finance_event_code().alias("event_code"),
        "amount",
        "event_timestamp",
    )


def _merge_ledger_entries(
    versions: VersionedRows, batch: Batch, lines: DataFrame
) -> None:
    candidates_df = versions.join(lines, "event_timestamp", "left")
    incoming_df = get_latest_records(
        candidates_df, _ENTRIES.key, [*ARRIVAL_KEY, "version_start"]
    ).withColumns(
        {
            "organization_name": F.expr("coalesce(organization_name, 'Unknown')"),
            "date_key": date_key("event_timestamp"),
            "delivery_key": date_key("batch_ts"),
        }
    )
    incoming_df = materialize(_ENTRIES.conform(incoming_df))
    existing_df = read_rows_for_keys(
        batch, _ENTRIES.name, incoming_df.select(*_ENTRIES.key)
    )
    joined_df = incoming_df.join(
        existing_df.selectExpr(*_ENTRIES.key, "struct(*) AS booked"),
        list(_ENTRIES.key),
        "left",
    )
    upserts_df = materialize(
        joined_df.filter(
            "booked IS NULL OR (batch_ts, line_id) > (booked.batch_ts, booked.line_id)"
        )
    )
    superseded_df = upserts_df.filter("booked IS NOT NULL").select("booked.*")
    additions_df = upserts_df.selectExpr(
        *_TOTALS.key, "1 AS event_count", "amount AS total_amount"
    )
    retractions_df = superseded_df.selectExpr(*_TOTALS.key, "-1", "-amount")
    run_concurrently(
        batch.layer.spark,
        lambda: upsert(batch, _ENTRIES.name, upserts_df, against=superseded_df),
        lambda: upsert_aggregates(
            batch,
            _TOTALS.name,
            additions_df.union(retractions_df),
            _aggregate_daily_totals,
            delete_where="event_count = 0",
        ),
    )


def _aggregate_daily_totals(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(*_TOTALS.key).agg(
        F.expr("sum(event_count) AS event_count"),
        sum_amount("total_amount").alias("total_amount"),
    )


def daily_totals(tables: Tables) -> DataFrame:
    """Return the entry count and total amount per date, organization and event code, omitting empty groups."""
    return (
        tables[_TOTALS.name]
        .select(key_to_date().alias("full_date"), "*")
        .drop("date_key")
    )
