"""SCD Type 2 account history, tracking each user's name, role and organization over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import digest
from tallyhouse.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, timestamp_literal
from tallyhouse.lazy import Tables
from tallyhouse.model.warehouse import DIMENSIONS, UNASSIGNED_PROVIDER, USER_HISTORY
from tallyhouse.operators.history import HistoryChanges, merge_history, rebuild_history
from tallyhouse.operators.ids import assign_ids, get_next_free_id, next_free_id_expr
from tallyhouse.operators.rows import get_latest_records
from tallyhouse.warehouse.extracts import organization_name, user_extract

_ACCOUNTS = DIMENSIONS["dim_user_account"]
_IS_UNASSIGNED = f"user_nk = '{UNASSIGNED_PROVIDER}'"


def accounts_from_history(history: DataFrame) -> DataFrame:
    """Convert a history with organization names to account dimension rows."""
    return _ACCOUNTS.conform(
        history.withColumn("organization_sk", digest("organization_name"))
    )


def accounts_with_organization_names(warehouse: Tables) -> DataFrame:
    """Return the account dimension with organization keys replaced by names."""
    accounts = warehouse["dim_user_account"].join(
        warehouse["dim_organization"], "organization_sk", "left"
    )
    return accounts.selectExpr(*USER_HISTORY.columns)


def account_emails(warehouse: Tables, key_column: str, role: str) -> DataFrame:
    """Select each version's surrogate key, email and start time as ``key_column``, ``<role>_email`` and ``<role>_from``."""
    accounts = warehouse["dim_user_account"]
    return accounts.selectExpr(
        f"user_sk AS {key_column}",
        f"user_nk AS {role}_email",
        f"effective_from AS {role}_from",
    )


def with_unassigned_provider(accounts: DataFrame) -> DataFrame:
    """Add the default member for missing providers, unless ``accounts`` already contains it."""
    key_and_count = accounts.agg(
        next_free_id_expr("user_sk").alias("user_sk"),
        F.expr(f"count_if({_IS_UNASSIGNED}) AS found"),
    )
    return accounts.union(
        _ACCOUNTS.conform(
            key_and_count.filter("found = 0").select(
                "user_sk", *_unassigned_provider_columns()
            )
        )
    )


def unassigned_provider_key(accounts: DataFrame) -> Column:
    """Return a scalar subquery for the unassigned provider's key, or the one ``with_unassigned_provider`` would assign."""
    existing_key = F.expr(
        f"min_by(user_sk, if({_IS_UNASSIGNED}, effective_from, NULL))"
    )
    return accounts.agg(F.coalesce(existing_key, next_free_id_expr("user_sk"))).scalar()


def _unassigned_provider_columns() -> list[Column]:
    return [
        F.expr(f"'{UNASSIGNED_PROVIDER}' AS user_nk"),
        F.expr("'Unassigned Provider' AS user_name"),
        F.expr("'system' AS role_code"),
        F.expr("binary(NULL) AS organization_sk"),
        timestamp_literal(MIN_TIMESTAMP).alias("effective_from"),
        timestamp_literal(MAX_TIMESTAMP).alias("effective_to"),
        F.expr("true AS is_current"),
    ]


def detect_account_changes(
    accounts: DataFrame, records: Tables, batch_time: datetime
) -> HistoryChanges:
    """Compute the SCD Type 2 changes needed to reflect each user's current name, role and organization.

    A changed account's new version starts at the batch time, so versions are contiguous and never overlap.
    """
    current_users = (
        user_extract(records)
        .withColumnsRenamed({"email": "user_nk", "name": "user_name"})
        .withColumn("organization_sk", digest("organization_name"))
    )
    return merge_history(
        accounts,
        current_users,
        "user_nk",
        ["user_name", "role_code", "organization_sk"],
        batch_time,
    )


def build_version_upserts(accounts: DataFrame, changes: HistoryChanges) -> DataFrame:
    """Build the rows to upsert. Updated versions keep their surrogate keys, and new versions get new keys.

    The unassigned provider is added as a new version if it is missing.
    """
    natural_keys = accounts.select("user_nk").union(changes.opened.select("user_nk"))
    row_if_missing = (
        natural_keys.filter(_IS_UNASSIGNED).groupBy().count().filter("count = 0")
    )
    new_versions = changes.opened.unionByName(
        row_if_missing.select(*_unassigned_provider_columns())
    )
    unkeyed_versions = new_versions.selectExpr("*", "bigint(NULL) AS user_sk")
    keyed_versions = assign_ids(
        unkeyed_versions, "user_sk", ["user_nk"], get_next_free_id(accounts, "user_sk")
    )
    return changes.revised.unionByName(keyed_versions)


def rebuild_account_history(user_feed_rows: DataFrame) -> DataFrame:
    """Rebuild the account history from user feed deliveries, capturing every change between them."""
    valid_rows = user_feed_rows.dropna(
        subset=["email", "name", "role_code", "created_at"]
    ).select(
        F.expr("trim(email) AS user_nk"),
        F.expr("name AS user_name"),
        "role_code",
        organization_name().alias("organization_name"),
        "created_at",
        "batch_ts",
        "line_id",
    )
    latest_per_batch = get_latest_records(
        valid_rows, ["user_nk", "batch_ts"], ["line_id"]
    )
    return rebuild_history(
        latest_per_batch, "user_nk", ["user_name", "role_code", "organization_name"]
    )
