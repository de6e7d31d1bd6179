"""Finance reports: cash flow over time and spend by organization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, sum_amount
from tallyhouse.lazy import Tables
from tallyhouse.model.warehouse import NO_ORGANIZATION
from tallyhouse.warehouse.accounts import accounts_with_organization_names
from tallyhouse.warehouse.views import get_fact_with_dates

_EVENT_CODES = ("debit", "credit", "payout_pending", "payout_paid")


def filter_finance_events(warehouse: Tables, *codes: str) -> DataFrame:
    """Return the finance fact rows for the given event ``codes``, with date attributes."""
    events = warehouse["dim_finance_event"].filter(
        F.col("finance_event_code").isin(*codes)
    )
    return get_fact_with_dates(warehouse, "fact_finance_daily").join(
        events, "finance_event_sk"
    )


def sum_event_amount(code: str) -> Column:
    """Sum the amount for one event code over the output of ``filter_finance_events``."""
    return sum_amount(F.expr(f"if(finance_event_code = '{code}', total_amount, NULL)"))


def cash_flow(warehouse: Tables) -> DataFrame:
    """Return charges, top-ups and payouts for every date in the fact's range, with rolling 7-day and running totals."""
    amount_cols = [f"{code}_amount" for code in _EVENT_CODES]
    events_by_date = filter_finance_events(warehouse, *_EVENT_CODES).groupBy(
        "full_date"
    )
    daily_totals = events_by_date.agg(
        *(
            sum_event_amount(code).alias(name)
            for code, name in zip(_EVENT_CODES, amount_cols)
        )
    )

    # There is only one row per date from here on, so the unpartitioned windows stay small.
    date_window = Window.orderBy("full_date")
    fill_dates = F.sequence(
        "full_date",
        F.coalesce(F.date_sub(F.lead("full_date").over(date_window), 1), "full_date"),
    )
    gap_filled = (
        daily_totals.withColumn("dates", fill_dates)
        .selectExpr("posexplode(dates) AS (days_later, full_date)", *amount_cols)
        .selectExpr(
            "full_date",
            *(f"if(days_later = 0, {name}, 0) AS {name}" for name in amount_cols),
        )
        .selectExpr("*", "payout_pending_amount + payout_paid_amount AS payouts")
    )
    window_7d = date_window.rowsBetween(-6, Window.currentRow)
    metrics = {
        "outflow": F.expr("debit_amount + payouts"),
        "net_flow": F.expr("credit_amount - debit_amount - payouts"),
        "debit_7d": F.sum("debit_amount").over(window_7d),
        "payout_7d": F.sum("payouts").over(window_7d),
        "charges_less_payouts": F.expr("sum(debit_amount - payouts)").over(date_window),
    }
    return gap_filled.select(
        "full_date",
        *amount_cols,
        *(expr.cast(TOTAL_TYPE).alias(name) for name, expr in metrics.items()),
    )


def organization_spend(warehouse: Tables) -> DataFrame:
    """Return monthly spend and buyer counts per organization, by historical (as-was) and latest (as-is) membership."""
    account_versions = accounts_with_organization_names(warehouse).fillna(
        {"organization_name": NO_ORGANIZATION}
    )
    latest_organizations = account_versions.groupBy("user_nk").agg(
        F.expr(
            "max_by(organization_name, struct(effective_from, user_sk)) AS present_organization"
        )
    )
    attributed_spend = (
        filter_finance_events(warehouse, "debit")
        .groupBy("user_sk", "month")
        .agg(sum_amount("total_amount").alias("spend"))
        .join(account_versions.join(latest_organizations, "user_nk"), "user_sk")
        .selectExpr(
            "month",
            "user_nk",
            "spend",
            "stack(2, 'was', organization_name, 'is', present_organization) AS (side, organization_name)",
        )
    )
    sides = ("was", "is")
    buyer_spend = attributed_spend.groupBy("month", "organization_name", "user_nk").agg(
        *(
            F.expr(f"sum(if(side = '{side}', spend, NULL)) AS spend_as_{side}")
            for side in sides
        )
    )
    return buyer_spend.groupBy("month", "organization_name").agg(
        *(sum_amount(f"spend_as_{side}").alias(f"spend_as_{side}") for side in sides),
        *(F.expr(f"count(spend_as_{side}) AS buyers_as_{side}") for side in sides),
    )
