"""Account running balances and buyer cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, safe_divide, sum_amount
from tallyhouse.functions.times import utc_date
from tallyhouse.model.entities import TRANSACTIONS
from tallyhouse.operators.ordered import build_ordered_groups, min_of, sum_of


def compute_running_balance(ledger: DataFrame) -> DataFrame:
    """Return each transaction with the running balance, its running minimum, and whether it turned negative."""
    entries = ledger.filter(
        f"{TRANSACTIONS.selects} AND {TRANSACTIONS.codes_known}"
    ).selectExpr(
        "entry_id",
        "user_id",
        "created_at",
        "if(event_code = 'credit', amount, -amount) AS signed_amount",
    )
    return (
        build_ordered_groups(entries, ["user_id"], ["created_at", "entry_id"])
        .fold(balance=sum_of("signed_amount"))
        .fold(lowest=min_of("balance"))
        .rows.selectExpr(
            *entries.columns,
            f"cast(balance AS {TOTAL_TYPE}) AS balance_after",
            f"cast(lowest AS {TOTAL_TYPE}) AS lowest_balance",
            "balance < 0 AND balance - signed_amount >= 0 AS turned_negative",
        )
    )


def compute_cohort_retention(tasks: DataFrame) -> DataFrame:
    """Compute weekly retention, task count and spend per cohort, defined by the week of each buyer's first task."""
    created_date = utc_date("created_at")
    # Both windows process one row per week in each partition, regardless of buyer activity or cohort size.
    weekly_activity = (
        tasks.groupBy(
            "user_id", F.date_sub(created_date, F.weekday(created_date)).alias("week")
        )
        .agg(
            F.expr("count(*) AS task_count"),
            sum_amount("total_cost").alias("total_cost"),
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    return (
        weekly_activity.groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(
            F.expr("count(*) AS active_buyers"),
            F.expr("sum(task_count) AS task_count"),
            sum_amount("total_cost").alias("total_cost"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", safe_divide("active_buyers", "cohort_size"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_buyers",
            "retention",
            "task_count",
            "total_cost",
        )
    )
