"""Provider reports: job value by node tier, hardware usage and outstanding payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, safe_divide, sum_count, sum_amount
from tallyhouse.lazy import Tables
from tallyhouse.model.warehouse import UNASSIGNED_PROVIDER
from tallyhouse.operators.ordered import (
    Span,
    build_ordered_groups,
    last_of,
    max_of,
    sum_of,
)
from tallyhouse.reports.finance import sum_event_amount, filter_finance_events
from tallyhouse.reports.workloads import job_totals
from tallyhouse.warehouse.accounts import account_emails
from tallyhouse.warehouse.views import get_fact_with_dates, workloads_with_solver


def provider_tier_value(warehouse: Tables) -> DataFrame:
    """Return job totals per provider and node tier, with the provider's cost rank and share within the tier."""
    provider_totals = (
        warehouse["fact_job_execution_daily"]
        .groupBy("provider_user_sk", "node_sk")
        .agg(*job_totals())
        .join(
            account_emails(warehouse, "provider_user_sk", "provider"),
            "provider_user_sk",
        )
        .join(warehouse["dim_node"], "node_sk")
        .groupBy("provider_email", "performance_tier")
        .agg(F.expr("count(DISTINCT node_sk) AS node_count"), *job_totals())
    )
    # There are only four tiers, so a window partitioned by tier would rank a quarter of all providers in one task.
    group_cols = ["performance_tier"]
    ranked = (
        build_ordered_groups(
            provider_totals.withColumn("descent", -F.col("total_job_cost")),
            group_cols,
            ["descent", "provider_email"],
        )
        .fold(
            place=sum_of(F.lit(1)),
            cost_above=last_of("total_job_cost", Span.BEFORE),
            tier_cost=sum_of("total_job_cost", Span.GROUP),
        )
        .fold(
            rank_in_tier=max_of(
                F.expr("if(cost_above <=> total_job_cost, NULL, place)")
            )
        )
    )
    return ranked.rows.select(
        *provider_totals.columns,
        safe_divide("total_job_cost", "jobs_count").alias("cost_per_job"),
        "rank_in_tier",
        safe_divide("total_job_cost", "tier_cost").alias("tier_share"),
    )


def hardware_cube(warehouse: Tables) -> DataFrame:
    """Build a cube of job totals and distinct buyers over month, solver family, GPU family and price band.

    ``level_mask`` has a bit set for each rolled-up column, which distinguishes subtotals from a null family.
    """
    cube_cols = ["month", "solver_family_name", "gpu_family_name", "price_band"]
    nodes = warehouse["dim_node"].join(
        warehouse["dim_gpu_family"], "gpu_family_sk", "left"
    )
    # The cube expands each row into sixteen, so pre-aggregate to one row per buyer at the finest grain.
    buyer_totals = (
        get_fact_with_dates(warehouse, "fact_job_execution_daily")
        .join(account_emails(warehouse, "buyer_user_sk", "buyer"), "buyer_user_sk")
        .join(workloads_with_solver(warehouse), "workload_sk")
        .join(nodes, "node_sk")
        .groupBy(*cube_cols, "buyer_email")
        .agg(*job_totals())
    )
    cube = buyer_totals.cube(*cube_cols).agg(
        F.expr("int(grouping_id()) AS level_mask"),
        *job_totals(),
        F.expr("count(DISTINCT buyer_email) AS buyer_count"),
    )
    return cube.selectExpr("level_mask", "* EXCEPT (level_mask)")


def provider_settlement(warehouse: Tables) -> DataFrame:
    """Return job value, payouts and the running unsettled balance per provider and month."""
    job_values = (
        get_fact_with_dates(warehouse, "fact_job_execution_daily")
        .groupBy(F.expr("provider_user_sk AS user_sk"), "month")
        .agg(
            F.expr("sum(jobs_count) AS jobs_count"),
            sum_amount("total_job_cost").alias("job_value"),
        )
    )
    payouts = (
        filter_finance_events(warehouse, "payout_paid", "payout_pending")
        .groupBy("user_sk", "month")
        .agg(
            sum_event_amount("payout_paid").alias("paid_amount"),
            sum_event_amount("payout_pending").alias("pending_amount"),
        )
    )
    cumulative_window = Window.partitionBy("provider_email").orderBy("month")
    unsettled = F.expr("sum(job_value - paid_amount - pending_amount)").over(
        cumulative_window
    )
    return (
        job_values.unionByName(payouts, allowMissingColumns=True)
        .join(account_emails(warehouse, "user_sk", "provider"), "user_sk")
        .filter(f"provider_email != '{UNASSIGNED_PROVIDER}'")
        .groupBy("provider_email", "month")
        .agg(
            sum_count("jobs_count").alias("jobs_count"),
            *(
                sum_amount(name).alias(name)
                for name in ("job_value", "paid_amount", "pending_amount")
            ),
        )
        .withColumn("unsettled", unsettled.cast(TOTAL_TYPE))
    )
