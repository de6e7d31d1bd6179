"""Workload reports: solver family cost, job outcomes, parameter impact and estimate accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide, sum_amount
from tallyhouse.functions.workloads import cost_band
from tallyhouse.lazy import Tables
from tallyhouse.model.feeds import USAGE_COLUMNS
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.session import materialize
from tallyhouse.warehouse.views import get_fact_with_dates, workloads_with_solver

_STATUS_GROUPS = {
    "open_tasks": "Open",
    "in_progress_tasks": "In Progress",
    "closed_tasks": "Closed",
}


def job_totals() -> list[Column]:
    """Return sum expressions for job count, runtime and cost, aliased to their source column names."""
    return [
        F.expr("sum(jobs_count) AS jobs_count"),
        sum_amount("total_runtime_minutes").alias("total_runtime_minutes"),
        sum_amount("total_job_cost").alias("total_job_cost"),
    ]


def solver_family_cost(warehouse: Tables) -> DataFrame:
    """Aggregate tasks, jobs and cost per solver family, by day and by month, with each family's cost share and rank."""
    period_expr = "stack(2, 'day', full_date, 'month', trunc(full_date, 'month')) AS (grain, period_start)"
    period_window = Window.partitionBy("grain", "period_start")
    return (
        get_fact_with_dates(warehouse, "fact_task_daily")
        .join(workloads_with_solver(warehouse), "workload_sk")
        .join(warehouse["dim_task_status"], "task_status_sk")
        .selectExpr("*", period_expr)
        .groupBy("grain", "period_start", "solver_family_name")
        .agg(
            F.expr("sum(tasks_created_count) AS task_count"),
            F.expr("sum(jobs_requested_count) AS job_count"),
            *(
                F.expr(
                    f"sum(if(status_group = '{group}', tasks_created_count, 0)) AS {name}"
                )
                for name, group in _STATUS_GROUPS.items()
            ),
            sum_amount("total_estimated_cost").alias("estimated_cost"),
            sum_amount("total_actual_cost").alias("actual_cost"),
        )
        .withColumns(
            {
                "cost_share": safe_divide(
                    "actual_cost", F.sum("actual_cost").over(period_window)
                ),
                "cost_rank": F.rank().over(
                    period_window.orderBy(F.desc("actual_cost"))
                ),
            }
        )
    )


def workload_outcomes(warehouse: Tables) -> DataFrame:
    """Return job count, cost, mean runtime and job-weighted mean usage per workload and outcome."""
    return (
        warehouse["fact_job_execution_daily"]
        .groupBy("workload_sk", "job_outcome_sk")
        .agg(
            *job_totals(),
            *(
                F.expr(f"sum(avg_{usage} * jobs_count) AS {usage}")
                for usage in USAGE_COLUMNS
            ),
        )
        .withColumn(
            "workload_jobs", F.sum("jobs_count").over(Window.partitionBy("workload_sk"))
        )
        .join(workloads_with_solver(warehouse), "workload_sk")
        .join(warehouse["dim_job_outcome"], "job_outcome_sk")
        .select(
            "workload_nk",
            "outcome_label",
            "solver_type",
            "jobs_count",
            "total_job_cost",
            safe_divide("jobs_count", "workload_jobs").alias("outcome_share"),
            safe_divide("total_runtime_minutes", "jobs_count").alias(
                "avg_runtime_minutes"
            ),
            *(
                safe_divide(usage, "jobs_count").alias(f"avg_{usage}")
                for usage in USAGE_COLUMNS
            ),
        )
    )


def parameter_impact(warehouse: Tables) -> DataFrame:
    """Return cost and runtime per job for each tag, with their lift over the average of all jobs.

    A job is counted in full under each of its tags, so the totals are not additive across tags.
    """
    workload_totals = materialize(
        warehouse["fact_job_execution_daily"].groupBy("workload_sk").agg(*job_totals())
    )
    per_job = {
        "cost": safe_divide("total_job_cost", "jobs_count"),
        "minutes": safe_divide("total_runtime_minutes", "jobs_count"),
    }
    baselines = {
        name: workload_totals.agg(*job_totals()).select(expr).scalar()
        for name, expr in per_job.items()
    }
    return (
        workload_totals.join(warehouse["bridge_workload_tag"], "workload_sk")
        .groupBy("parameter_tag_sk")
        .agg(F.expr("count(*) AS workload_count"), *job_totals())
        .join(warehouse["dim_parameter_tag"], "parameter_tag_sk")
        .select(
            "tag_key",
            "tag_value",
            "workload_count",
            "jobs_count",
            "total_job_cost",
            "total_runtime_minutes",
            per_job["cost"].alias("cost_per_job"),
            per_job["minutes"].alias("minutes_per_job"),
            safe_divide(per_job["cost"], baselines["cost"]).alias("cost_lift"),
            safe_divide(per_job["minutes"], baselines["minutes"]).alias("runtime_lift"),
        )
    )


def estimate_accuracy(tasks: DataFrame) -> DataFrame:
    """Summarize completed tasks per solver and cost band: totals, overruns and exact actual/estimate ratio quantiles."""
    group_cols = ["solver_type", "cost_band"]
    completed_tasks = tasks.filter(
        "status_code = 'completed' AND estimated_cost > 0"
    ).withColumns(
        {
            "cost_band": cost_band("estimated_cost"),
            "cost_ratio": safe_divide("total_cost", "estimated_cost"),
        }
    )
    totals = completed_tasks.groupBy(*group_cols).agg(
        F.expr("count(*) AS task_count"),
        sum_amount("estimated_cost").alias("estimated_total"),
        sum_amount("total_cost").alias("actual_total"),
        F.expr("count_if(total_cost > estimated_cost) AS overrun_count"),
    )
    quantiles = exact_quantiles(
        completed_tasks, group_cols, "cost_ratio", median_ratio=0.5, p90_ratio=0.9
    )
    return totals.join(quantiles.drop("value_count"), group_cols)
