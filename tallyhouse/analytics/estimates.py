"""Estimates from mergeable sketches. Each task sends one sketch of bounded size per group, however large it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import minutes_between, month_start, utc_date
from tallyhouse.lazy import Tables
from tallyhouse.model.entities import LOGS, METRICS

# 2**14 registers take 16 kB at most and give a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank is off by one part in this many at most.
_QUANTILE_ACCURACY = 5_000

# Tracking this many jobs keeps a count within 0.05% of the day's rows.
_MAX_TRACKED_JOBS = 6_000


def daily_buyer_sketches(tasks: DataFrame) -> DataFrame:
    """Per solver and date: the tasks, and a HyperLogLog sketch of their buyers that merges over any dates."""
    return tasks.groupBy("solver_type", utc_date("created_at").alias("full_date")).agg(
        F.expr("count(*) AS task_count"),
        F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("buyers"),
    )


def active_buyers(sketches: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Tasks and estimated buyers per solver: for each day with tasks, the days up to it, and each month."""
    periods = f"""concat(
        array(struct('day' AS grain, full_date AS period_date),
              struct('month' AS grain, trunc(full_date, 'month') AS period_date)),
        transform(sequence(0, {trailing_days - 1}),
                  later -> struct('trailing_{trailing_days}' AS grain, full_date + later AS period_date)))"""
    return (
        sketches.selectExpr("*", f"inline({periods})")
        .groupBy("grain", "period_date", "solver_type")
        .agg(
            F.expr("sum(task_count) AS task_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS active_buyers"),
            F.expr("max(full_date) AS last_date"),
        )
        .filter("last_date >= period_date")
        .drop("last_date")
    )


def estimate_job_time_quantiles(records: Tables) -> DataFrame:
    """Per solver, month of creation and measure ('wait' or 'runtime'): jobs, the longest, and three quantiles."""
    durations = {
        "wait": minutes_between("created_at", "started_at"),
        "runtime": minutes_between("started_at", "finished_at"),
    }
    return (
        records["jobs"]
        .withColumns({"month": month_start(utc_date("created_at")), **durations})
        .join(records["tasks"].select("task_id", "solver_type"), "task_id")
        .unpivot(["solver_type", "month"], list(durations), "measure", "minutes")
        .filter("minutes >= 0")
        .groupBy("solver_type", "month", "measure")
        .agg(
            F.expr("count(*) AS job_count"),
            F.expr("max(minutes) AS max_minutes"),
            F.percentile_approx("minutes", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p95",
            "quantiles[2] AS p99",
        )
    )


def find_noisiest_jobs(event_lines: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Per date, the jobs estimated to send ``min_share`` of its sample and log rows, copies included.

    With the default, every job with 1% of the rows is listed and none with less than 0.5%.
    """
    top = f"approx_top_k(trim(job_ref), {round(2 / min_share)}, {_MAX_TRACKED_JOBS})"
    return (
        event_lines.filter(f"{METRICS.selects} OR {LOGS.selects}")
        .dropna(subset=["job_ref", "event_timestamp"])
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(F.expr(f"{top} AS top"), F.expr("count(*) AS day_rows"))
        .selectExpr(
            "event_date", "inline(top) AS (job_ref, estimated_rows)", "day_rows"
        )
        .filter(f"estimated_rows >= {min_share} * day_rows")
    )
