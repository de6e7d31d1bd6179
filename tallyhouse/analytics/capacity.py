"""Capacity analyses: node utilization, reliability and speed, and job queue depth."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
    timestamp_literal,
    minutes_between,
    utc_date,
)
from tallyhouse.functions.workloads import configuration_id
from tallyhouse.lazy import Tables
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import build_ordered_groups, sum_of
from tallyhouse.session import materialize

TREND_DAYS = 7


def get_jobs_with_runtime(jobs: DataFrame) -> DataFrame:
    """Return completed jobs with a positive runtime, added as the ``minutes`` column."""
    completed = jobs.filter("status_code = 'completed' AND finished_at > started_at")
    return completed.withColumn("minutes", minutes_between("started_at", "finished_at"))


def compute_daily_utilization(records: Tables, as_of: datetime) -> DataFrame:
    """Compute job count, total job seconds, busy seconds and peak concurrency per node and date.

    Unfinished jobs are treated as running until ``as_of``. Each run is split into start and stop events
    whose running sum gives the node's concurrency, avoiding a pairwise comparison of overlapping jobs.
    """
    end_ts = F.coalesce("finished_at", timestamp_literal(as_of))
    inclusive_end_ts = F.timestamp_micros(F.unix_micros(end_ts) - 1)
    day_start = f"unix_date(full_date) * {MICROS_PER_DAY}"
    concurrency_deltas = (
        records["jobs"]
        .filter(F.isnotnull("node_id") & (end_ts > F.col("started_at")))
        .select(
            "node_id",
            F.unix_micros("started_at").alias("start"),
            F.unix_micros(end_ts).alias("stop"),
            F.explode(
                F.sequence(utc_date("started_at"), utc_date(inclusive_end_ts))
            ).alias("full_date"),
        )
        .selectExpr(
            "node_id",
            "full_date",
            f"""stack(2, greatest(start - {day_start}, 0), 1, least(stop - {day_start}, {MICROS_PER_DAY}), -1)
                AS (micros, step)""",
        )
        .groupBy("node_id", "full_date", "micros")
        .agg(F.expr("sum(step) AS step"), F.expr("count_if(step > 0) AS starts"))
    )
    idle_delta = "int(jobs - step > 0) - int(jobs > 0)"
    return (
        build_ordered_groups(concurrency_deltas, ["node_id", "full_date"], ["micros"])
        .fold(jobs=sum_of("step"))
        .rows.groupBy("node_id", "full_date")
        .agg(
            F.expr("sum(starts) AS job_count"),
            F.expr(
                f"double(sum(-step * cast(micros AS decimal(12,0)))) / {MICROS_PER_SECOND} AS job_seconds"
            ),
            F.expr(
                f"sum(({idle_delta}) * micros) / {MICROS_PER_SECOND} AS busy_seconds"
            ),
            F.expr("max(jobs) AS peak_jobs"),
        )
        .join(records["nodes"], "node_id")
        .select(
            "node_code",
            "full_date",
            "job_count",
            "job_seconds",
            "busy_seconds",
            "peak_jobs",
        )
    )


def compute_hourly_queue_depth(records: Tables) -> DataFrame:
    """Count waiting and running jobs per solver for each hour in which one of its jobs was created, started or finished.

    Counts are as of the end of the hour. Out-of-order timestamps are clamped so that a job never leaves a
    state before entering it.
    """
    hour_columns = {
        name: floor_time(f"{name}_at", MICROS_PER_HOUR)
        for name in ("created", "started", "finished")
    }
    state_deltas = """stack(5,
        created, 1, 0,
        if(coalesce(started, finished) IS NULL, NULL, greatest(created, least(started, finished))), -1, 0,
        started, 0, 1,
        if(started IS NULL OR finished IS NULL, NULL, greatest(started, finished)), 0, -1,
        finished, 0, 0) AS (hour_start, waiting, running)"""
    # The running sums process one row per solver and hour, regardless of the number of jobs.
    cumulative_window = Window.partitionBy("solver_type").orderBy("hour_start")
    return (
        records["jobs"]
        .withColumns(hour_columns)
        .join(records["tasks"].select("task_id", "solver_type"), "task_id")
        .selectExpr("solver_type", state_deltas)
        .filter("hour_start IS NOT NULL")
        .groupBy("solver_type", "hour_start")
        .agg(
            *(
                F.sum(F.sum(state)).over(cumulative_window).alias(f"{state}_jobs")
                for state in ("waiting", "running")
            )
        )
    )


def compute_failure_trend(records: Tables) -> DataFrame:
    """Compute each node's rolling 7-day rate of failed or invalid jobs, alongside the fleet-wide rate.

    The result has one row per node and date with finished jobs.
    """
    daily_counts = materialize(
        records["jobs"]
        .filter("status_code IN ('completed', 'failed') AND finished_at IS NOT NULL")
        .groupBy("node_id", utc_date("finished_at").alias("full_date"))
        .agg(
            F.expr("count(*) AS jobs"),
            F.expr(
                "count_if(status_code = 'failed' OR validation_status_code = 'invalid') AS bad_jobs"
            ),
            F.expr("sum(retry_count) AS retries"),
        )
        .join(records["nodes"].select("node_id", "node_code"), "node_id")
    )
    fleet_rates = (
        daily_counts.groupBy("full_date")
        .agg(F.expr("sum(jobs) AS jobs"), F.expr("sum(bad_jobs) AS bad_jobs"))
        .selectExpr(
            f"explode(sequence(full_date, full_date + {TREND_DAYS - 1})) AS full_date",
            "jobs",
            "bad_jobs",
        )
        .groupBy("full_date")
        .agg(F.expr("sum(bad_jobs) / sum(jobs) AS fleet_bad_rate"))
    )
    rolling_window = (
        Window.partitionBy("node_id")
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    rolling_sums = {
        f"{name}_7d": F.sum(name).over(rolling_window)
        for name in ("jobs", "bad_jobs", "retries")
    }
    # The fleet rates have only one row per date, so they are safe to broadcast.
    return (
        daily_counts.withColumns(rolling_sums)
        .join(F.broadcast(fleet_rates), "full_date")
        .select(
            "node_code",
            "full_date",
            *rolling_sums,
            safe_divide("bad_jobs_7d", "jobs_7d").alias("bad_rate"),
            "fleet_bad_rate",
        )
    )


def speed_index(records: Tables, iterations: int = 10) -> DataFrame:
    """Estimate each node's relative speed, controlling for its workload mix.

    Log runtime is modeled as a workload effect plus a node effect, fitted by alternating least squares.
    Node effects are shrunk toward zero by one pseudo-observation. Each iteration processes one row per
    workload and node.
    """
    workloads = records["tasks"].select("task_id", configuration_id().alias("workload"))
    runtime_stats = materialize(
        get_jobs_with_runtime(records["jobs"])
        .join(workloads, "task_id")
        .groupBy("workload", "node_id")
        .agg(F.expr("count(*) AS jobs"), F.expr("sum(ln(minutes)) AS log_minutes"))
        .join(records["nodes"], "node_id", "left_semi")
    )
    residual_sum = "sum(log_minutes - jobs * effect)"
    node_effects = runtime_stats.groupBy("node_id").agg(
        F.expr("0D AS effect"), F.expr("sum(jobs) AS job_count")
    )
    for _ in range(iterations):
        by_workload = lookup(runtime_stats, node_effects, "node_id").groupBy("workload")
        workload_effects = by_workload.agg(
            F.expr(f"{residual_sum} / sum(jobs) AS effect")
        )
        by_node = lookup(runtime_stats, workload_effects, "workload").groupBy("node_id")
        node_effects = materialize(
            by_node.agg(
                F.expr(f"{residual_sum} / (sum(jobs) + 1) AS effect"),
                F.expr("sum(jobs) AS job_count"),
            )
        )
    return node_effects.join(records["nodes"], "node_id").selectExpr(
        "node_code", "job_count", "exp(-effect) AS speed_index"
    )
