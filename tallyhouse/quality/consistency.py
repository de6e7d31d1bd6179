"""Consistency checks across stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_amount
from tallyhouse.functions.times import MAX_TIMESTAMP, timestamp_literal
from tallyhouse.lazy import Tables
from tallyhouse.model.codes import LOOKUPS
from tallyhouse.operators.ordered import Span, build_ordered_groups, max_of, sum_of

# ``reach`` is the maximum ``effective_to`` across the same user's earlier versions.
_HISTORY_PROBLEMS = {
    "empty_interval": "effective_to <= effective_from",
    "overlap": "effective_from < reach",
    "gap": "effective_from > reach",
    "several_current": "is_current AND current_versions > 1",
    "no_current": "version_number = versions AND current_versions = 0",
    "flag_mismatch": "is_current != is_open",
}

_STATUS_MATCHES_JOBS = """CASE status_code WHEN 'created' THEN queued = job_count
                                        WHEN 'running' THEN running > 0
                                        WHEN 'completed' THEN job_count > 0 AND completed = job_count
                                        WHEN 'failed' THEN failed > 0
                                        ELSE false END"""


def find_history_problems(history_df: DataFrame) -> DataFrame:
    """Validate the SCD Type 2 account history, returning one row per version and problem (empty if valid)."""
    problems_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in _HISTORY_PROBLEMS.items()
    )
    intervals_df = history_df.select(
        "user_sk", "user_nk", "effective_from", "effective_to", "is_current"
    )
    return (
        build_ordered_groups(intervals_df, ["user_nk"], ["effective_from", "user_sk"])
        .fold(
            reach=max_of("effective_to", Span.BEFORE),
            version_number=sum_of(F.lit(1)),
            versions=sum_of(F.lit(1), Span.GROUP),
            current_versions=sum_of(F.expr("int(is_current)"), Span.GROUP),
        )
        .rows.withColumn(
            "is_open", F.col("effective_to") == timestamp_literal(MAX_TIMESTAMP)
        )
        .selectExpr(
            "user_sk",
            f"explode(array({problems_sql})) AS problem",
            "user_nk",
            "effective_from",
        )
        .filter("problem IS NOT NULL")
    )


def find_inconsistent_tasks(records: Tables) -> DataFrame:
    """Return tasks whose status is inconsistent with their jobs, or closed tasks whose cost differs from the job total."""
    statuses = list(LOOKUPS["job_statuses"])
    job_stats_df = (
        records["jobs"]
        .groupBy("task_id")
        .agg(
            F.expr("count(*) AS job_count"),
            sum_amount("total_cost").alias("jobs_cost"),
            *(
                F.expr(f"count_if(status_code = '{status}') AS {status}")
                for status in statuses
            ),
        )
    )
    return (
        records["tasks"]
        .join(job_stats_df, "task_id", "left")
        .fillna(0, ["job_count", "jobs_cost", *statuses])
        .selectExpr(
            "task_ref",
            "status_code",
            "total_cost",
            "job_count",
            "jobs_cost",
            f"{_STATUS_MATCHES_JOBS} AS status_ok",
            "status_code NOT IN ('completed', 'failed') OR total_cost = jobs_cost AS cost_ok",
        )
        .filter("NOT (status_ok AND cost_ok)")
    )


def sample_coverage(records: Tables) -> DataFrame:
    """Count each node's started jobs, those without samples, total samples and samples outside the job's run time.

    The job fact treats a job without samples as zero usage, so a node that sends no metrics looks idle in every report.
    """
    started_jobs_df = (
        records["jobs"]
        .filter("started_at IS NOT NULL")
        .select("job_id", "node_id", "started_at", "finished_at")
    )
    outside_run_sql = "metric_timestamp < started_at OR metric_timestamp > finished_at"
    sample_stats_df = (
        records["metrics"]
        .join(started_jobs_df, "job_id")
        .groupBy("node_id")
        .agg(
            F.expr("count(DISTINCT job_id) AS sampled_jobs"),
            F.expr("count(*) AS sample_count"),
            F.expr(f"count_if({outside_run_sql}) AS stray_samples"),
        )
    )
    return (
        started_jobs_df.groupBy("node_id")
        .agg(F.expr("count(*) AS started_jobs"))
        .join(sample_stats_df, "node_id", "left")
        .fillna(0, ["sampled_jobs", "sample_count", "stray_samples"])
        .join(records["nodes"], "node_id")
        .withColumn("silent_jobs", F.expr("started_jobs - sampled_jobs"))
        .select(
            "node_code", "started_jobs", "silent_jobs", "sample_count", "stray_samples"
        )
    )
