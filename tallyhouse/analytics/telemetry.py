"""Analyses of job usage samples and log lines. Either dataset may be heavily skewed toward a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.times import MICROS_PER_HOUR, micros_between
from tallyhouse.functions.workloads import configuration_id
from tallyhouse.lazy import Tables
from tallyhouse.model.entities import LOGS, METRICS
from tallyhouse.model.feeds import ARRIVAL_KEY, USAGE_COLUMNS
from tallyhouse.operators.joins import broadcast_if_small, lookup
from tallyhouse.operators.ordered import build_ordered_groups, last_of, sum_of
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.rows import get_latest_records
from tallyhouse.session import materialize
from tallyhouse.store.screening import trim_keys
from tallyhouse.warehouse.extracts import mean_usage


def find_idle_episodes(
    records: Tables, idle_threshold: int = 5, min_samples: int = 3
) -> DataFrame:
    """Find episodes of consecutive idle GPU samples for each job, with the cost of the idle time."""
    samples = records["metrics"].selectExpr(
        "job_id",
        "metric_timestamp",
        "cpu_usage",
        f"int(gpu_usage >= {idle_threshold}) AS busy",
    )
    gpu_nodes = (
        records["nodes"]
        .filter("gpu_model != ''")
        .select("node_id", "node_code", "price_gpu_hour")
    )
    gpu_jobs = (
        records["jobs"]
        .select("job_id", "job_ref", "node_id")
        .join(gpu_nodes, "node_id")
    )
    gpu_job_ids = broadcast_if_small(gpu_jobs.select("job_id"))
    # Gaps and islands: idle samples in the same episode share the same running count of busy samples.
    episodes = (
        build_ordered_groups(
            samples.join(gpu_job_ids, "job_id", "left_semi"),
            ["job_id"],
            ["metric_timestamp"],
        )
        .fold(episode=sum_of("busy"))
        .rows.filter("busy = 0")
        .groupBy("job_id", "episode")
        .agg(
            F.expr("min(metric_timestamp) AS idle_from"),
            F.expr("max(metric_timestamp) AS idle_to"),
            F.expr("count(*) AS sample_count"),
            F.expr("sum(cpu_usage) AS cpu_usage"),
        )
        .filter(f"sample_count >= {min_samples}")
    )
    return episodes.join(gpu_jobs, "job_id").select(
        "job_ref",
        "idle_from",
        "idle_to",
        "node_code",
        "sample_count",
        safe_divide("cpu_usage", "sample_count").alias("avg_cpu_usage"),
        (
            micros_between("idle_from", "idle_to")
            / MICROS_PER_HOUR
            * F.col("price_gpu_hour")
        ).alias("idle_cost"),
    )


def join_logs_to_latest_usage(event_lines: DataFrame) -> DataFrame:
    """As-of join each log line to its job's latest usage sample at or before the log timestamp.

    Samples and log lines are merged into one timeline per job and the last sample is forward-filled,
    so each log line matches at most one sample.
    """
    is_valid_log = (
        f"{LOGS.selects} AND job_ref IS NOT NULL AND event_timestamp IS NOT NULL"
    )
    timeline = (
        trim_keys(
            event_lines.filter(
                f"({is_valid_log}) OR ({METRICS.selects} AND {METRICS.complete})"
            )
        )
        .selectExpr(
            "job_ref",
            "event_timestamp",
            f"{LOGS.selects} AS is_log",
            *ARRIVAL_KEY,
            *USAGE_COLUMNS,
        )
        .distinct()
    )
    sample = F.expr(
        f"if(is_log, NULL, struct(event_timestamp AS sampled_at, {', '.join(USAGE_COLUMNS)}))"
    )
    return (
        build_ordered_groups(
            timeline, ["job_ref"], ["event_timestamp", "is_log", *ARRIVAL_KEY]
        )
        .fold(sample=last_of(sample))
        .rows.filter("is_log")
        .selectExpr("line_id", "job_ref", "event_timestamp AS logged_at", "sample.*")
    )


def find_usage_outliers(
    records: Tables, min_peers: int = 10, mad_threshold: int = 5
) -> DataFrame:
    """Find resource usage outliers using the median absolute deviation (MAD).

    A job is an outlier if its mean usage is more than ``mad_threshold`` MADs from its workload's median.
    """
    group_keys = ["workload", "measure"]
    stack_args = ", ".join(f"'{column}', avg_{column}" for column in USAGE_COLUMNS)
    means = materialize(
        mean_usage(records["metrics"])
        .join(records["jobs"].select("job_id", "job_ref", "task_id"), "job_id")
        .join(
            records["tasks"].select("task_id", configuration_id().alias("workload")),
            "task_id",
        )
        .drop("job_id", "task_id")
    ).selectExpr(
        "job_ref",
        "workload",
        f"stack({len(USAGE_COLUMNS)}, {stack_args}) AS (measure, job_mean)",
    )

    medians = exact_quantiles(means, group_keys, "job_mean", median=0.5).filter(
        f"value_count >= {min_peers}"
    )
    deviations = materialize(
        lookup(means, medians, group_keys)
        .selectExpr(
            *means.columns,
            "value_count AS peer_count",
            "cast(median AS decimal(14,4)) AS peer_median",
        )
        .selectExpr("*", "abs(job_mean - peer_median) AS distance")
    )
    group_mads = exact_quantiles(deviations, group_keys, "distance", spread=0.5).filter(
        "spread > 0"
    )
    return (
        lookup(
            deviations,
            group_mads.selectExpr(
                *group_keys, "cast(spread AS decimal(14,4)) AS peer_spread"
            ),
            group_keys,
        )
        .filter(f"distance > {mad_threshold} * peer_spread")
        .select(
            "job_ref", "measure", "job_mean", "peer_count", "peer_median", "peer_spread"
        )
    )


def summarize_failure_patterns(feeds: Tables, stored_jobs: DataFrame) -> DataFrame:
    """Count lines, jobs and failed jobs per log pattern (a message's first line with numbers replaced by '#').

    A job's status comes from its latest feed line with a non-null status, falling back to the stored status.
    """
    feed_statuses = (
        trim_keys(feeds["feed_jobs"])
        .select("job_ref", "status_code", *ARRIVAL_KEY)
        .dropna()
    )
    # Stored jobs have a null arrival key, so they sort before every feed line.
    statuses = feed_statuses.unionByName(
        stored_jobs.select("job_ref", "status_code"), allowMissingColumns=True
    )
    failed_jobs = (
        get_latest_records(statuses, ["job_ref"], ARRIVAL_KEY)
        .filter("status_code = 'failed'")
        .select("job_ref", "status_code")
    )
    pattern = F.regexp_replace(F.substring_index("message", "\n", 1), "[0-9]+", "#")
    job_pattern_counts = (
        trim_keys(
            feeds["feed_operations"]
            .filter(LOGS.selects)
            .dropna(subset=["job_ref", "message"])
        )
        .groupBy(pattern.alias("log_pattern"), "job_ref")
        .agg(F.expr("count(DISTINCT line_id) AS line_count"))
    )
    return (
        lookup(job_pattern_counts, failed_jobs, "job_ref", "left")
        .groupBy("log_pattern")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("count(*) AS job_count"),
            F.expr("count(status_code) AS failed_jobs"),
            F.expr("count(status_code) / count(*) AS failed_share"),
        )
    )
