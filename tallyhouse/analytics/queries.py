"""Analytics queries over a data folder. Queries that do not read feeds also accept a published store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    arrivals,
    buyers,
    capacity,
    estimates,
    networks,
    parameters,
    telemetry,
)
from tallyhouse.sources.data_folder import EXPORT_TIME, read_feeds, read_records
from tallyhouse.sources.layer import save_table
from tallyhouse.store.load import read_store


def node_daily_utilization(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute daily busy time and peak job concurrency per node."""
    return capacity.compute_daily_utilization(read_store(spark, data_dir), as_of)


def queue_depth_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waiting and running jobs per solver and hour for capacity planning."""
    return capacity.compute_hourly_queue_depth(read_store(spark, data_dir))


def node_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each node's rolling 7-day rate of failed or invalid jobs with the fleet-wide rate."""
    return capacity.compute_failure_trend(read_store(spark, data_dir))


def node_speed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's relative speed, adjusted for its workload mix."""
    return capacity.speed_index(read_store(spark, data_dir))


def idle_gpu_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a job left its rented GPU idle, with the cost of each."""
    return telemetry.find_idle_episodes(read_store(spark, data_dir))


def log_usage_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each log line to its job's latest usage sample as of the log timestamp."""
    return telemetry.join_logs_to_latest_usage(
        read_feeds(spark, data_dir)["feed_operations"]
    )


def usage_outlier_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose resource usage is an outlier among runs of the same workload."""
    return telemetry.find_usage_outliers(read_store(spark, data_dir))


def log_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize log messages into patterns and compute the job failure rate for each."""
    return telemetry.summarize_failure_patterns(
        read_feeds(spark, data_dir), read_records(spark, data_dir)["jobs"]
    )


def job_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job status transitions in the feed, flagging backward transitions caused by stale lines."""
    return arrivals.count_status_transitions(
        read_feeds(spark, data_dir)["feed_jobs"], read_records(spark, data_dir)["jobs"]
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving events per delivery to show how far back facts must be restated."""
    return arrivals.summarize_event_lateness(
        read_feeds(spark, data_dir)["feed_operations"]
    )


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account balance after each transaction and flag where it turns negative."""
    return buyers.compute_running_balance(read_store(spark, data_dir)["ledger"])


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for buyer cohorts defined by the week of their first task."""
    return buyers.compute_cohort_retention(read_store(spark, data_dir)["tasks"])


def shared_checksum_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of nodes with identical result checksums, a sign of copied results."""
    return networks.find_checksum_components(read_store(spark, data_dir))


def trade_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the buyer-to-provider payment graph."""
    return networks.compute_trade_pagerank(read_store(spark, data_dir))


def parameter_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of runtime and cost with respect to each numeric parameter, per solver."""
    return parameters.compute_elasticity(read_store(spark, data_dir))


def frequent_parameter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of task parameter tags, with their cost and failure rate."""
    return parameters.find_frequent_itemsets(read_store(spark, data_dir)["tasks"])


def approx_active_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct buyers per solver by day, trailing 28 days and month."""
    sketches = estimates.daily_buyer_sketches(read_store(spark, data_dir)["tasks"])
    return estimates.active_buyers(
        save_table("daily_buyer_sketches", sketches, output_dir)
    )


def approx_job_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail queue wait times and runtimes per solver and month."""
    return estimates.estimate_job_time_quantiles(read_store(spark, data_dir))


def approx_noisiest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the jobs that produce the most event feed rows each day, with estimated counts."""
    return estimates.find_noisiest_jobs(read_feeds(spark, data_dir)["feed_operations"])
