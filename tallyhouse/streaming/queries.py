"""Entry points that backfill each streaming job from a data folder's staged feeds, restarting halfway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.data_folder import read_feeds, read_history, read_records
from tallyhouse.streaming.finance import daily_totals, finance_job
from tallyhouse.streaming.ingest import daily_volumes, ingest_job
from tallyhouse.streaming.job_state import job_state_job, job_states
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.sessions import sessions, sessions_job
from tallyhouse.streaming.start_delay import start_delay_job, start_delays
from tallyhouse.streaming.usage_windows import usage_windows, usage_windows_job


def stream_ingest_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each event line to its route table exactly once and return the daily volumes written."""
    return daily_volumes(replay(spark, ingest_job(), read_feeds(spark, data_dir)))


def stream_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each job's latest state from the job feed."""
    return job_states(replay(spark, job_state_job(), read_feeds(spark, data_dir)))


def stream_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resource usage per node over sliding one-hour windows."""
    feeds = read_feeds(spark, data_dir)
    return usage_windows(
        replay(
            spark,
            usage_windows_job(feeds["feed_jobs"], read_records(spark, data_dir)),
            feeds,
        )
    )


def stream_finance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily financial totals per organization as entries are corrected and payouts are paid."""
    return daily_totals(
        replay(
            spark,
            finance_job(read_history(spark, data_dir)),
            read_feeds(spark, data_dir),
        )
    )


def stream_metric_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each job's telemetry to reveal gaps in agent reporting."""
    return sessions(replay(spark, sessions_job(), read_feeds(spark, data_dir)))


def stream_task_start_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the task and job streams to flag tasks with no job started within an hour."""
    return start_delays(replay(spark, start_delay_job(), read_feeds(spark, data_dir)))
