"""Backfill a streaming job from staged feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.lazy import Tables, map_concurrently
from tallyhouse.session import new_workspace_path
from tallyhouse.sources.csv_feeds import land_deliveries
from tallyhouse.sources.deliveries import delivery_times
from tallyhouse.sources.layer import Snapshot
from tallyhouse.streaming.job import StreamJob


def replay(
    spark: SparkSession, job: StreamJob, feeds: Tables, num_runs: int = 2
) -> Snapshot:
    """Replay the staged deliveries through ``job`` in a new workspace and return its tables.

    The deliveries are written as CSV files in ``num_runs`` chunks, oldest first. The stream stops after
    each chunk and restarts from its checkpoint for the next.
    """
    workspace = new_workspace_path(spark, "stream")
    landing_dir = f"{workspace}/landing"
    output_dir = f"{workspace}/tables"
    staged_feeds = {name: feeds[name] for name in job.feeds}
    batch_timestamps = delivery_times(staged_feeds)
    for run in range(num_runs):
        chunk = batch_timestamps[
            len(batch_timestamps)
            * run
            // num_runs : len(batch_timestamps)
            * (run + 1)
            // num_runs
        ]
        if chunk:
            _write_to_landing_dir(spark, staged_feeds, chunk, landing_dir)
            job.start(spark, landing_dir, output_dir).awaitTermination()
    return job.published(spark, output_dir)


def _write_to_landing_dir(
    spark: SparkSession,
    feeds: Tables,
    batch_timestamps: list[datetime],
    landing_dir: str,
) -> None:
    in_time_range = F.col("batch_ts").between(
        timestamp_literal(batch_timestamps[0]), timestamp_literal(batch_timestamps[-1])
    )
    map_concurrently(
        spark,
        feeds,
        lambda name: land_deliveries(
            feeds[name].filter(in_time_range), f"{landing_dir}/{name}"
        ),
    )
