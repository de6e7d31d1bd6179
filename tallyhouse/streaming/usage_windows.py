"""Aggregate resource usage per node over one-hour windows that slide every 30 minutes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, safe_divide
from tallyhouse.functions.times import MICROS_PER_MINUTE, date_key, floor_time
from tallyhouse.lazy import Tables, run_concurrently
from tallyhouse.model.entities import METRICS
from tallyhouse.model.feeds import ARRIVAL_KEY, USAGE_COLUMNS
from tallyhouse.model.table import COUNT, ID, QUANTITY, TEXT, TIME, Table, index_by_name
from tallyhouse.model.warehouse import UNASSIGNED_NODE
from tallyhouse.operators.merge import upsert_aggregates, collect_partition_values
from tallyhouse.operators.rows import get_latest_records
from tallyhouse.session import materialize
from tallyhouse.sources.layer import Batch
from tallyhouse.store.screening import trim_keys
from tallyhouse.streaming.job import StreamJob

_PROCESSED_LINES = Table(
    "counted_lines",
    dict(line_id=ID, delivery_key="int"),
    key=("line_id",),
    partition="delivery_key",
)

# Store sums instead of averages so that late samples can be added incrementally.
_WINDOWS = Table(
    "usage_windows",
    dict(
        date_key="int",
        node_code=TEXT,
        window_start=TIME,
        sample_count=COUNT,
        cpu_usage=TOTAL_TYPE,
        gpu_usage=TOTAL_TYPE,
        max_memory_usage=QUANTITY,
    ),
    key=("date_key", "node_code", "window_start"),
    partition="date_key",
)


def usage_windows_job(job_feed_rows: DataFrame, records: Tables) -> StreamJob:
    """Build the streaming job that aggregates usage by node and window.

    A job's node comes from its latest row in ``job_feed_rows`` that has one, falling back to the
    stored node and then to the unassigned node.
    """
    feed_placements = (
        trim_keys(job_feed_rows)
        .filter("node_code != ''")
        .select("job_ref", "node_code", *ARRIVAL_KEY)
    )
    stored_placements = (
        records["jobs"].join(records["nodes"], "node_id").select("job_ref", "node_code")
    )
    # Stored jobs have a null arrival key, which sorts first, so any feed row takes precedence.
    placements = get_latest_records(
        feed_placements.unionByName(stored_placements, allowMissingColumns=True),
        ["job_ref"],
        ARRIVAL_KEY,
    )
    merge_batch = partial(
        _merge_samples, materialize(placements.select("job_ref", "node_code"))
    )
    return StreamJob(
        ("feed_operations",),
        index_by_name(_PROCESSED_LINES, _WINDOWS),
        _select_samples,
        merge_batch,
    )


def _select_samples(lines: DataFrame) -> DataFrame:
    return trim_keys(lines.filter(METRICS.sound)).select(
        "line_id",
        date_key("batch_ts").alias("delivery_key"),
        "job_ref",
        "event_timestamp",
        *USAGE_COLUMNS,
    )


def _merge_samples(placements: DataFrame, batch: Batch, samples: DataFrame) -> None:
    distinct_samples = materialize(samples.distinct())
    processed_lines = batch.read(
        _PROCESSED_LINES.name,
        collect_partition_values(distinct_samples, "delivery_key"),
    )
    new_samples = distinct_samples.join(processed_lines, "line_id", "left_anti")
    contributions = (
        new_samples.join(placements, "job_ref", "left")
        .withColumn("half_hour", floor_time("event_timestamp", 30 * MICROS_PER_MINUTE))
        .selectExpr(
            f"coalesce(node_code, '{UNASSIGNED_NODE}') AS node_code",
            "explode(array(half_hour, half_hour - INTERVAL 30 MINUTES)) AS window_start",
            "1 AS sample_count",
            "cpu_usage",
            "gpu_usage",
            "memory_usage AS max_memory_usage",
        )
        .withColumn("date_key", date_key("window_start"))
    )
    run_concurrently(
        batch.layer.spark,
        lambda: batch.write(_PROCESSED_LINES.name, new_samples),
        lambda: upsert_aggregates(
            batch, _WINDOWS.name, contributions, _aggregate_by_window
        ),
    )


def _aggregate_by_window(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_WINDOWS.key).agg(
        *(
            F.expr(f"sum({column}) AS {column}")
            for column in ("sample_count", "cpu_usage", "gpu_usage")
        ),
        F.expr("max(max_memory_usage) AS max_memory_usage"),
    )


def usage_windows(tables: Tables) -> DataFrame:
    """Return the sample count, average CPU and GPU usage, and peak memory usage per node and window."""
    return tables[_WINDOWS.name].select(
        "node_code",
        "window_start",
        "sample_count",
        safe_divide("cpu_usage", "sample_count").alias("avg_cpu_usage"),
        safe_divide("gpu_usage", "sample_count").alias("avg_gpu_usage"),
        "max_memory_usage",
    )
