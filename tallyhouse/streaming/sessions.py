"""Sessionize each job's metric samples by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    MICROS_PER_MINUTE,
    date_key,
    floor_time,
    micros_between,
)
from tallyhouse.lazy import Tables
from tallyhouse.model.entities import METRICS
from tallyhouse.model.table import COUNT, TEXT, TIME, Table, index_by_name
from tallyhouse.operators.merge import (
    insert_missing,
    collect_partition_values,
    read_rows_for_keys,
    upsert,
)
from tallyhouse.session import materialize
from tallyhouse.sources.layer import Batch
from tallyhouse.store.screening import trim_keys
from tallyhouse.streaming.job import StreamJob

# A gap between samples longer than this ends a session.
_SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE

_SAMPLE_TIMES = Table(
    "sample_times",
    dict(job_ref=TEXT, event_timestamp=TIME, date_key="int"),
    METRICS.key,
    "date_key",
)
_SESSIONS = Table(
    "sessions",
    dict(
        job_ref=TEXT,
        session_start=TIME,
        session_end=TIME,
        sample_count=COUNT,
        date_key="int",
    ),
    key=("job_ref", "session_start"),
    partition="date_key",
)


def sessions_job() -> StreamJob:
    """Build the sessionization job. Sample timestamps are deduplicated, and a late sample may merge two sessions."""
    return StreamJob(
        ("feed_operations",),
        index_by_name(_SAMPLE_TIMES, _SESSIONS),
        _select_sample_times,
        _upsert_sessions,
    )


def _select_sample_times(lines: DataFrame) -> DataFrame:
    times = trim_keys(lines.filter(METRICS.selects)).select(*METRICS.key).dropna()
    return times.withColumn("date_key", date_key("event_timestamp"))


def _upsert_sessions(batch: Batch, times: DataFrame) -> None:
    distinct_times = materialize(times.distinct())
    existing_times = batch.read(
        _SAMPLE_TIMES.name, collect_partition_values(distinct_times, "date_key")
    )
    new_times = insert_missing(
        batch, _SAMPLE_TIMES.name, distinct_times, against=existing_times
    ).rows
    # Samples in the same gap-sized time bucket always share a session. Pre-aggregating leaves at most a few
    # rows per job and bucket, so the window partitions below are bounded by time range, not sample volume.
    new_intervals = new_times.groupBy(
        "job_ref", floor_time("event_timestamp", _SESSION_GAP_MICROS).alias("step")
    ).agg(
        F.expr("min(event_timestamp) AS session_start"),
        F.expr("max(event_timestamp) AS session_end"),
        F.expr("count(*) AS sample_count"),
    )
    existing_sessions = read_rows_for_keys(
        batch, _SESSIONS.name, new_times.select("job_ref").distinct()
    )
    intervals = new_intervals.unionByName(
        existing_sessions, allowMissingColumns=True
    ).selectExpr("*", "step IS NULL AS is_stored")
    merged_sessions = _merge_intervals(intervals).withColumn(
        "date_key", date_key("session_start")
    )
    upsert(
        batch,
        _SESSIONS.name,
        merged_sessions,
        against=existing_sessions,
        delete_where="sample_count IS NULL",
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals into sessions, emitting a null-count tombstone for each superseded stored session."""
    job_window = Window.partitionBy("job_ref").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(previous_max_end, "session_start") <= _SESSION_GAP_MICROS
    )
    return (
        intervals.withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("session_start"))
        )
        .withColumn("opening", F.max("opening").over(job_window))
        .selectExpr(
            "job_ref",
            """stack(2, opening, session_end, sample_count, if(is_stored, session_start, opening), NULL, NULL)
               AS (session_start, session_end, sample_count)""",
        )
        .groupBy(*_SESSIONS.key)
        .agg(
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(sample_count) AS sample_count"),
        )
    )


def sessions(tables: Tables) -> DataFrame:
    """Return each session with its first and last sample timestamps and its distinct timestamp count."""
    return tables[_SESSIONS.name].drop("date_key")
