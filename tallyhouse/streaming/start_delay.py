"""Match tasks to the jobs that start within an hour of task creation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    month_key,
)
from tallyhouse.lazy import Tables, map_concurrently
from tallyhouse.model.table import COUNT, TEXT, TIME, Table, index_by_name
from tallyhouse.operators.merge import insert_missing, read_rows_for_keys, upsert
from tallyhouse.operators.ordered import build_ordered_groups, min_of, sum_of
from tallyhouse.session import materialize
from tallyhouse.sources.layer import Batch
from tallyhouse.store.screening import trim_keys
from tallyhouse.streaming.job import StreamJob

_MAX_START_DELAY_MICROS = MICROS_PER_HOUR

_TASK_KEY = ("task_ref", "created_at")
_START_KEY = ("task_ref", "job_ref", "started_at")

_TASKS = Table(
    "tasks",
    dict(task_ref=TEXT, created_at=TIME, month_key="int"),
    _TASK_KEY,
    "month_key",
)
_STARTS = Table(
    "starts",
    dict(task_ref=TEXT, job_ref=TEXT, started_at=TIME, month_key="int"),
    _START_KEY,
    "month_key",
)
_MATCHES = Table(
    "matches",
    dict(
        task_ref=TEXT,
        created_at=TIME,
        jobs_started=COUNT,
        first_started_at=TIME,
        month_key="int",
    ),
    key=_TASK_KEY,
    partition="month_key",
)


def start_delay_job() -> StreamJob:
    """Build the streaming job that matches tasks to job starts.

    Either side may arrive first, so both are persisted and a task is rematched whenever its
    ``task_ref`` appears in either feed.
    """
    return StreamJob(
        ("feed_tasks", "feed_jobs"),
        index_by_name(_TASKS, _STARTS, _MATCHES),
        _union_tasks_and_starts,
        _upsert_matches,
    )


def _union_tasks_and_starts(task_lines: DataFrame, job_lines: DataFrame) -> DataFrame:
    def prepare_side(feed_rows: DataFrame, table: Table) -> DataFrame:
        keys = trim_keys(feed_rows).select(*table.key).dropna()
        return keys.withColumns(
            {"side": F.lit(table.name), "month_key": month_key(table.key[-1])}
        )

    return prepare_side(task_lines, _TASKS).unionByName(
        prepare_side(job_lines, _STARTS), allowMissingColumns=True
    )


def _upsert_matches(batch: Batch, rows: DataFrame) -> None:
    distinct_rows = materialize(rows.distinct())
    affected_task_refs = distinct_rows.select("task_ref").distinct()

    def merge_side(side: str) -> DataFrame:
        existing_rows = read_rows_for_keys(batch, side, affected_task_refs)
        inserted = insert_missing(
            batch, side, distinct_rows.filter(f"side = '{side}'"), against=existing_rows
        )
        return existing_rows.unionByName(inserted.rows.drop("action"))

    tasks, starts = map_concurrently(
        batch.layer.spark, (_TASKS.name, _STARTS.name), merge_side
    ).values()
    matches = match_starts(tasks, starts).withColumn(
        "month_key", month_key("created_at")
    )
    upsert(
        batch,
        _MATCHES.name,
        matches,
        against=read_rows_for_keys(batch, _MATCHES.name, affected_task_refs),
    )


def match_starts(tasks: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each task with the count of its distinct jobs that start by the deadline, and their earliest start.

    Avoids a range join, since one ``task_ref`` may have very many tasks and starts. Instead, a sweep line
    runs backwards in time: a job becomes active at its start and inactive once the maximum delay is
    exceeded, and each task takes the running count of active jobs and the nearest start.
    """
    # A job's starts in the same hourly bucket have overlapping active ranges, so they form one interval.
    intervals = starts.groupBy(
        "task_ref", "job_ref", floor_time("started_at", _MAX_START_DELAY_MICROS)
    ).agg(
        F.expr("unix_micros(max(started_at)) AS enters"),
        F.expr(
            f"unix_micros(min(started_at)) - {_MAX_START_DELAY_MICROS} - 1 AS leaves"
        ),
    )
    previous_interval_end = F.lag("enters").over(
        Window.partitionBy("task_ref", "job_ref").orderBy("enters")
    )
    count_deltas = intervals.withColumn(
        "leaves", F.greatest("leaves", previous_interval_end)
    ).selectExpr(
        "task_ref",
        "stack(2, -enters, 1, -leaves, -1) AS (rewound, step)",
        "timestamp(NULL) AS start",
        "false AS is_task",
    )
    timeline = (
        count_deltas.union(
            starts.selectExpr(
                "task_ref", "-unix_micros(started_at)", "0", "started_at", "false"
            )
        )
        .union(
            tasks.selectExpr(
                "task_ref", "-unix_micros(created_at)", "0", "NULL", "true"
            )
        )
        .groupBy("task_ref", "rewound")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("min(start) AS start"),
            F.expr("bool_or(is_task) AS is_task"),
        )
    )
    return (
        build_ordered_groups(timeline, ["task_ref"], ["rewound"])
        .fold(jobs_started=sum_of("step"), next_start=min_of("start"))
        .rows.filter("is_task")
        .selectExpr(
            "task_ref",
            "timestamp_micros(-rewound) AS created_at",
            "jobs_started",
            "if(jobs_started > 0, next_start, NULL) AS first_started_at",
        )
    )


def start_delays(tables: Tables) -> DataFrame:
    """Return each task with its on-time job count, the delay to the first start, and a ``missed`` flag."""
    delay_seconds = micros_between("created_at", "first_started_at") / MICROS_PER_SECOND
    matches = tables[_MATCHES.name].drop("month_key")
    return matches.withColumns(
        {"delay_seconds": delay_seconds, "missed": F.expr("jobs_started = 0")}
    )
