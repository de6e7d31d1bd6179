"""Feed arrival analyses: job status transitions and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_date
from tallyhouse.model.entities import EVENT_ENTITIES, JOB_STATUS
from tallyhouse.model.feeds import ARRIVAL_KEY
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordered import Span, build_ordered_groups, last_of
from tallyhouse.store.screening import trim_keys

_IS_BACKWARD_TRANSITION = """(from_status IN ('completed', 'failed') AND to_status IN ('queued', 'running'))
                  OR (from_status = 'running' AND to_status = 'queued')"""


def count_status_transitions(job_lines: DataFrame, stored_jobs: DataFrame) -> DataFrame:
    """Count feed lines and distinct jobs per delivery and status transition, and flag backward transitions.

    For a job's first line, the previous status is its stored status, or 'new' if there is none.
    """
    valid_lines = job_lines.filter(f"job_ref IS NOT NULL AND {JOB_STATUS.known}")
    lines = (
        trim_keys(valid_lines)
        .selectExpr("job_ref", *ARRIVAL_KEY, "status_code AS to_status")
        .distinct()
    )
    return (
        build_ordered_groups(lines, ["job_ref"], ARRIVAL_KEY)
        .fold(previous_status=last_of("to_status", Span.BEFORE))
        .rows.join(
            stored_jobs.selectExpr("job_ref", "status_code AS stored_status"),
            "job_ref",
            "left",
        )
        .groupBy(
            "batch_ts",
            F.expr("coalesce(previous_status, stored_status, 'new') AS from_status"),
            "to_status",
        )
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT job_ref) AS job_count"),
        )
        .withColumn("is_backward", F.expr(_IS_BACKWARD_TRANSITION))
    )


def summarize_event_lateness(event_lines: DataFrame) -> DataFrame:
    """Count total, late and future-dated lines and distinct event dates per delivery and record type.

    An event is late if it predates the previous delivery, and future-dated if it postdates its own.
    """
    # The unpartitioned window processes only one row per delivery.
    deliveries = event_lines.select("batch_ts").distinct()
    delivery_intervals = deliveries.withColumn(
        "previous_ts", F.lag("batch_ts").over(Window.orderBy("batch_ts"))
    )
    daily_counts = (
        event_lines.filter(" OR ".join(entity.selects for entity in EVENT_ENTITIES))
        .filter("event_timestamp IS NOT NULL")
        .select(*ARRIVAL_KEY, "record_type", "event_timestamp")
        .distinct()
        .join(broadcast_if_small(delivery_intervals), "batch_ts")
        .groupBy("batch_ts", "record_type", utc_date("event_timestamp"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(int(event_timestamp < previous_ts)) AS late_lines"),
            F.expr("count_if(event_timestamp > batch_ts) AS future_lines"),
            F.expr("min(event_timestamp) AS oldest_event"),
        )
    )
    return daily_counts.groupBy("batch_ts", "record_type").agg(
        *(
            F.expr(f"sum({column}) AS {column}")
            for column in ("line_count", "late_lines", "future_lines")
        ),
        F.expr("count(*) AS dates_touched"),
        F.expr("min(oldest_event) AS oldest_event"),
    )
