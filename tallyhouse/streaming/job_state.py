"""Maintain the latest state of every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import date_key
from tallyhouse.lazy import Tables
from tallyhouse.model.entities import JOB_STATUS
from tallyhouse.model.feeds import ARRIVAL_KEY, FEEDS, JOB_COST_COLUMNS
from tallyhouse.model.table import ID, MONEY, TEXT, TIME, Table, index_by_name
from tallyhouse.operators.merge import upsert_aggregates
from tallyhouse.operators.rows import last_where
from tallyhouse.sources.layer import Batch
from tallyhouse.store.screening import trim_keys
from tallyhouse.streaming.job import StreamJob

_STATE_COLUMNS = (
    "status_code",
    "node_code",
    "retry_count",
    "started_at",
    "finished_at",
)

# Track the cost's source line separately, so that a late-arriving older line cannot overwrite it.
_COST_ARRIVAL = ("cost_batch_ts", "cost_line_id")

_JOB_STATE = Table(
    "job_state",
    {
        "job_ref": TEXT,
        **{
            column: FEEDS["feed_jobs"].columns[column]
            for column in (*_STATE_COLUMNS, *ARRIVAL_KEY)
        },
        **dict(
            total_cost=MONEY, cost_batch_ts=TIME, cost_line_id=ID, delivery_key="int"
        ),
    },
    key=("job_ref",),
    partition="delivery_key",
)


def job_state_job() -> StreamJob:
    """Build a stream job that tracks each job's latest state and the total cost from its latest line with all three costs."""
    return StreamJob(
        ("feed_jobs",),
        index_by_name(_JOB_STATE),
        _select_job_states,
        _upsert_job_states,
    )


def _select_job_states(lines: DataFrame) -> DataFrame:
    has_costs = " AND ".join(f"{column} IS NOT NULL" for column in JOB_COST_COLUMNS)
    states = trim_keys(
        lines.filter(f"job_ref IS NOT NULL AND {JOB_STATUS.known}")
    ).withColumns(
        {
            "node_code": F.expr("nullif(node_code, '')"),
            "total_cost": F.expr(f"if({has_costs}, total_cost, NULL)"),
            "cost_batch_ts": F.col("batch_ts"),
            "cost_line_id": F.col("line_id"),
            "delivery_key": date_key("batch_ts"),
        }
    )
    return _JOB_STATE.conform(states)


def _latest_per_job(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("job_ref")
        .agg(
            last_where(
                "true", [*_STATE_COLUMNS, *ARRIVAL_KEY, "delivery_key"], ARRIVAL_KEY
            ).alias("state"),
            last_where(
                "total_cost IS NOT NULL", ["total_cost", *_COST_ARRIVAL], _COST_ARRIVAL
            ).alias("cost"),
        )
        .select("job_ref", "state.*", "cost.*")
    )


def _upsert_job_states(batch: Batch, states: DataFrame) -> None:
    upsert_aggregates(batch, _JOB_STATE.name, states, _latest_per_job)


def job_states(tables: Tables) -> DataFrame:
    """Return each job's state and total cost, with the arrival key of the line that set the state."""
    return tables[_JOB_STATE.name].select(
        "job_ref", *_STATE_COLUMNS, "total_cost", *ARRIVAL_KEY
    )
