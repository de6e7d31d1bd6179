"""Test that sketch estimates stay within their error bounds of the exact results."""

import math
from datetime import date

import pytest

from tallyhouse.analytics.estimates import (
    active_buyers,
    daily_buyer_sketches,
    estimate_job_time_quantiles,
    find_noisiest_jobs,
)
from tallyhouse.analytics.queries import (
    approx_active_buyers,
    approx_job_time_quantiles,
    approx_noisiest_jobs,
)
from tallyhouse.model.store import RECORDS
from tests.support import (
    parse_utc_timestamp,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_buyers(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """WITH days AS (SELECT DISTINCT solver_type, created_at::date AS d FROM oltp_tasks), periods AS (
               SELECT 'day' AS grain, d AS period_date, solver_type, d AS first_day, d AS final_day FROM days
               UNION SELECT 'trailing_28', d, solver_type, d - 27, d FROM days
               UNION SELECT 'month', d - day(d)::int + 1, solver_type, d - day(d)::int + 1, last_day(d) FROM days)
           SELECT grain, period_date, solver_type, count(*), count(DISTINCT user_id)
           FROM periods JOIN oltp_tasks USING (solver_type)
           WHERE created_at::date BETWEEN first_day AND final_day GROUP BY ALL"""
    )
    estimated = collect_sorted_rows(approx_active_buyers(spark, data_dir))
    expected = collect_sorted_rows(exact)
    assert [row[:4] for row in estimated] == [row[:4] for row in expected]
    assert all(
        abs(row[4] - exact_row[4]) <= max(2, 0.05 * exact_row[4])
        for row, exact_row in zip(estimated, expected)
    )


def test_job_time_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT solver_type, month, measure, list(minutes ORDER BY minutes)
           FROM (SELECT solver_type, date_trunc('month', j.created_at)::date AS month,
                        unnest(['wait', 'runtime']) AS measure,
                        epoch_us(unnest([started_at - j.created_at, finished_at - started_at])) / 6e7 AS minutes
                 FROM oltp_jobs j JOIN oltp_tasks USING (task_id))
           WHERE minutes >= 0 GROUP BY ALL"""
    )
    estimated = collect_sorted_rows(approx_job_time_quantiles(spark, data_dir))
    expected = collect_sorted_rows(exact)
    assert [row[:5] for row in estimated] == [
        (*group, len(values), values[-1]) for *group, values in expected
    ]
    for row, (*_, values) in zip(estimated, expected):
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[5:]):
            min_rank = max(math.floor((quantile - 0.002) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.002) * len(values)), len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_noisiest_jobs(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT event_timestamp::date AS d, trim(job_ref, ' ') AS job, count(*),
                  sum(count(*)) OVER (PARTITION BY d)::int
           FROM feed_operations WHERE record_type IN ('job_metric', 'job_log') AND job IS NOT NULL AND d IS NOT NULL
           GROUP BY d, job"""
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_noisiest_jobs(spark, data_dir))
    }
    for day, job, exact_count, daily_total in collect_sorted_rows(exact):
        if (day, job) in heavy_hitters:
            estimate, total = heavy_hitters.pop((day, job))
            assert (
                total == daily_total
                and exact_count >= 0.005 * daily_total
                and abs(estimate - exact_count) <= 0.002 * daily_total
            )
        else:
            assert exact_count < 0.01 * daily_total
    assert not heavy_hitters


def test_trailing_window_covers_28_days_and_counts_distinct_buyers(spark):
    tasks = [
        (1, "2026-01-01"),
        (1, "2026-01-01"),
        (2, "2026-01-01 23:59"),
        (1, "2026-01-28"),
        (-3, "2026-01-29"),
    ]
    rows = [
        dict(
            solver_type="", user_id=buyer_id, created_at=parse_utc_timestamp(timestamp)
        )
        for buyer_id, timestamp in tasks
    ]
    periods_df = active_buyers(
        daily_buyer_sketches(create_df(spark, RECORDS["tasks"].schema, rows))
    )
    assert collect_sorted_rows(
        periods_df.filter("grain != 'day'").drop("solver_type")
    ) == [
        ("month", date(2026, 1, 1), 5, 3),
        ("trailing_28", date(2026, 1, 1), 3, 2),
        ("trailing_28", date(2026, 1, 28), 4, 2),
        ("trailing_28", date(2026, 1, 29), 2, 2),
    ]


def test_buyer_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    tasks_df = spark.range(300_000).selectExpr(
        "'s' AS solver_type", "id AS user_id", "timestamp_seconds(0) AS created_at"
    )
    sketches_df = daily_buyer_sketches(tasks_df)
    assert len(sketches_df.first().buyers) < 17_000
    assert active_buyers(sketches_df).first().active_buyers == pytest.approx(
        300_000, rel=0.05
    )


def test_quantiles_include_zero_but_exclude_negative_and_null_durations(spark):
    noon = parse_utc_timestamp("2026-01-31 12:00")
    later = parse_utc_timestamp("2026-01-31 12:01:30")
    timestamps = [(noon, noon, later), (later, noon, None), (noon, None, later)]
    jobs = [
        dict(task_id=1, created_at=created, started_at=started, finished_at=finished)
        for created, started, finished in timestamps
    ]
    records = {
        "jobs": create_df(
            spark, RECORDS["jobs"].schema, [*jobs, {**jobs[0], "task_id": 2}]
        ),
        "tasks": create_df(
            spark, RECORDS["tasks"].schema, [dict(task_id=1, solver_type="s")]
        ),
    }
    assert collect_sorted_rows(
        estimate_job_time_quantiles(records).drop("solver_type", "month")
    ) == [
        ("runtime", 1, 1.5, 1.5, 1.5, 1.5),
        ("wait", 1, 0.0, 0.0, 0.0, 0.0),
    ]


def test_finds_heavy_hitters_when_job_count_exceeds_sketch_capacity(spark):
    job_ref_expr = """CASE WHEN id % 3 = 0 THEN ' flood' WHEN id % 300 IN (1, 2, 4) THEN 'loud' WHEN id % 300 = 5 THEN 'soft'
                  ELSE string(id) END"""
    logs_df = spark.range(150_000).selectExpr(
        "'job_log' AS record_type",
        f"{job_ref_expr} AS job_ref",
        "timestamp_seconds(0) AS event_timestamp",
    )
    heavy_hitters = dict(
        collect_sorted_rows(
            find_noisiest_jobs(logs_df).select("job_ref", "estimated_rows")
        )
    )
    assert heavy_hitters == pytest.approx(
        {"flood": 50_000, "loud": 1_500}, abs=0.002 * 150_000
    )
