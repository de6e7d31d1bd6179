"""Tests that streaming output is unaffected by arrival order, micro-batch boundaries and failures."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import sqltext
from tallyhouse.model.feeds import FEEDS
from tallyhouse.plans.drills import stop_after
from tallyhouse.sources.csv_feeds import land_deliveries
from tallyhouse.sources.data_folder import read_feeds, read_history, read_records
from tallyhouse.sources.layer import Batch
from tallyhouse.streaming.finance import daily_totals, finance_job
from tallyhouse.streaming.ingest import daily_volumes, ingest_job
from tallyhouse.streaming.job_state import job_state_job, job_states
from tallyhouse.streaming.sessions import sessions, sessions_job
from tallyhouse.streaming.start_delay import match_starts, start_delay_job, start_delays
from tallyhouse.streaming.usage_windows import usage_windows, usage_windows_job
from tests.support import (
    assert_same_rows,
    parse_utc_timestamp,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)

STREAMS = {
    "stream_ingest_operations": (lambda spark, data_dir: ingest_job(), daily_volumes),
    "stream_job_state": (lambda spark, data_dir: job_state_job(), job_states),
    "stream_metric_sessions": (lambda spark, data_dir: sessions_job(), sessions),
    "stream_task_start_delay": (
        lambda spark, data_dir: start_delay_job(),
        start_delays,
    ),
    "stream_finance_daily": (
        lambda spark, data_dir: finance_job(read_history(spark, data_dir)),
        daily_totals,
    ),
    "stream_usage_windows": (
        lambda spark, data_dir: usage_windows_job(
            read_feeds(spark, data_dir)["feed_jobs"], read_records(spark, data_dir)
        ),
        usage_windows,
    ),
}


class EventStream:
    """Test harness that sends small batches of operations feed lines to a streaming job."""

    def __init__(self, spark, job, folder):
        self.spark, self.job = spark, job
        self.landing_dir = f"{folder}/landing"
        self.output_dir = f"{folder}/tables"

    def land(self, *lines):
        events_df = create_df(
            self.spark,
            FEEDS["feed_operations"].schema,
            [
                dict(batch_ts=parse_utc_timestamp("2026-03-01"), **line)
                for line in lines
            ],
        )
        land_deliveries(events_df, f"{self.landing_dir}/feed_operations")
        return self

    def run(self, **options):
        self.job.start(
            self.spark, self.landing_dir, self.output_dir, **options
        ).awaitTermination()
        return self.job.published(self.spark, self.output_dir)


def payout(line_id, event_code, event_date):
    fields = dict(
        event_ref="p",
        provider_email="cy@farm.test",
        amount=Decimal(5),
        event_timestamp=parse_utc_timestamp(event_date),
    )
    return dict(line_id=line_id, record_type="payout", event_code=event_code, **fields)


def sample(line_id, event_time):
    return dict(
        line_id=line_id,
        record_type="job_metric",
        job_ref="j",
        event_timestamp=parse_utc_timestamp(event_time),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_and_duplicate_input_gives_the_same_result(
    spark, awkward_dir, tmp_path, name
):
    build_job, read_output = STREAMS[name]
    job = build_job(spark, awkward_dir)
    feeds = read_feeds(spark, awkward_dir)
    for bucket_filter in ("IN (0, 1)", "IN (1, 2, 3)", "IN (0, 4)"):
        for feed in job.feeds:
            land_deliveries(
                feeds[feed].filter(f"pmod(hash(line_id), 5) {bucket_filter}"),
                f"{tmp_path}/landing/{feed}",
            )
        job.start(spark, f"{tmp_path}/landing", f"{tmp_path}/tables").awaitTermination()
    expected = connect_duckdb(awkward_dir).sql(sqltext.load_statement(name))
    assert_same_rows(read_output(job.published(spark, f"{tmp_path}/tables")), expected)


def test_restart_after_failure_before_publish_loses_no_data(spark, tiny_dir, tmp_path):
    stream = EventStream(spark, finance_job(read_history(spark, tiny_dir)), tmp_path)
    totals_before_failure = collect_sorted_rows(
        daily_totals(stream.land(payout(1, "pending", "2026-02-01")).run())
    )
    with pytest.raises(StreamingQueryException):
        stream.land(payout(2, "paid", "2026-02-02")).run(
            guard=stop_after(1, stream.job.tables)
        )
    assert (
        collect_sorted_rows(
            daily_totals(stream.job.published(spark, stream.output_dir))
        )
        == totals_before_failure
    )
    assert collect_sorted_rows(daily_totals(stream.run())) == [
        (parse_utc_timestamp("2026-02-02").date(), "Unknown", "payout_paid", 1, 5)
    ]


def test_restart_after_failure_does_not_reapply_published_micro_batch(
    spark, tmp_path, monkeypatch
):
    original_publish = Batch.publish

    def publish_and_crash(batch, **metadata):
        original_publish(batch, **metadata)
        raise RuntimeError("lost before Spark could record the micro-batch")

    stream = EventStream(spark, sessions_job(), tmp_path).land(
        sample(1, "2026-02-01 10:00")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Batch, "publish", publish_and_crash)
        stream.run()
    assert stream.run().version == 1


def test_late_sample_merges_two_sessions_across_midnight(spark, tmp_path):
    stream = EventStream(spark, sessions_job(), tmp_path)
    session_start = "2026-02-01 23:30"
    session_end = "2026-02-02 00:30"
    next_session_start = "2026-02-02 01:00:00.000001"
    assert (
        sessions(
            stream.land(
                sample(1, session_start),
                sample(2, session_end),
                sample(3, next_session_start),
            ).run()
        ).count()
        == 3
    )
    merged_df = sessions(
        stream.land(sample(4, "2026-02-02 00:00"), sample(5, session_end)).run()
    )
    assert collect_sorted_rows(merged_df) == [
        ("j", parse_utc_timestamp(session_start), parse_utc_timestamp(session_end), 3),
        (
            "j",
            parse_utc_timestamp(next_session_start),
            parse_utc_timestamp(next_session_start),
            1,
        ),
    ]


def test_job_start_matches_within_one_hour_after_task_creation_inclusive(spark):
    def make_timestamp(time):
        return parse_utc_timestamp(f"2026-02-01 {time}")

    creation_times = [
        "08:59:59.999999",
        "09:00",
        "09:30",
        "10:00",
        "10:20",
        "10:30:00.000001",
    ]
    job_starts = [("a", "10:00"), ("a", "10:30"), ("b", "10:10"), ("b", "11:45")]
    matched_df = match_starts(
        create_df(
            spark,
            "task_ref string, created_at timestamp",
            [("t", make_timestamp(time)) for time in creation_times],
        ),
        create_df(
            spark,
            "task_ref string, job_ref string, started_at timestamp",
            [("t", job_ref, make_timestamp(time)) for job_ref, time in job_starts],
        ),
    )
    first_start = make_timestamp("10:00")
    assert [row[2:] for row in collect_sorted_rows(matched_df)] == [
        (0, None),
        (1, first_start),
        (2, first_start),
        (2, first_start),
        (1, make_timestamp("10:30")),
        (0, None),
    ]
