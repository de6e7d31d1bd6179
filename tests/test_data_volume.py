"""Test that loads and quality checks avoid unnecessary shuffles and writes."""

import pytest

from tallyhouse.model.entities import TASKS, USERS
from tallyhouse.model.feeds import FEEDS
from tallyhouse.model.store import STORE_TABLES
from tallyhouse.operators import joins
from tallyhouse.operators.as_of import VersionedRows
from tallyhouse.operators.merge import INSERTED, UPDATED, upsert
from tallyhouse.operators.rows import get_latest_records
from tallyhouse.plans.summaries import compare_states
from tallyhouse.quality.feeds import find_key_conflicts
from tallyhouse.sources.csv_feeds import read_feed, write_feed
from tallyhouse.store.intake import StagedBatch
from tallyhouse.store.load import merge_table, open_store, stored_tables
from tallyhouse.store.screening import validate_lines
from tallyhouse.warehouse.store_delta import StoreDelta
from tests.event_log import recorded
from tests.support import create_df, collect_sorted_rows, settings


@pytest.fixture
def watch(spark, tmp_path, monkeypatch):
    """Yield a context manager that records Spark activity, with tables treated as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield recorded(spark, tmp_path / "events")


def generate_rows(spark, table, num_rows, /, **column_exprs):
    """Generate synthetic rows for a table from SQL expressions over ``id``. Unspecified columns are null."""
    columns = (
        f"{column_exprs.get(name, 'NULL')} AS `{name}`" for name in table.columns
    )
    return table.conform(spark.range(num_rows, numPartitions=2).selectExpr(*columns))


def generate_job_metrics(spark, num_rows, **overrides):
    defaults = dict(
        job_id="id", metric_timestamp="timestamp_seconds(id)", cpu_usage=1, period_key=1
    )
    return generate_rows(
        spark, STORE_TABLES["job_metrics"], num_rows, **{**defaults, **overrides}
    )


def test_compare_states_shuffles_only_changed_partitions(spark, watch):
    period_expr = "CASE WHEN id < 10 THEN 1 WHEN id < 1000 THEN 2 ELSE 3 END"
    before_df = generate_job_metrics(spark, 1000, period_key=period_expr)
    after_df = generate_job_metrics(
        spark, 2000, period_key=period_expr, cpu_usage="if(id = 3, NULL, 1)"
    )
    with watch as activity:
        actual = collect_sorted_rows(
            compare_states(
                {"job_metrics": before_df}, {"job_metrics": after_df}, ["job_metrics"]
            )
        )
    assert actual == [("job_metrics", 1000, 2000, 1001, 1)]
    assert activity.shuffled_rows < 100


def test_prefilter_avoids_table_shuffle_when_keys_exceed_broadcast_limit(spark, watch):
    stored_df = spark.range(5000)
    keys_df = spark.range(20).selectExpr("int(id * 7) AS id")
    with watch as activity:
        actual = collect_sorted_rows(
            joins.prefilter_by_keys(stored_df, keys_df, [keys_df])
        )
    assert actual == collect_sorted_rows(keys_df)
    assert activity.shuffled_rows < 100


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 3)
    df = spark.range(500).selectExpr("id", "string(id % 9) AS kind")
    keys_df = df.filter("id % 10 = 0").select("kind", "id")
    assert (
        set(collect_sorted_rows(keys_df.select("id", "kind")))
        < set(collect_sorted_rows(joins.apply_bloom_filter(df, keys_df)))
        < set(collect_sorted_rows(df))
    )


def generate_user_feed_rows(spark, num_rows, **overrides):
    defaults = dict(
        line_id="id",
        email="'u' || id",
        password_hash="'made-up'",
        role_code="'buyer'",
        name="'U'",
    )
    timestamps = dict.fromkeys(("batch_ts", "created_at"), "timestamp_seconds(0)")
    return generate_rows(
        spark,
        FEEDS["feed_users"],
        num_rows,
        **{**defaults, **timestamps, "balance": 1, **overrides},
    )


def test_merge_does_not_shuffle_new_records(spark, tmp_path, watch):
    column_exprs = dict(user_id="id", email="'u' || id", name="'U'", balance=0)
    initial_tables = {
        name: generate_rows(spark, STORE_TABLES[name], 3, **column_exprs)
        for name in ("users", "profiles")
    }
    batch = open_store(spark, f"{tmp_path}/store").begin(initial_tables)
    staged_batch = StagedBatch(
        {"feed_users": generate_user_feed_rows(spark, 1000)},
        stored_tables(batch),
        scope=[USERS],
    )
    staged_batch.next_ids()
    with watch as activity:
        changes = merge_table(batch, staged_batch, "profiles")
    assert changes.counts == {INSERTED: 997, UPDATED: 3}
    assert collect_sorted_rows(batch["profiles"].groupBy("balance").count()) == [
        (1, 1000)
    ]
    assert activity.shuffled_rows < 100


def test_large_partitions_are_written_without_shuffle(spark, tmp_path, watch):
    store = open_store(spark, f"{tmp_path}/store")
    initial_df = generate_job_metrics(
        spark, 12_000, period_key="if(id % 1000 = 0, 1, 2)"
    )
    new_df = generate_job_metrics(spark, 30_000, job_id="-1 - id", period_key=3)
    with watch as activity:
        store.begin({"job_metrics": initial_df}).publish()
        batch = store.begin()
        upsert(batch, "job_metrics", new_df.limit(0), new=new_df)
    assert collect_sorted_rows(batch["job_metrics"]) == collect_sorted_rows(
        initial_df.union(new_df)
    )
    assert len(batch.read("job_metrics", [1]).inputFiles()) == 1
    assert activity.shuffled_rows < 100


def test_refresh_finds_affected_dates_and_jobs_without_shuffling_metrics(
    spark, tmp_path, watch
):
    store = open_store(spark, f"{tmp_path}/store")
    jobs_df = generate_rows(
        spark,
        STORE_TABLES["jobs"],
        10,
        job_id="id",
        created_at="timestamp_seconds(0)",
        period_key=1,
    )
    before = store.begin({"jobs": jobs_df}).publish()
    batch = store.begin()
    batch.write("job_metrics", generate_job_metrics(spark, 3000, job_id="id % 20"))
    delta = StoreDelta(before, batch.publish())
    empty_changes_df = create_df(
        spark, "user_id bigint, effective_from timestamp, effective_to timestamp", []
    )
    with watch as activity:
        dates = delta.touched_dates(
            "fact_job_execution_daily", VersionedRows.of(empty_changes_df, "user_id")
        )
        metric_rows = collect_sorted_rows(
            delta.records_on("fact_job_execution_daily", dates)["metrics"]
        )
    assert (dates, len(metric_rows)) == ({19700101}, 1500)
    assert activity.shuffled_rows < 300
    (file,) = (tmp_path / "store/job_metrics").rglob("*.parquet")
    assert file.name.endswith(".zstd.parquet")


LONG_TEXT = " || ".join(f"sha2(string(id + {step / 8}), 512)" for step in range(8))


def test_unordered_conflict_detection_does_not_shuffle_full_rows(spark, watch):
    feed_df = generate_user_feed_rows(
        spark, 1000, email="'u' || greatest(id, 1)", name=LONG_TEXT
    )
    with watch as activity:
        validated_df = validate_lines(
            feed_df.union(feed_df.filter("line_id = 9")), [USERS], {}, ordered=False
        )
        rejected_rows = collect_sorted_rows(
            validated_df.filter("reason IS NOT NULL").select("line_id", "reason")
        )
    assert rejected_rows == [(0, "conflicting_values"), (1, "conflicting_values")]
    assert activity.shuffled_bytes < 100_000


def test_writes_compressed_feed_without_shuffle(spark, tmp_path, watch):
    feed_df = generate_user_feed_rows(
        spark, 1000, name="""if(id % 2 = 0, '', ' a "b",\\nc')"""
    )
    with watch as activity:
        write_feed(feed_df, f"{tmp_path}/users", compression="gzip")
    assert activity.shuffled_rows == 0
    assert sum(file.stat().st_size for file in (tmp_path / "users").iterdir()) < 20_000
    assert collect_sorted_rows(
        read_feed(spark, FEEDS["feed_users"], f"{tmp_path}/users")
    ) == collect_sorted_rows(feed_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_as_of_join_through_owner_shuffles_events_once(spark, watch, how):
    intervals = [
        (1, 10, 0, 300),
        (1, 11, 200, 600),
        (2, 12, 500, 500),
        (2, 13, 700, 2000),
    ]
    history_df = create_df(
        spark,
        "user_id int, user_sk int, effective_from int, effective_to int",
        intervals,
    )
    versions = VersionedRows.of(history_df, "user_id")
    owners_df = create_df(
        spark, "task_id bigint, user_id int", [(0, 1), (1, 2), (2, 3), (3, None)]
    )
    events_df = spark.range(1000).selectExpr(
        "int(id) AS moment", "nullif(id % 6, 5) AS task_id"
    )
    expected_df = versions.join(
        events_df.join(owners_df, "task_id", how), "moment", how
    )
    with watch as activity:
        actual = collect_sorted_rows(
            versions.join_through(events_df, owners_df, "task_id", "moment", how)
        )
    assert actual == collect_sorted_rows(expected_df)
    assert activity.shuffled_rows < 1100


def test_parent_lookup_does_not_shuffle_a_copy_of_the_join_key(spark, watch):
    buyer_expr = "CASE id WHEN 0 THEN ' ada ' WHEN 1 THEN 'bo' END"
    feed_df = generate_rows(
        spark, FEEDS["feed_tasks"], 3, line_id="id", buyer_email=buyer_expr
    ).checkpoint()
    users_df = create_df(spark, "email string, user_id bigint", [("ada", 7), (None, 8)])
    with watch as activity:
        actual = collect_sorted_rows(
            validate_lines(feed_df, [TASKS], {"users": users_df}).select(
                "line_id", "parent_id"
            )
        )
    assert actual == [(0, 7), (1, None), (2, None)]
    shuffles = [
        node["simpleString"]
        for node in activity.plan_steps
        if node["nodeName"] == "Exchange"
    ]
    assert any("trim(buyer_email" in shuffle for shuffle in shuffles)


def test_get_latest_records_can_drop_ordering_columns(spark):
    df = create_df(
        spark,
        "key string, turn int, value string",
        [("a", 1, "x"), ("a", 2, None), (None, 1, "y")],
    )
    assert collect_sorted_rows(
        get_latest_records(df, ["key"], ["turn"], keep_order=False)
    ) == [(None, "y"), ("a", None)]


def test_key_conflict_check_shuffles_only_duplicates_even_above_broadcast_limit(
    spark, watch
):
    feeds = {name: feed.of(spark) for name, feed in FEEDS.items()}
    feeds["feed_users"] = generate_user_feed_rows(
        spark, 1000, email="'u' || id % 990", name=LONG_TEXT
    )
    with watch as activity:
        findings = find_key_conflicts(feeds)
        summary = collect_sorted_rows(findings.summary.drop("batch_ts"))
        line_ids = collect_sorted_rows(findings.lines.select("line_id"))
    assert summary == [("users", 1000, 990, 10, 10)]
    assert line_ids == [(line_id,) for line_id in (*range(10), *range(990, 1000))]
    assert activity.shuffled_bytes < 300_000
