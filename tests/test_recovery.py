"""Test rerun idempotency and recovery from interrupted loads."""

import pytest

from tallyhouse import sqltext
from tallyhouse.model.feeds import FEEDS
from tallyhouse.model.store import OPERATIONAL_TABLES, RECORDS
from tallyhouse.operators.rows import row_counts
from tallyhouse.plans.deliveries import catch_up, read_delivery_journal
from tallyhouse.plans.drills import RunStopped, stop_after
from tallyhouse.plans.queries import load_deliveries_with_restart, rerun_changes_nothing
from tallyhouse.plans.summaries import compare_states
from tallyhouse.sources.data_folder import read_feeds, read_records
from tallyhouse.sources.deliveries import read_inbox_deliveries, split_by_delivery
from tallyhouse.store.key_map import extend_key_map
from tallyhouse.store.load import open_store
from tallyhouse.store.queries import assign_surrogate_keys
from tallyhouse.store.records import denormalise_tables
from tallyhouse.store.retry import retry_pending_lines
from tests.sample_feeds import FIRST_DELIVERY, write_delivery
from tests.support import (
    DATA_TABLES,
    assert_same_rows,
    parse_utc_timestamp,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)

EARLY = parse_utc_timestamp("2026-02-17")
LATE = parse_utc_timestamp("2026-03-01")


@pytest.fixture(scope="module")
def two_deliveries(awkward_dir, tmp_path_factory):
    """Copy the edge-case dataset with its feed rows regrouped into two deliveries and return the directory."""
    data_dir = tmp_path_factory.mktemp("deliveries")
    connection = connect_duckdb(awkward_dir)
    replace_clause = f"REPLACE (if(batch_ts <= '{EARLY}', '{EARLY}', '{LATE}')::timestamptz AS batch_ts)"
    for table in DATA_TABLES:
        relation = connection.sql(
            f"SELECT * {replace_clause if table in FEEDS else ''} FROM {table}"
        )
        relation.write_parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


def compute_expected_change_counts(data_dir, batch_ts, records=None):
    """Compute the expected per-table counts for loading one delivery, using the reference SQL.

    The initial state is `records` if provided, otherwise the records in `data_dir`.
    """
    connection = connect_duckdb(data_dir)
    for feed in FEEDS:
        connection.sql(
            f"CREATE OR REPLACE VIEW {feed} AS FROM '{data_dir}/{feed}.parquet' WHERE batch_ts = '{batch_ts}'"
        )
    for name in RECORDS if records else ():
        connection.register(f"oltp_{name}", records[name].toArrow())
    rows = collect_sorted_rows(
        connection.sql(sqltext.load_statement("load_operational_store"))
    )
    return [
        (batch_ts, table, inserted, updated, row_count)
        for table, inserted, updated, _, row_count in rows
    ]


def test_interrupted_catch_up_preserves_last_published_delivery_and_resumes(
    spark, two_deliveries, tmp_path
):
    deliveries = split_by_delivery(read_feeds(spark, two_deliveries))
    records = read_records(spark, two_deliveries)
    store_dir = str(tmp_path)
    store = open_store(spark, str(tmp_path))

    def get_published_counts():
        return collect_sorted_rows(row_counts(store.snapshot(), OPERATIONAL_TABLES))

    with pytest.raises(RunStopped):
        guard = stop_after(3, OPERATIONAL_TABLES, version=2)
        catch_up(spark, deliveries, store_dir, initial_records=records, guard=guard)
    first_counts = compute_expected_change_counts(two_deliveries, EARLY)
    assert (
        len(
            [
                name
                for name in OPERATIONAL_TABLES
                if list(tmp_path.glob(f"{name}/write=000002-*"))
            ]
        )
        == 3
    )
    assert collect_sorted_rows(read_delivery_journal(spark, store_dir)) == first_counts
    assert get_published_counts() == [
        (table, row_count) for _, table, _, _, row_count in first_counts
    ]

    assert catch_up(spark, deliveries, store_dir, initial_records=records) == [LATE]
    assert catch_up(spark, deliveries, store_dir, initial_records=records) == []
    journal = collect_sorted_rows(read_delivery_journal(spark, store_dir))
    assert get_published_counts() == [
        (table, row_count) for _, table, _, _, row_count in journal[len(first_counts) :]
    ]
    # Exclude job_logs: denormalised records omit logs, so the reference SQL cannot see those from the first delivery.
    records_after_first_load = denormalise_tables(store.snapshot(1))
    second_counts = [
        row
        for row in compute_expected_change_counts(
            two_deliveries, LATE, records_after_first_load
        )
        if row[1] != "job_logs"
    ]
    assert set(journal).issuperset(first_counts + second_counts)
    quarantine_df = store.snapshot()["quarantine"]
    assert (
        quarantine_df.count()
        == quarantine_df.select("feed", "line_id", "scope").distinct().count()
    )

    assert (
        collect_sorted_rows(load_deliveries_with_restart(spark, two_deliveries))
        == journal
    )

    connection = connect_duckdb(two_deliveries)
    assert_same_rows(
        retry_pending_lines(spark, store_dir),
        connection.sql(sqltext.load_statement("retried_lines")),
    )
    single_batch_counts = collect_sorted_rows(
        connection.sql(sqltext.load_statement("load_operational_store"))
    )
    assert get_published_counts() == [
        (table, row_count) for table, *_, row_count in single_batch_counts
    ]


def test_feed_rows_are_validated_against_store_as_of_their_delivery(spark, tmp_path):
    # The email address and password hash are dummy test values.
    early_task = (
        "\nt9,late@lab.test,created,2027-01-02 09:00:00+00,0.00,SU2,{},su2:1,1.00"
    )
    late_user = "\nlate@lab.test,made-up-5,buyer,Lee,,0.00,2026-11-01 00:00:00+00"
    first_feeds = {
        "feed_users": FIRST_DELIVERY["feed_users"],
        "feed_tasks": FIRST_DELIVERY["feed_tasks"] + early_task,
    }
    write_delivery(
        {**first_feeds, "feed_jobs": FIRST_DELIVERY["feed_jobs"]},
        tmp_path / "inbox" / "20270105T000000Z",
    )
    second_feeds = {"feed_users": late_user, "feed_nodes": FIRST_DELIVERY["feed_nodes"]}
    write_delivery(second_feeds, tmp_path / "inbox" / "20270109T000000Z")
    catch_up(
        spark,
        read_inbox_deliveries(spark, f"{tmp_path}/inbox", numbered=False),
        f"{tmp_path}/store",
    )

    snapshot = open_store(spark, f"{tmp_path}/store").snapshot()
    assert collect_sorted_rows(snapshot["tasks"].select("task_ref")) == [
        ("t1",),
        ("t2",),
        ("t3",),
    ]
    assert collect_sorted_rows(snapshot["jobs"].select("node_id")) == [(None,)] * 4
    assert snapshot["users"].select("user_id").distinct().count() == 4


def test_rerun_is_idempotent(spark, awkward_dir):
    rows = rerun_changes_nothing(spark, awkward_dir).collect()
    assert len(rows) == 31
    assert all(
        row.rows_first == row.rows_second > 0 == row.rows_added == row.rows_removed
        for row in rows
    )


def test_compare_states_detects_microsecond_changes_swapped_nulls_and_duplicates(spark):
    schema = "moment timestamp, a string, b string"
    first_rows = [(EARLY, "x", None), (LATE, "x", None), (None, "y", "y")]
    second_rows = [
        (EARLY.replace(microsecond=1), "x", None),
        (LATE, None, "x"),
        (None, "y", "y"),
        (None, "y", "y"),
    ]
    states = [
        {"t": create_df(spark, schema, rows), "empty": create_df(spark, schema, [])}
        for rows in (first_rows, second_rows)
    ]
    assert collect_sorted_rows(compare_states(*states, ["t", "empty"])) == [
        ("empty", 0, 0, 0, 0),
        ("t", 3, 4, 3, 2),
    ]


def test_key_map_preserves_stored_ids_and_assigns_unique_ids_to_new_keys(
    spark, awkward_dir
):
    natural_keys = {
        "users": "email",
        "nodes": "node_code",
        "tasks": "task_ref",
        "jobs": "job_ref",
    }
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{name}', {key}, {name[:-1]}_id FROM oltp_{name}
            FULL JOIN (SELECT DISTINCT trim({key}, ' ') AS {key} FROM feed_{name} WHERE {key} IS NOT NULL)
            USING ({key})""" for name, key in natural_keys.items()
    )
    key_map = collect_sorted_rows(assign_surrogate_keys(spark, awkward_dir))
    assert [row[:3] for row in key_map] == collect_sorted_rows(
        connect_duckdb(awkward_dir).sql(expected_sql)
    )
    assert all(
        assigned_id is not None and stored_id in (None, assigned_id)
        for _, _, stored_id, assigned_id in key_map
    )
    assert len({(entity, assigned_id) for entity, _, _, assigned_id in key_map}) == len(
        key_map
    )


def test_key_map_ids_are_stable_across_runs(spark, two_deliveries, tmp_path):
    records = read_records(spark, two_deliveries)
    feeds = read_feeds(spark, two_deliveries)
    initial_key_map = collect_sorted_rows(
        extend_key_map(spark, records, split_by_delivery(feeds)[EARLY], str(tmp_path))
    )
    assert set(initial_key_map) < set(
        collect_sorted_rows(extend_key_map(spark, records, feeds, str(tmp_path)))
    )
