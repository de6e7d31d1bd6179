"""Tests for quarantine retries, late deliveries, export and restore, and imported store migration."""

import json

import pytest

from tallyhouse.model.store import IMPORTED_COLUMN_NAMES, OPERATIONAL_TABLES
from tallyhouse.plans.deliveries import catch_up
from tallyhouse.sources.data_folder import read_feeds, read_imported_store
from tallyhouse.sources.deliveries import split_by_delivery
from tallyhouse.store.adoption import migrate_store, summarise_migration
from tallyhouse.store.load import open_store
from tallyhouse.store.precedence import LateDeliveryError, record_deliveries
from tallyhouse.store.records import denormalise_tables
from tallyhouse.store.retry import retry_pending_lines
from tests.small_service import (
    EARLY,
    LATE,
    make_january_timestamp,
    job,
    line,
    node,
    task,
    usage,
    user,
    write_data_folder,
    write_table,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory):
    """Load two deliveries into a store; the first references a buyer that only arrives in the second."""
    base_dir = tmp_path_factory.mktemp("retry")
    log_fields = dict(
        record_type="job_log", job_ref="j2", event_timestamp=make_january_timestamp(3)
    )
    feeds = {
        "feed_users": [line(1, EARLY, user("ada")), line(2, LATE, user("late"))],
        "feed_nodes": [line(1, EARLY, node("n1", provider_email=" late"))],
        "feed_tasks": [
            line(
                1,
                EARLY,
                task("t1", "created", make_january_timestamp(2), buyer_email="late"),
            ),
            line(
                2,
                EARLY,
                task("t2", "created", make_january_timestamp(2), buyer_email="late"),
            ),
            line(
                3,
                EARLY,
                task("t2", "running", make_january_timestamp(2), buyer_email="ada"),
            ),
        ],
        "feed_jobs": [
            line(1, EARLY, job("j1", "queued", task_ref="t1")),
            line(
                2,
                EARLY,
                job(
                    "j1",
                    "running",
                    task_ref="t1",
                    node_code="n1",
                    validation_status_code="unsure",
                ),
            ),
            line(
                3,
                EARLY,
                job(
                    "j2",
                    "running",
                    cost=1,
                    task_ref="t1",
                    output_path="out",
                    checksum="sum",
                ),
            ),
            line(4, EARLY, job("j3", "queued", task_ref="never")),
            line(5, LATE, job("j2", "failed", cost=2, task_ref="t2")),
        ],
        "feed_operations": [
            line(
                1,
                EARLY,
                usage(
                    5,
                    5,
                    record_type="job_metric",
                    job_ref="j1",
                    event_timestamp=make_january_timestamp(3),
                ),
            ),
            line(2, EARLY, dict(log_fields, event_ref="007", message="older")),
            line(3, LATE, dict(log_fields, event_ref="7", message="newer")),
        ],
    }
    deliveries = split_by_delivery(
        read_feeds(spark, write_data_folder(base_dir / "data", feeds))
    )
    catch_up(spark, deliveries, f"{base_dir}/store")
    return deliveries, f"{base_dir}/store"


def test_retry_cascades_to_child_lines_without_overwriting_newer_data(spark, caught_up):
    _, store_dir = caught_up
    assert collect_sorted_rows(
        retry_pending_lines(spark, store_dir).drop("batch_ts")
    ) == [
        ("feed_jobs", 1, "t1", "superseded"),
        ("feed_jobs", 2, "t1", "applied"),
        ("feed_jobs", 3, "t1", "superseded"),
        ("feed_jobs", 4, "never", "waiting"),
        ("feed_nodes", 1, "late", "applied"),
        ("feed_operations", 1, "j1", "applied"),
        ("feed_operations", 2, "j2", "superseded"),
        ("feed_tasks", 1, "late", "applied"),
        ("feed_tasks", 2, "late", "superseded"),
    ]
    store = open_store(spark, store_dir).snapshot()
    records = denormalise_tables(store)
    assert collect_sorted_rows(records["tasks"].select("task_ref", "status_code")) == [
        ("t1", "created"),
        ("t2", "running"),
    ]
    jobs_df = records["jobs"].selectExpr(
        "job_ref", "status_code", "node_id IS NOT NULL", "output_path", "total_cost"
    )
    assert collect_sorted_rows(jobs_df) == [
        ("j1", "running", True, None, None),
        ("j2", "failed", False, "out", 2),
    ]
    assert (
        collect_sorted_rows(store["job_logs"].select("log_text")) == [("newer",)]
        and records["metrics"].count() == 1
    )
    assert collect_sorted_rows(store["quarantine"].select("line_id", "scope")) == [
        (2, "validation"),
        (4, "line"),
    ]

    assert collect_sorted_rows(
        retry_pending_lines(spark, store_dir).select("outcome")
    ) == [("waiting",)]
    assert open_store(spark, store_dir).snapshot().contents == store.contents


def test_old_deliveries_are_rejected_unless_replayed_with_the_latest(spark, tmp_path):
    store = open_store(spark, str(tmp_path))

    def publish_deliveries(*days):
        batch = store.begin()
        record_deliveries(batch, [make_january_timestamp(day) for day in days])
        batch.publish()

    for days in [(), (1, 3), (1, 3), (3,), (1, 3, 5), (7,), ()]:
        publish_deliveries(*days)
    store.begin().publish()
    for days in [(6,), (1, 3, 5), (6, 8)]:
        with pytest.raises(LateDeliveryError):
            publish_deliveries(*days)


def test_migration_classifies_each_row_by_the_first_matching_rule(spark, tmp_path):
    rows_by_table = {
        "users": [
            *[user("ada", user_id=1)] * 3,
            user("ada", user_id=2, role_code="guest"),
            user("bo", user_id=3),
            user("bo", user_id=4),
            user("bo ", user_id=5),
        ],
        "nodes": [
            node("n1", node_id=1, provider_user_id=3),
            node("n2", node_id=2, provider_user_id=5),
        ],
        "tasks": [
            task("t1", "created", make_january_timestamp(2), task_id=1, user_id=1),
            task("t2", "created", make_january_timestamp(2), task_id=2, user_id=2),
        ],
        "task_configs": [
            task(
                "t1",
                "created",
                make_january_timestamp(2),
                task_id=1,
                parameters_json=text,
            )
            for text in ("{'a': 1}", "[]")
        ],
        "jobs": [
            job(f"j{n}", "queued", job_id=n, task_id=task_id, node_id=n)
            for n, task_id in ((1, 1), (2, 1), (3, 2))
        ],
        "job_costs": [job("", "", cost=1, job_id=n) for n in (1, 3)],
        "job_logs": [
            dict(
                job_id=1,
                log_sequence=n,
                log_text="",
                created_at=make_january_timestamp(3),
            )
            for n in (0, 1)
        ],
        "validations": [
            dict(
                job_id=1,
                validation_status_code="",
                validation_created_at=make_january_timestamp(3),
            )
        ],
    }
    for name, table in OPERATIONAL_TABLES.items():
        write_table(
            tmp_path / name,
            {
                column: table.columns[column]
                for column in (*table.key, *table.attributes)
            },
            rows_by_table.get(name, []),
        )
    store = migrate_store(
        spark,
        {name: spark.read.parquet(f"{tmp_path}/{name}") for name in OPERATIONAL_TABLES},
        f"{tmp_path}/store",
    )
    assert [
        " ".join(map(str, row))
        for row in collect_sorted_rows(summarise_migration(store))
    ] == [
        *(
            "job_costs kept 1 1",
            "job_costs orphan 1 3",
            "job_logs invalid 1 1",
            "job_logs kept 1 1",
        ),
        *(
            "jobs kept 1 2",
            "jobs orphan 1 3",
            "jobs unlinked 1 1",
            "nodes kept 1 2",
            "nodes orphan 1 1",
        ),
        *(
            "task_configs invalid 1 1",
            "task_configs kept 1 1",
            "tasks kept 1 1",
            "tasks orphan 1 2",
        ),
        *(
            "users conflict 2 3",
            "users copy 2 1",
            "users invalid 1 2",
            "users kept 2 1",
            "validations invalid 1 1",
        ),
    ]
    assert collect_sorted_rows(store["jobs"].select("job_id", "node_id")) == [
        (1, None),
        (2, 2),
    ]
    flagged_rows = {
        (name, outcome): json.loads(row_json)
        for name, _, outcome, row_json in collect_sorted_rows(store["set_aside"])
    }
    assert flagged_rows["jobs", "unlinked"]["node_id"] == 1
    assert list(flagged_rows["validations", "invalid"]) == [
        "job_id",
        *IMPORTED_COLUMN_NAMES["validations"].values(),
    ]


def test_import_splits_combined_tables_without_data_loss(spark, tiny_dir):
    imported_tables = read_imported_store(spark, tiny_dir)
    raw_payouts_df = spark.read.parquet(
        f"{tiny_dir}/import_account_rows.parquet"
    ).filter("table_name = 'payouts'")
    expected_df = raw_payouts_df.select(
        "id", "payout_ref", "provider_user_id", "payout_status_code", "amount"
    )
    assert (
        collect_sorted_rows(imported_tables["payouts"].drop("created_at"))
        == collect_sorted_rows(expected_df)
        != []
    )
