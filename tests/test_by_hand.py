"""Test queries against hand-computed results with code generation enabled, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tallyhouse import catalog, sqltext
from tests.awkward_data import write_empty_copy
from tests.event_log import recorded
from tests.small_service import (
    EARLY,
    LATE,
    SERVICE_TABLES,
    make_january_timestamp,
    write_data_folder,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    settings,
)

QUERIES = catalog.get_all_queries()
CFD, OTHER = "CFD Solvers", "Other Solvers"

# Query name -> (SQL fragment selecting the result rows and columns to check, expected rows).
CASES = {
    "report_solver_family_cost": (
        "* FROM {result}",
        [
            ("day", date(2026, 1, 2), CFD, 1, 2, 0, 0, 1, 20, 30, 1.0, 1),
            ("day", date(2026, 1, 3), OTHER, 2, 2, 0, 1, 1, 10, 10, 1.0, 1),
            ("month", date(2026, 1, 1), CFD, 1, 2, 0, 0, 1, 20, 30, 0.75, 1),
            ("month", date(2026, 1, 1), OTHER, 2, 2, 0, 1, 1, 10, 10, 0.25, 2),
        ],
    ),
    "report_provider_tier_value": (
        "provider_email = 'cy', * EXCEPT (provider_email) FROM {result}",
        [
            (False, "unassigned", 1, 1, 0, 0, 0.0, 1, None),
            (True, "entry", 1, 1, 20, 10, 10.0, 1, 1.0),
            (True, "premium", 1, 2, 180, 30, 15.0, 1, 1.0),
        ],
    ),
    "report_workload_outcomes": (
        "solver_type, jobs_count, total_job_cost, outcome_share, avg_runtime_minutes, avg_cpu_usage FROM {result}",
        [
            ("Molvyx", 1, 0, 0.5, 0.0, 0.0),
            ("Molvyx", 1, 10, 0.5, 20.0, 60.0),
            ("SU2", 2, 30, 1.0, 90.0, 13.75),
        ],
    ),
    "report_parameter_impact": (
        "* FROM {result}",
        [
            ("mesh", "1", 1, 2, 30, 180, 15.0, 90.0, 1.5, 1.8),
            ("mesh", "2", 1, 2, 10, 20, 5.0, 10.0, 0.5, 0.2),
        ],
    ),
    "check_key_conflicts": (
        "* FROM {result} WHERE repeated_keys > 0",
        [("users", EARLY, 3, 2, 1, 1), ("users", LATE, 3, 2, 1, 0)],
    ),
    "check_required_values": (
        "* FROM {result} WHERE violations > 0",
        [("users", "name", 5, 1)],
    ),
    "check_codes": ("* FROM {result}", [("role_types", "guest", 1, LATE, LATE)]),
    "check_references": (
        "* FROM {result} WHERE rule_name IN ('task_buyer', 'job_node', 'metric_job')",
        [
            ("job_node", "blank", 1, 0),
            ("job_node", "stored", 1, 1),
            ("metric_job", "stored", 2, 1),
            ("task_buyer", "delivered_later", 1, 1),
            ("task_buyer", "stored", 1, 1),
            ("task_buyer", "unknown", 1, 1),
        ],
    ),
    "check_ranges_and_time_order": (
        "* FROM {result} WHERE violations > 0",
        [("feed_jobs", "finished_at", 1, 1, 2), ("feed_users", "balance", 5, 1, 5)],
    ),
    "check_user_history": (
        "user_sk, problem FROM {result}",
        [
            (11, "empty_interval"),
            (11, "overlap"),
            (12, "flag_mismatch"),
            (12, "gap"),
            (12, "no_current"),
        ],
    ),
    "fact_loss_reconciliation": (
        "* FROM {result}",
        [
            ("fact_finance_daily", "counted", 4, 93, 4),
            ("fact_finance_daily", "unknown_code", 1, 1, 0),
            ("fact_job_execution_daily", "counted", 3, 40, 3),
            ("fact_job_execution_daily", "missing_parent", 1, 0, 0),
            ("fact_job_execution_daily", "unassigned", 1, 0, 1),
            ("fact_task_daily", "counted", 3, 40, 3),
            ("fact_task_daily", "no_user_version", 1, 7, 0),
        ],
    ),
    "load_users": (
        "email, name, action FROM {result}",
        [
            ("ada", "ada", "unchanged"),
            ("bo", "Bobby", "updated"),
            ("cy", "cy", "kept"),
            ("dee", "dee", "inserted"),
        ],
    ),
    "load_nodes": (
        "node_code, price_cpu_hour, action FROM {result}",
        [("n1", 1, "kept"), ("n2", 2, "updated")],
    ),
    "load_tasks": (
        "task_ref, buyer_email, action FROM {result} WHERE action != 'kept'",
        [("t2", "ada", "updated"), ("t5", "dee", "inserted")],
    ),
    "load_jobs": (
        "job_ref, node_code, action FROM {result} WHERE action != 'kept'",
        [("j4", None, "unchanged")],
    ),
    "load_job_metrics": (
        "metric_timestamp, cpu_usage, action FROM {result} WHERE action != 'kept'",
        [
            (make_january_timestamp(2, "23:00"), 55, "updated"),
            (make_january_timestamp(3), 5, "inserted"),
        ],
    ),
    "load_ledger": (
        "event_ref, event_code, action FROM {result} WHERE record_type != 'transaction'",
        [("e4", "paid", "updated"), ("e5", "credit", "kept")],
    ),
    "feed_quarantine": (
        "feed, line_id, reason FROM {result}",
        [
            ("feed_jobs", 2, "bad_value"),
            ("feed_tasks", 2, "unknown_parent"),
            ("feed_users", 5, "missing_value"),
        ],
    ),
    "idle_gpu_episodes": (
        "* FROM {result}",
        [
            (
                "j1",
                make_january_timestamp(2, "23:10"),
                make_january_timestamp(2, "23:40"),
                "n1",
                3,
                20.0,
                3.0,
            )
        ],
    ),
    "log_usage_asof": (
        "line_id, sampled_at, cpu_usage FROM {result}",
        [(4, make_january_timestamp(2, "23:00"), 55)],
    ),
    "account_running_balance": (
        "entry_id, balance_after, lowest_balance, turned_negative FROM {result}",
        [(1, 10, 10, False), (2, -20, -20, True), (3, 5, -20, False)],
    ),
    "node_daily_utilization": (
        "* FROM {result}",
        [
            ("n1", date(2026, 1, 2), 1, 3600.0, 3600.0, 1),
            ("n1", date(2026, 1, 3), 2, 7200.0, 5400.0, 2),
            ("n2", date(2026, 1, 3), 1, 1200.0, 1200.0, 1),
        ],
    ),
    # Bo's only version is back-dated to the account's creation, so their task counts here.
    "run_feeds_to_views": (
        "view_name, item_count, total_amount FROM {result}",
        [
            ("view_finance", 4, 93),
            ("view_job_execution", 4, 40),
            ("view_task_summary", 5, 47),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Run all cases and return their result futures, keyed by query name, and the recorded Spark activity."""
    folder = tmp_path_factory.mktemp("service")
    data_dir = write_data_folder(folder, SERVICE_TABLES)

    def run_case(name):
        return collect_sorted_rows(
            spark.sql(f"SELECT {CASES[name][0]}", result=QUERIES[name](spark, data_dir))
        )

    codegen_conf = {
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.codegen.factoryMode": "FALLBACK",
    }
    with settings(spark, codegen_conf), recorded(
        spark, folder / "events"
    ) as activity, ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_case, name) for name in reversed(CASES)}
    return futures, activity


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcome, name):
    assert outcome[0][name].result() == CASES[name][1]


def test_plans_avoid_cross_joins_and_row_at_a_time_udfs(outcome):
    node_names = {node["nodeName"] for node in outcome[1].plan_steps}
    assert "ArrowEvalPython" in node_names and any(
        name.startswith("WholeStageCodegen") for name in node_names
    )
    assert not node_names & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


def test_queries_match_reference_sql_on_empty_tables(spark, tiny_dir, tmp_path):
    write_empty_copy(tiny_dir, tmp_path)

    def assert_matches_sql(name):
        assert_same_rows(
            QUERIES[name](spark, str(tmp_path)),
            connect_duckdb(tmp_path).sql(sqltext.load_statement(name)),
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(assert_matches_sql, reversed(CASES)))
