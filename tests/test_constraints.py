from tallyhouse.operators.constraints import Check, ForeignKey, Unique, count_violations
from tallyhouse.quality.queries import (
    check_store_constraints,
    check_warehouse_constraints,
)
from tests.support import connect_duckdb, create_df, collect_sorted_rows


def test_each_constraint_type_counts_violations_and_ignores_nulls(spark):
    tables = {
        "owners": create_df(spark, "id int", [(1,), (1,), (1,), (2,)]),
        "pets": create_df(
            spark, "owner int, legs int", [(1, 4), (3, -1), (3, None), (None, 2)]
        ),
    }
    checks = [
        Check("pets", "range", "legs", "legs >= 0"),
        Check("owners", "not_null", "id", "id IS NOT NULL"),
    ]
    violations_df = count_violations(
        tables,
        checks,
        [Unique("owners", ("id",))],
        [ForeignKey("pets", "owner", "owners", "id")],
    )
    assert collect_sorted_rows(violations_df) == [
        ("owners", "not_null", "id", 0),
        ("owners", "unique", "id", 2),
        ("pets", "foreign_key", "owner", 2),
        ("pets", "range", "legs", 1),
    ]


def test_store_audit_detects_constraint_violations_in_export(spark, awkward_dir):
    violation_queries = {
        (
            "tasks",
            "foreign_key",
            "user_id",
        ): "oltp_tasks ANTI JOIN oltp_users USING (user_id)",
        (
            "jobs",
            "foreign_key",
            "node_id",
        ): "oltp_jobs ANTI JOIN oltp_nodes USING (node_id) WHERE node_id IS NOT NULL",
        (
            "job_metrics",
            "foreign_key",
            "job_id",
        ): "oltp_metrics ANTI JOIN oltp_jobs USING (job_id)",
        ("jobs", "range", "finished_at"): "oltp_jobs WHERE finished_at < started_at",
        (
            "payouts",
            "range",
            "amount",
        ): "oltp_ledger WHERE record_type = 'payout' AND amount <= 0",
        ("tasks", "code", "status_code"): "oltp_tasks WHERE status_code = 'paused'",
        (
            "validations",
            "not_null",
            "validation_created_at",
        ): """
            oltp_jobs WHERE validation_status_code IS NOT NULL AND validation_created_at IS NULL""",
    }
    violation_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(check_store_constraints(spark, awkward_dir))
    }
    for constraint, from_clause in violation_queries.items():
        assert (
            violation_counts[constraint]
            == len(connect_duckdb(awkward_dir).sql(f"FROM {from_clause}"))
            > 0
        )
    assert not any(
        count for (_, kind, _), count in violation_counts.items() if kind == "unique"
    )


def test_warehouse_keeps_referential_integrity_despite_store_orphans(
    spark, awkward_dir
):
    results = collect_sorted_rows(check_warehouse_constraints(spark, awkward_dir))
    assert sum(kind == "foreign_key" for _, kind, _, _ in results) == 19
    assert {row[:3] for row in results if row[3]} <= {
        ("dim_user_account", "range", "effective_to")
    }
