"""Copy a data directory and inject edge cases that are allowed but rare in real data.

All malformed and unusual values below are synthetic test data.
"""

from tests.support import DATA_TABLES, connect_duckdb

_EDGE_CASE_JSON_DOCUMENTS = r"""[
    '{"a=b": "c", "a": "b=c", "": "", "n": 5, "s": "5"}', '{"k": 1, "k": null, "m": null, "m": 0.50}',
    '{ "nested" :{"z":1.0,  "a":[ ]} , "neg": -3, "zero": 0}', '{}', '[]', '"text"', '12', 'null', '', '{"cut": ',
    '{"e": 1.5e6, "f": 12E-4, "g": -0.0, "é\/": "tab\there"}', '{"a": 1,}', '{"a": NaN}', '{"a": 1} 2'
]"""


def _build_choice_expr(choices, seed):
    return f"({choices})[1 + ({seed}) % len({choices})]"


def _build_sampled_override_expr(seed, modulus, override_expr, column):
    return f"if(hash({seed}, '{column}') % {modulus} = 0, {override_expr}, {column}) AS {column}"


def _build_row_drop_filter(table, column):
    """Build a filter that drops some IDs, including the highest, so orphaned keys fall where new IDs would start."""
    return f"{column} % 23 <> 7 AND {column} < (SELECT max({column}) - 3 FROM {table})"


_HOT_JOB = "(SELECT min(job_ref) FROM oltp_jobs)"
_HOT_TASK = "(SELECT min(task_ref) FROM oltp_tasks)"
_EDGE_CASE_TEXTS = (
    r"['a' || chr(13) || chr(10) || 'b', chr(13), '\', '\N', '#', '"
    "', ' ', chr(10) || '7', 'é😀', chr(1)]"
)
_EDGE_CASE_LOG_NUMBERS = "['+7', '7' || chr(10), '000000000000000000009', '2147483647', '2147483648', '٣', '']"

# Per table: the column replacement expressions and the ID column used to drop rows (None keeps all rows).
_TABLE_MUTATIONS = {
    "oltp_users": (
        [
            _build_sampled_override_expr(
                "user_id", 40, "TIMESTAMPTZ '2026-02-10'", "created_at"
            )
        ],
        "user_id",
    ),
    "oltp_nodes": (
        [_build_sampled_override_expr("node_id", 15, "''", "gpu_model")],
        "node_id",
    ),
    "oltp_tasks": (
        [
            _build_sampled_override_expr("task_id", 3, "1", "user_id"),
            _build_sampled_override_expr("task_id", 50, "'paused'", "status_code"),
            f"""CASE WHEN task_id % 31 < 2 THEN '{{}}' WHEN task_id % 9 = 0 THEN {_build_choice_expr(_EDGE_CASE_JSON_DOCUMENTS, "task_id // 9")}
                     ELSE parameters_json END"""
            " AS parameters_json",
            "CASE task_id % 31 WHEN 0 THEN 'a|b' WHEN 1 THEN 'a' ELSE solver_type END AS solver_type",
            "CASE task_id % 31 WHEN 0 THEN 'c' WHEN 1 THEN 'b|c' ELSE docker_image END AS docker_image",
        ],
        "task_id",
    ),
    "oltp_jobs": (
        [
            _build_sampled_override_expr("job_id", 3, "1", "node_id"),
            _build_sampled_override_expr("job_id", 60, "'lost'", "status_code"),
            _build_sampled_override_expr(
                "job_id",
                60,
                "if(job_id % 2 = 0, '', 'not_checked')",
                "validation_status_code",
            ),
            _build_sampled_override_expr(
                "job_id", 60, "created_at - INTERVAL 3 HOUR", "finished_at"
            ),
            _build_sampled_override_expr(
                "job_id", 60, "date_trunc('day', created_at)", "started_at"
            ),
            _build_sampled_override_expr(
                "job_id", 200, "if(job_id % 2 = 0, '', 'same')", "checksum"
            ),
        ],
        "job_id",
    ),
    "oltp_metrics": (
        [
            _build_sampled_override_expr(
                "metric_timestamp", 90, "-cpu_usage", "cpu_usage"
            )
        ],
        None,
    ),
    "oltp_ledger": (
        [
            _build_sampled_override_expr("entry_id", 3, "1", "user_id"),
            _build_sampled_override_expr("entry_id", 60, "'refund'", "record_type"),
            _build_sampled_override_expr(
                "entry_id",
                30,
                _build_choice_expr("['payout_paid', 'held', 'debit']", "entry_id"),
                "event_code",
            ),
            _build_sampled_override_expr("entry_id", 60, "-amount", "amount"),
        ],
        None,
    ),
    "import_account_rows": (
        [_build_sampled_override_expr("id", 50, "'shared'", "email")],
        None,
    ),
    "import_node_rows": (
        [_build_sampled_override_expr("node_id", 40, "'notes'", "table_name")],
        None,
    ),
    "import_task_rows": (
        [
            _build_sampled_override_expr(
                "task_id",
                8,
                _build_choice_expr(_EDGE_CASE_JSON_DOCUMENTS, "task_id"),
                "parameters_json",
            )
        ],
        None,
    ),
    "import_job_rows": (
        [_build_sampled_override_expr("job_id", 30, "1", "job_id")],
        None,
    ),
    "user_history": (["user_sk - 300 AS user_sk"], None),
    "feed_users": ([_build_sampled_override_expr("line_id", 40, "' '", "email")], None),
    "feed_nodes": (
        [_build_sampled_override_expr("line_id", 30, "''", "node_code")],
        None,
    ),
    "feed_tasks": (
        [
            _build_sampled_override_expr("line_id", 3, _HOT_TASK, "task_ref"),
            _build_sampled_override_expr(
                "line_id",
                8,
                _build_choice_expr(_EDGE_CASE_JSON_DOCUMENTS, "line_id"),
                "parameters_json",
            ),
        ],
        None,
    ),
    "feed_jobs": (
        [
            _build_sampled_override_expr("line_id", 3, _HOT_TASK, "task_ref"),
            _build_sampled_override_expr("line_id", 3, _HOT_JOB, "job_ref"),
        ],
        None,
    ),
    "feed_operations": (
        [
            _build_sampled_override_expr("line_id", 4, _HOT_JOB, "job_ref"),
            _build_sampled_override_expr(
                "line_id",
                50,
                _build_choice_expr(_EDGE_CASE_TEXTS, "line_id"),
                "message",
            ),
            _build_sampled_override_expr(
                "line_id",
                50,
                _build_choice_expr(_EDGE_CASE_LOG_NUMBERS, "line_id"),
                "event_ref",
            ),
            _build_sampled_override_expr(
                "line_id",
                10,
                "time_bucket(INTERVAL 30 MINUTE, event_timestamp)",
                "event_timestamp",
            ),
        ],
        None,
    ),
}


def write_edge_case_copy(source_dir, target_dir):
    """Copy the tables in ``source_dir`` to ``target_dir`` with the edge case mutations applied."""
    connection = connect_duckdb(source_dir)
    for table in DATA_TABLES:
        replacements, id_column = _TABLE_MUTATIONS[table]
        row_filter = _build_row_drop_filter(table, id_column) if id_column else "true"
        query = f"SELECT * REPLACE ({', '.join(replacements)}) FROM {table} WHERE {row_filter}"
        connection.sql(query).write_parquet(f"{target_dir}/{table}.parquet")


def write_empty_copy(source_dir, target_dir):
    """Write empty tables to ``target_dir`` with the same schemas as those in ``source_dir``."""
    connection = connect_duckdb(source_dir)
    for table in DATA_TABLES:
        connection.sql(f"FROM {table} LIMIT 0").write_parquet(
            f"{target_dir}/{table}.parquet"
        )
