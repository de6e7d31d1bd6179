"""A test dataset small enough to compute expected results by hand. All users and password hashes are synthetic."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.model.feeds import FEEDS
from tallyhouse.model.store import RECORDS
from tallyhouse.model.warehouse import USER_HISTORY
from tests.support import parse_utc_timestamp

LONG_AGO = parse_utc_timestamp("2025-01-01")
OPEN = parse_utc_timestamp("9999-12-31")
EARLY = parse_utc_timestamp("2026-02-05")
LATE = parse_utc_timestamp("2026-02-09")

_TABLES = {
    **FEEDS,
    **{f"oltp_{name}": table for name, table in RECORDS.items()},
    USER_HISTORY.name: USER_HISTORY,
}
_ARROW_TYPES = dict(
    bigint=pa.int64(),
    int=pa.int32(),
    string=pa.string(),
    boolean=pa.bool_(),
    timestamp=pa.timestamp("us", "UTC"),
)


def make_january_timestamp(day, time="00:00"):
    return parse_utc_timestamp(f"2026-01-{day:02} {time}")


def user(email, **overrides):
    defaults = dict(
        password_hash="made-up",
        role_code="buyer",
        name=email.strip(),
        organization="Lab",
        balance=0,
    )
    return dict(defaults, email=email, created_at=LONG_AGO) | overrides


def version(user_sk, email, start=LONG_AGO, end=OPEN, is_current=True):
    attributes = dict(
        user_sk=user_sk,
        user_nk=email,
        user_name=email,
        role_code="buyer",
        organization_name="Lab",
    )
    return dict(
        attributes, effective_from=start, effective_to=end, is_current=is_current
    )


def node(code, **overrides):
    prices = dict(price_cpu_hour=1, price_gpu_hour=0, price_ram_gb_hour=0)
    return (
        dict(
            prices,
            node_code=code,
            status_code="online",
            created_at=LONG_AGO,
            cpu_cores=8,
            ram_gb=8,
            disk_gb=8,
        )
        | overrides
    )


def task(ref, status, created_at, solver="SU2", mesh=1, **overrides):
    configuration = dict(
        solver_type=solver,
        parameters_json=f'{{"mesh": {mesh}}}',
        docker_image="i",
        estimated_cost=5,
    )
    return (
        dict(
            configuration,
            task_ref=ref,
            status_code=status,
            created_at=created_at,
            total_cost=0,
        )
        | overrides
    )


def job(ref, status, started_at=None, finished_at=None, cost=None, **overrides):
    costs = {} if cost is None else dict(cpu_cost=cost, gpu_cost=0, total_cost=cost)
    timestamps = dict(
        created_at=started_at or make_january_timestamp(3),
        started_at=started_at,
        finished_at=finished_at,
    )
    return (
        dict(costs, job_ref=ref, status_code=status, retry_count=0, **timestamps)
        | overrides
    )


def usage(cpu, gpu, **extra_fields):
    return dict(cpu_usage=cpu, gpu_usage=gpu, memory_usage=8, **extra_fields)


def entry(entry_id, record_type, user_id, code, amount, created_at):
    keys = dict(
        entry_id=entry_id,
        record_type=record_type,
        event_ref=f"e{entry_id}",
        user_id=user_id,
    )
    return dict(keys, event_code=code, amount=amount, created_at=created_at)


def line(line_id, batch_ts, values):
    return dict(values, line_id=line_id, batch_ts=batch_ts)


_PASSED_VALIDATION_FIELDS = dict(
    validation_status_code="valid", validation_created_at=make_january_timestamp(4)
)
_J1_METRIC_FIELDS = dict(record_type="job_metric", job_ref="j1")
_PAID_PAYOUT_FIELDS = dict(
    record_type="payout",
    event_ref="e4",
    provider_email="cy",
    event_code="paid",
    amount=28,
)

SERVICE_TABLES = {
    "oltp_users": [
        user("ada", user_id=1),
        user("bo", user_id=2),
        user("cy", user_id=3),
    ],
    "user_history": [
        version(1, "ada"),
        version(2, "bo", make_january_timestamp(10)),
        version(3, "cy"),
        version(
            10, "zed", make_january_timestamp(1), make_january_timestamp(10), False
        ),
        version(11, "zed", make_january_timestamp(5), make_january_timestamp(5), False),
        version(12, "zed", make_january_timestamp(20), OPEN, False),
    ],
    "oltp_nodes": [
        node("n1", node_id=1, provider_user_id=3, gpu_model="H100", price_gpu_hour=6),
        node("n2", node_id=2, provider_user_id=3),
    ],
    "oltp_tasks": [
        task(
            "t1",
            "completed",
            make_january_timestamp(2),
            task_id=1,
            user_id=1,
            total_cost=30,
            estimated_cost=20,
        ),
        task(
            "t2",
            "running",
            make_january_timestamp(3),
            "Molvyx",
            2,
            task_id=2,
            user_id=1,
        ),
        task(
            "t3",
            "created",
            make_january_timestamp(3),
            task_id=3,
            user_id=2,
            total_cost=7,
        ),
        task(
            "t4",
            "failed",
            make_january_timestamp(3),
            "Molvyx",
            2,
            task_id=4,
            user_id=1,
            total_cost=10,
        ),
    ],
    "oltp_jobs": [
        job(
            "j1",
            "completed",
            make_january_timestamp(2, "23:00"),
            make_january_timestamp(3, "01:00"),
            20,
            job_id=1,
            task_id=1,
            node_id=1,
            **_PASSED_VALIDATION_FIELDS,
        ),
        job(
            "j2",
            "completed",
            make_january_timestamp(3, "00:30"),
            make_january_timestamp(3, "01:30"),
            10,
            job_id=2,
            task_id=1,
            node_id=1,
            **_PASSED_VALIDATION_FIELDS,
        ),
        job(
            "j3",
            "failed",
            make_january_timestamp(3, "10:00"),
            make_january_timestamp(3, "10:20"),
            10,
            job_id=3,
            task_id=4,
            node_id=2,
        ),
        job("j4", "queued", job_id=4, task_id=2, node_id=99),
        job("j5", "queued", job_id=5, task_id=77),
    ],
    "oltp_metrics": [
        usage(50, 90, job_id=1, metric_timestamp=make_january_timestamp(2, "23:00")),
        *(
            usage(
                cpu,
                1,
                job_id=1,
                metric_timestamp=make_january_timestamp(2, f"23:{minute}"),
            )
            for cpu, minute in ((10, 10), (20, 20), (30, 40))
        ),
        *(
            usage(
                60,
                0,
                job_id=3,
                metric_timestamp=make_january_timestamp(3, f"10:0{minute}"),
            )
            for minute in range(3)
        ),
    ],
    "oltp_ledger": [
        entry(1, "transaction", 1, "credit", 10, make_january_timestamp(2)),
        entry(2, "transaction", 1, "debit", 30, make_january_timestamp(3)),
        entry(3, "transaction", 1, "credit", 25, make_january_timestamp(3)),
        entry(4, "payout", 3, "pending", 28, make_january_timestamp(4)),
        entry(5, "refund", 1, "credit", 1, make_january_timestamp(4)),
    ],
    "feed_users": [
        line(1, EARLY, user(" ada")),
        line(2, EARLY, user("bo", name="Bob")),
        line(3, EARLY, user("bo", name="Bobby")),
        *[line(4, LATE, user("dee"))] * 2,
        line(5, LATE, user("eve", role_code="guest", balance=-1, name=None)),
    ],
    "feed_nodes": [line(1, EARLY, node("n2", provider_email="cy", price_cpu_hour=2))],
    "feed_tasks": [
        line(
            1,
            EARLY,
            task("t5", "created", make_january_timestamp(30), buyer_email="dee"),
        ),
        line(
            2,
            EARLY,
            task("t6", "created", make_january_timestamp(30), buyer_email="nobody"),
        ),
        line(
            3,
            LATE,
            task(
                "t2",
                "completed",
                make_january_timestamp(3),
                "Molvyx",
                2,
                buyer_email="ada",
            ),
        ),
    ],
    "feed_jobs": [
        line(1, EARLY, job("j4", "queued", task_ref="t2")),
        line(
            2,
            EARLY,
            job(
                "j3",
                "failed",
                make_january_timestamp(3, "10:00"),
                make_january_timestamp(3, "09:00"),
                task_ref="t4",
                node_code="n2",
            ),
        ),
    ],
    "feed_operations": [
        line(
            1,
            EARLY,
            usage(
                55,
                90,
                event_timestamp=make_january_timestamp(2, "23:00"),
                **_J1_METRIC_FIELDS,
            ),
        ),
        line(
            2,
            EARLY,
            usage(5, 5, event_timestamp=make_january_timestamp(3), **_J1_METRIC_FIELDS),
        ),
        line(
            3,
            LATE,
            dict(_PAID_PAYOUT_FIELDS, event_timestamp=make_january_timestamp(4)),
        ),
        line(
            4,
            LATE,
            dict(
                record_type="job_log",
                job_ref="j1",
                event_ref="1",
                message="up",
                event_timestamp=make_january_timestamp(2, "23:05"),
            ),
        ),
    ],
}


def write_table(path, columns, rows):
    """Write dict rows to Parquet with the given SQL types. Missing columns default to null."""

    def build_column(name, sql_type):
        values = [row.get(name) for row in rows]
        if sql_type in _ARROW_TYPES:
            return pa.array(values, _ARROW_TYPES[sql_type])
        precision_and_scale = map(int, sql_type.strip("decimal()").split(","))
        return pa.array(
            [None if value is None else Decimal(value) for value in values],
            pa.decimal128(*precision_and_scale),
        )

    pq.write_table(
        pa.table(
            {name: build_column(name, sql_type) for name, sql_type in columns.items()}
        ),
        path,
    )


def write_data_folder(folder, tables):
    """Write a data folder and return its path. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, table in _TABLES.items():
        write_table(folder / f"{name}.parquet", table.columns, tables.get(name, []))
    return str(folder)
