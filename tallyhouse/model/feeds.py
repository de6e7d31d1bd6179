"""Schemas of the five input feeds. Column order matches the CSV files."""

from tallyhouse.model.table import ID, MONEY, QUANTITY, TEXT, TIME, Table, index_by_name

# Last-write-wins ordering: later batches take precedence, then later lines within a batch.
ARRIVAL_KEY = ("batch_ts", "line_id")


def _define_feed(name: str, /, **columns: str) -> Table:
    return Table(name, dict(line_id=ID, batch_ts=TIME, **columns), key=ARRIVAL_KEY)


FEEDS = index_by_name(
    _define_feed(
        "feed_users",
        email=TEXT,
        password_hash=TEXT,
        role_code=TEXT,
        name=TEXT,
        organization=TEXT,
        balance=MONEY,
        created_at=TIME,
    ),
    _define_feed(
        "feed_nodes",
        node_code=TEXT,
        provider_email=TEXT,
        status_code=TEXT,
        created_at=TIME,
        cpu_cores="int",
        ram_gb=QUANTITY,
        gpu_model=TEXT,
        gpu_vram_gb=QUANTITY,
        disk_gb=QUANTITY,
        price_cpu_hour=QUANTITY,
        price_gpu_hour=QUANTITY,
        price_ram_gb_hour=QUANTITY,
    ),
    _define_feed(
        "feed_tasks",
        task_ref=TEXT,
        buyer_email=TEXT,
        status_code=TEXT,
        created_at=TIME,
        total_cost=MONEY,
        solver_type=TEXT,
        parameters_json=TEXT,
        docker_image=TEXT,
        estimated_cost=MONEY,
    ),
    _define_feed(
        "feed_jobs",
        job_ref=TEXT,
        task_ref=TEXT,
        node_code=TEXT,
        status_code=TEXT,
        retry_count="int",
        created_at=TIME,
        started_at=TIME,
        finished_at=TIME,
        output_path=TEXT,
        checksum=TEXT,
        validation_status_code=TEXT,
        validation_reason=TEXT,
        cpu_cost=MONEY,
        gpu_cost=MONEY,
        total_cost=MONEY,
    ),
    _define_feed(
        "feed_operations",
        record_type=TEXT,
        event_ref=TEXT,
        job_ref=TEXT,
        user_email=TEXT,
        provider_email=TEXT,
        event_code=TEXT,
        amount=MONEY,
        cpu_usage=QUANTITY,
        gpu_usage=QUANTITY,
        memory_usage=QUANTITY,
        event_timestamp=TIME,
        message=TEXT,
    ),
)

USAGE_COLUMNS = ("cpu_usage", "gpu_usage", "memory_usage")
JOB_COST_COLUMNS = ("cpu_cost", "gpu_cost", "total_cost")
NODE_CAPACITY_COLUMNS = ("cpu_cores", "ram_gb", "disk_gb")
NODE_PRICE_COLUMNS = ("price_cpu_hour", "price_gpu_hour", "price_ram_gb_hour")
