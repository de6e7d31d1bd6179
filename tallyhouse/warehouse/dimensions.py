"""Build every dimension except the account history from the store's records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parameters import members
from tallyhouse.functions.text import digest, tuple_digest
from tallyhouse.functions.times import date_to_key, utc_date
from tallyhouse.functions.workloads import CONFIGURATION_COLUMNS, cost_band, workload_nk
from tallyhouse.lazy import LazyMapping, Tables, memoize
from tallyhouse.model.warehouse import SEED_ROWS, UNASSIGNED_NODE, WAREHOUSE_TABLES
from tallyhouse.operators.rows import union_all
from tallyhouse.session import materialize
from tallyhouse.warehouse.extracts import (
    job_event_time,
    user_extract,
    with_gpu_defaults,
)

# Classification rules for solvers and nodes. Conditions are case-sensitive, and the first match wins.
_IS_CFD = "solver_type IN ('OpenFOAM', 'SU2')"
_GPU_FAMILY = {
    "Hopper": "contains(gpu_model, 'H100')",
    "Ampere Datacenter": "contains(gpu_model, 'A100')",
    "RTX Professional": "contains(gpu_model, 'RTX')",
    "CPU Only": "gpu_model = 'CPU_ONLY'",
    "Other GPU": "true",
}
_PERFORMANCE_TIER = {
    "premium": "cpu_cores >= 64 OR contains(gpu_model, 'H100')",
    "standard": "cpu_cores >= 32 OR contains(gpu_model, 'A100')",
    "entry": "true",
}
_PRICE_BAND = {
    "high": "price_gpu_hour >= 5 OR price_cpu_hour >= 2.5",
    "medium": "price_gpu_hour >= 3 OR price_cpu_hour >= 1.5",
    "low": "true",
}


def build_seed_dimension(spark: SparkSession, name: str) -> DataFrame:
    """Build a static dimension from its seed rows."""
    return WAREHOUSE_TABLES[name].of(spark, SEED_ROWS[name])


def build_organization_dimension(df: DataFrame) -> DataFrame:
    """Build the organization dimension from the distinct non-null values of ``organization_name``."""
    names = (
        df.select("organization_name")
        .filter("organization_name IS NOT NULL")
        .distinct()
    )
    return names.withColumn("organization_sk", digest("organization_name"))


def build_date_dimension(records: Tables) -> DataFrame:
    """Build the date dimension from task, job and ledger event dates, using ISO weeks and calendar years."""
    event_times = {
        "tasks": "created_at",
        "jobs": job_event_time(),
        "ledger": "created_at",
    }
    dates = union_all(
        records[name].select(utc_date(time).alias("full_date"))
        for name, time in event_times.items()
    )
    return (
        dates.distinct()
        .withColumn("date_key", date_to_key("full_date"))
        .selectExpr(
            "*",
            "weekday(full_date) + 1 AS day_of_week",
            "date_format(full_date, 'EEEE') AS day_name",
            "day(full_date) AS day_of_month",
            "month(full_date) AS month_number",
            "date_format(full_date, 'MMMM') AS month_name",
            "quarter(full_date) AS quarter_number",
            "year(full_date) AS year_number",
            "weekofyear(full_date) AS week_of_year",
            "weekday(full_date) >= 5 AS is_weekend",
        )
    )


def distinct_configurations(tasks: DataFrame) -> DataFrame:
    """Return each distinct solver, image and parameter string with its lowest task ID and highest estimated cost."""
    return (
        tasks.groupBy(*CONFIGURATION_COLUMNS)
        .agg(
            F.expr("min(task_id) AS first_task_id"),
            F.expr("max(estimated_cost) AS highest_estimate"),
        )
        .withColumn("workload_nk", workload_nk())
    )


def build_solver_dimension(tasks: DataFrame) -> DataFrame:
    """Return each distinct solver in ``tasks`` with its solver family."""
    return (
        tasks.select("solver_type")
        .distinct()
        .selectExpr(
            "solver_type",
            f"if({_IS_CFD}, 'cfd', 'other') AS solver_family_code",
            f"if({_IS_CFD}, 'CFD Solvers', 'Other Solvers') AS solver_family_name",
        )
        .withColumns(
            {
                "solver_sk": digest("solver_type"),
                "solver_family_sk": digest("solver_family_code"),
            }
        )
    )


def build_workload_profiles(configs: DataFrame) -> DataFrame:
    """Build one profile per workload key, banded by highest estimated cost. The lowest task ID wins a key collision."""
    return (
        configs.selectExpr("*", "left(md5(parameters_json), 12) AS parameter_signature")
        .groupBy("workload_nk")
        .agg(
            F.expr(
                "min_by(struct(solver_type, docker_image, parameter_signature), first_task_id) AS first"
            ),
            F.expr("max(highest_estimate) AS highest_estimate"),
        )
        .select(
            F.expr("unhex(workload_nk) AS workload_sk"),
            "workload_nk",
            digest("first.solver_type").alias("solver_sk"),
            "first.docker_image",
            "first.parameter_signature",
            cost_band("highest_estimate").alias("estimated_cost_band"),
        )
    )


def parse_parameters(configs: DataFrame) -> DataFrame:
    """Parse each configuration's parameters into ``members``. Text that is not a JSON object goes to ``unusable_json``."""
    return configs.withColumn("members", members("parameters_json")).selectExpr(
        "workload_nk",
        "members",
        "if(members IS NULL, parameters_json, NULL) AS unusable_json",
    )


def build_workload_tags(parsed_params: DataFrame) -> DataFrame:
    """Return one row per workload and tag, skipping JSON nulls. Measures are not split across tags."""
    return (
        parsed_params.selectExpr("unhex(workload_nk) AS workload_sk", "inline(members)")
        .filter("tag_value IS NOT NULL")
        .selectExpr(
            "*",
            "concat(tag_key, '=', tag_value) AS tag_label",
            "1 AS allocation_weight",
        )
        .withColumn("parameter_tag_sk", tuple_digest("tag_key", "tag_value"))
    )


def untagged_parameters(parsed_params: DataFrame) -> DataFrame:
    """Return parameters that produced no tag: keys with null values, and raw text that is not a JSON object."""
    return (
        parsed_params.selectExpr(
            "workload_nk", "unusable_json", "inline_outer(members)"
        )
        .filter(
            "unusable_json IS NOT NULL OR (tag_key IS NOT NULL AND tag_value IS NULL)"
        )
        .selectExpr(
            "workload_nk",
            "if(tag_key IS NULL, 'not_an_object', 'null_member') AS reason",
            "coalesce(tag_key, unusable_json) AS content",
        )
        .withColumn("fault_sk", tuple_digest("workload_nk", "reason", "content"))
    )


def classify_nodes(nodes: DataFrame) -> DataFrame:
    """Add the GPU family, performance tier and price band to each node."""
    rules = {
        "gpu_family_name": _GPU_FAMILY,
        "performance_tier": _PERFORMANCE_TIER,
        "price_band": _PRICE_BAND,
    }
    return (
        with_gpu_defaults(nodes)
        .selectExpr(
            "*",
            "node_code AS node_nk",
            *(f"{_case_when_sql(rule)} AS {name}" for name, rule in rules.items()),
        )
        .withColumns(
            {"node_sk": digest("node_nk"), "gpu_family_sk": digest("gpu_family_name")}
        )
    )


def _case_when_sql(rule: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rule.items()
    )
    return f"CASE {when_clauses} END"


def _with_unassigned_node(nodes: DataFrame) -> DataFrame:
    table = WAREHOUSE_TABLES["dim_node"]
    row_if_missing = (
        nodes.filter(f"node_nk = '{UNASSIGNED_NODE}'")
        .groupBy()
        .count()
        .filter("count = 0")
    )
    unassigned_node = row_if_missing.selectExpr(
        f"'{UNASSIGNED_NODE}' AS node_nk",
        "NULL AS gpu_family_sk",
        "'UNASSIGNED' AS gpu_model",
        *(
            f"0 AS {column}"
            for column in ("cpu_cores", "ram_gb", "gpu_vram_gb", "disk_gb")
        ),
        "'unassigned' AS performance_tier",
        "'unassigned' AS price_band",
    )
    return table.conform(nodes).union(
        table.conform(unassigned_node.withColumn("node_sk", digest("node_nk")))
    )


def build_dimensions(
    spark: SparkSession,
    records: Tables,
    share: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Tables:
    """Lazily build the dimensions, the bridge table and ``untagged_parameters`` from ``records``.

    ``share`` is applied to the distinct configurations, which several tables reuse; pass
    ``materialize`` when building all of them. Parameters are parsed only once either way.
    """
    get_configs = memoize(lambda: share(distinct_configurations(records["tasks"])))
    get_parsed_params = memoize(lambda: materialize(parse_parameters(get_configs())))
    unique_builders = {
        "dim_date": lambda: build_date_dimension(records),
        "dim_organization": lambda: build_organization_dimension(user_extract(records)),
        "dim_solver": lambda: build_solver_dimension(records["tasks"]),
        "dim_workload_profile": lambda: build_workload_profiles(get_configs()),
        "dim_node": lambda: _with_unassigned_node(classify_nodes(records["nodes"])),
    }
    builders_needing_dedup = {
        "dim_solver_family": lambda: build_solver_dimension(records["tasks"]),
        "dim_gpu_family": lambda: classify_nodes(records["nodes"]),
        "dim_parameter_tag": lambda: build_workload_tags(get_parsed_params()),
        "bridge_workload_tag": lambda: build_workload_tags(get_parsed_params()),
        "untagged_parameters": lambda: untagged_parameters(get_parsed_params()),
    }

    def build_table(name: str) -> DataFrame:
        if name in SEED_ROWS:
            return build_seed_dimension(spark, name)
        if name in unique_builders:
            return WAREHOUSE_TABLES[name].conform(unique_builders[name]())
        return WAREHOUSE_TABLES[name].conform(builders_needing_dedup[name]()).distinct()

    return LazyMapping(
        [*SEED_ROWS, *unique_builders, *builders_needing_dedup], build_table
    )
