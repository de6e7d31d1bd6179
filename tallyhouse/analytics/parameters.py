"""Task parameter analyses: frequent combinations and their effect on runtime and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.capacity import get_jobs_with_runtime
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.parameters import extract_log_values, members
from tallyhouse.lazy import Tables
from tallyhouse.operators.itemsets import frequent_itemsets


def compute_elasticity(records: Tables, min_jobs: int = 30) -> DataFrame:
    """Compute the log-log slopes of runtime and cost, and the runtime correlation, per solver and numeric parameter."""
    tasks = records["tasks"].select(
        "task_id",
        "solver_type",
        extract_log_values(members("parameters_json")).alias("numbers"),
    )
    correlation = "try_divide(covar_pop(log_minutes, log_value), stddev_pop(log_minutes) * stddev_pop(log_value))"
    return (
        get_jobs_with_runtime(records["jobs"].filter("total_cost > 0"))
        .selectExpr(
            "task_id", "ln(minutes) AS log_minutes", "ln(total_cost) AS log_cost"
        )
        .join(tasks, "task_id")
        .selectExpr("solver_type", "log_minutes", "log_cost", "inline_outer(numbers)")
        .groupBy("solver_type", "tag_key")
        .agg(
            F.expr("count(log_value) AS job_count"),
            F.expr("regr_slope(log_minutes, log_value) AS runtime_slope"),
            F.expr("regr_slope(log_cost, log_value) AS cost_slope"),
            F.expr(
                f"if(min(log_minutes) < max(log_minutes), {correlation}, NULL) AS runtime_correlation"
            ),
            F.expr("min(log_value) < max(log_value) AS varies"),
        )
        .filter(f"varies AND job_count >= {min_jobs}")
        .drop("varies")
    )


def find_frequent_itemsets(
    tasks: DataFrame, min_percent: int = 1, min_tasks: int = 5
) -> DataFrame:
    """Find tag sets that meet the minimum support, with their support, mean cost and task failure rate."""
    task_count = tasks.count()
    tag_items = F.transform(
        members("parameters_json"),
        lambda tag: F.concat(tag.tag_key, F.lit("="), tag.tag_value),
    )
    baskets = (
        tasks.groupBy("parameters_json")
        .agg(
            F.expr("count(*) AS task_count"),
            F.expr("sum(total_cost) AS cost"),
            F.expr("count_if(status_code = 'failed') AS failed"),
        )
        .withColumn("items", F.array_compact(tag_items))
    )
    min_support_count = max(min_tasks, -(-task_count * min_percent // 100))
    return frequent_itemsets(
        baskets, "task_count", min_support_count, ["cost", "failed"]
    ).select(
        F.expr("array_join(itemset, ' & ') AS tag_set"),
        F.expr("size(itemset) AS set_size"),
        "task_count",
        safe_divide("task_count", F.lit(task_count)).alias("support"),
        safe_divide("cost", "task_count").alias("avg_total_cost"),
        safe_divide("failed", "task_count").alias("failed_share"),
    )
