"""Column expressions for identifying and classifying task configurations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import tuple_digest

CONFIGURATION_COLUMNS = ("solver_type", "docker_image", "parameters_json")


def workload_nk(parameters_col: str = "parameters_json") -> Column:
    """Return a workload's warehouse natural key: the hex MD5 of solver|image|parameters, null if any part is null."""
    return F.expr(f"md5(concat(solver_type, '|', docker_image, '|', {parameters_col}))")


def configuration_id() -> Column:
    """Return a compact hash key for the exact solver, image and parameters, which can be kilobytes long."""
    return tuple_digest(*CONFIGURATION_COLUMNS)


def cost_band(column: str) -> Column:
    """Bucket a cost into 'low' (below 50), 'medium' (below 150) or 'high' (otherwise)."""
    return F.expr(
        f"CASE WHEN {column} < 50 THEN 'low' WHEN {column} < 150 THEN 'medium' ELSE 'high' END"
    )
