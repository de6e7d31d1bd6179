"""Report entry points, run against a published warehouse or one derived from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import finance, providers, workloads
from tallyhouse.store.load import read_store
from tallyhouse.warehouse.load import read_warehouse


def report_solver_family_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and monthly task counts, job counts and cost per solver family."""
    return workloads.solver_family_cost(read_warehouse(spark, data_dir))


def report_workload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runtime and resource usage per workload and validation outcome."""
    return workloads.workload_outcomes(read_warehouse(spark, data_dir))


def report_parameter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost and runtime per workload parameter, relative to the overall average."""
    return workloads.parameter_impact(read_warehouse(spark, data_dir))


def report_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and estimated costs. Reads from the store because it needs task-level rows."""
    return workloads.estimate_accuracy(read_store(spark, data_dir)["tasks"])


def report_provider_tier_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by total job value within each node tier."""
    return providers.provider_tier_value(read_warehouse(spark, data_dir))


def report_hardware_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job totals for every combination of month, solver family, GPU family and price band."""
    return providers.hardware_cube(read_warehouse(spark, data_dir))


def report_provider_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's monthly job value, payouts and unsettled balance."""
    return providers.provider_settlement(read_warehouse(spark, data_dir))


def report_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer charges and provider payouts over time."""
    return finance.cash_flow(read_warehouse(spark, data_dir))


def report_organization_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly spend per organization, by both historical and current membership."""
    return finance.organization_spend(read_warehouse(spark, data_dir))
