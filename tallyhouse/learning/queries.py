"""Entry points that train each model on a data directory or a published store.

Models, cluster centres and quality reports are saved under ``output_dir``, or in a new workspace by default.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.networks import get_trades
from tallyhouse.functions.times import timestamp_literal, utc_midnight
from tallyhouse.learning.demand import forecast_demand, compute_forecast_errors
from tallyhouse.learning.evaluation import report_quality
from tallyhouse.learning.job_outcomes import predict_failure, predict_runtime
from tallyhouse.learning.recommendations import build_provider_recommendations
from tallyhouse.learning.usage_profiles import cluster_centres, cluster_jobs
from tallyhouse.session import materialize, new_workspace_path
from tallyhouse.sources.layer import save_table
from tallyhouse.store.load import read_store

# By default, hold out the last month of the export, or the last two weeks for the forecast.
TRAINING_CUTOFF = utc_midnight(2026, 1, 1)
FORECAST_START = date(2026, 1, 18)


def predict_job_runtime(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict a job's runtime from its solver, parameters and node, for quotes and scheduling."""
    return predict_runtime(
        read_store(spark, data_dir),
        cutoff,
        output_dir or new_workspace_path(spark, "runtime-model"),
    )


def predict_job_failure(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a job fails on its node, using features known before it runs."""
    return predict_failure(
        read_store(spark, data_dir),
        cutoff,
        output_dir or new_workspace_path(spark, "failure-model"),
    )


def cluster_usage_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster jobs into four resource usage profiles to help match workloads to hardware."""
    clustered_jobs = cluster_jobs(read_store(spark, data_dir)["metrics"])
    save_table("cluster_centres", cluster_centres(clustered_jobs), output_dir)
    return clustered_jobs


def forecast_solver_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each solver's daily task count over a two-week horizon."""
    forecast = materialize(
        forecast_demand(read_store(spark, data_dir)["tasks"], first_day)
    )
    report_quality("absolute_error", compute_forecast_errors(forecast), output_dir)
    return forecast.drop("baseline_tasks")


def recommend_providers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend up to five providers that each buyer has not used yet, based on trade history."""
    trades = get_trades(read_store(spark, data_dir))
    is_train = F.col("created_at") < timestamp_literal(cutoff)
    recommendations = build_provider_recommendations(trades.filter(is_train))
    report_quality("hits", recommendations.hits(trades.filter(~is_train)), output_dir)
    return recommendations.learned
