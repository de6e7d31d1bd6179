"""Test that models outperform their baselines on held-out data and handle edge cases and missing training data."""

import json
from collections import ChainMap
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.learning import queries
from tallyhouse.learning.demand import forecast_demand
from tallyhouse.learning.job_outcomes import predict_failure, predict_runtime
from tallyhouse.learning.recommendations import build_provider_recommendations
from tallyhouse.learning.usage_profiles import cluster_jobs
from tallyhouse.model.store import RECORDS
from tallyhouse.sources.data_folder import read_records
from tests.support import (
    parse_utc_timestamp,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)

BUYER_PROVIDER_PAIRS_SQL = """SELECT DISTINCT user_id AS buyer, provider_user_id AS provider, j.created_at < '2026-01-01' AS trains
            FROM oltp_jobs j JOIN oltp_tasks USING (task_id) JOIN oltp_nodes USING (node_id) WHERE buyer <> provider"""


def quality(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def test_runtime_model(spark, large_dir, tmp_path):
    predictions = queries.predict_job_runtime(
        spark, large_dir, output_dir=str(tmp_path)
    ).toPandas()
    ((mean_log_minutes, holdout_count),) = (
        connect_duckdb(large_dir)
        .execute(
            """SELECT avg(ln(epoch(finished_at - started_at) / 60)) FILTER (finished_at < '2026-01-01'),
                  count(*) FILTER (finished_at >= '2026-01-01')
           FROM oltp_jobs WHERE status_code = 'completed' AND finished_at > started_at"""
        )
        .fetchall()
    )
    y_true = np.log(predictions.actual_minutes)
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((y_true - y_pred) ** 2))
        for y_pred in (np.log(predictions.predicted_minutes), mean_log_minutes)
    )
    assert len(predictions) == holdout_count and model_rmse <= 0.6 * baseline_rmse
    assert quality(spark, tmp_path)[1:] == pytest.approx(
        (model_rmse, baseline_rmse, holdout_count)
    )


def test_failure_model(spark, large_dir, tmp_path):
    predictions = queries.predict_job_failure(
        spark, large_dir, output_dir=str(tmp_path)
    ).toPandas()
    failure_count = predictions.failed.sum()
    roc_auc = (
        predictions.failure_probability.rank()[predictions.failed].mean()
        - (failure_count + 1) / 2
    ) / (len(predictions) - failure_count)
    assert roc_auc >= 0.65
    assert (
        abs(predictions.failure_probability.mean() - predictions.failed.mean()) <= 0.05
    )
    assert quality(spark, tmp_path).model == pytest.approx(roc_auc, abs=0.01)


def test_runtime_model_learns_synthetic_relationship_and_scores_edge_cases(
    spark, tmp_path
):
    def make_job(job_number, task_id, node_id, day):
        minutes = (task_id + 1) * (3 if node_id == 1 else 1)
        timestamps = dict(
            started_at=parse_utc_timestamp(day),
            finished_at=parse_utc_timestamp(day) + timedelta(minutes=minutes),
        )
        return dict(
            job_ref=str(job_number),
            task_id=task_id,
            node_id=node_id,
            status_code="completed",
            **timestamps,
        )

    def make_task(task_id, solver, parameters):
        return dict(
            task_id=task_id,
            solver_type=solver,
            docker_image="i",
            parameters_json=parameters,
        )

    tasks = [make_task(n, "s", json.dumps({"it's size": n + 1})) for n in range(20)] + [
        make_task(20, "unseen", "{")
    ]
    training_jobs = [make_job(n, n % 20, n // 20 % 2, "2025-12-01") for n in range(400)]
    holdout_jobs = [
        make_job(400, 9, 0, "2026-01-02"),
        make_job(401, 9, 1, "2026-01-02"),
        make_job(402, 20, None, "2026-01-02"),
    ]
    rows_by_table = dict(
        tasks=tasks,
        jobs=training_jobs + holdout_jobs,
        nodes=[dict(node_id=n, cpu_cores=8) for n in (0, 1)],
    )
    records = {
        name: create_df(spark, RECORDS[name].schema, rows)
        for name, rows in rows_by_table.items()
    }
    fast_minutes, slow_minutes, edge_case_minutes = (
        row[2]
        for row in collect_sorted_rows(
            predict_runtime(records, parse_utc_timestamp("2026-01-01"), str(tmp_path))
        )
    )
    assert (fast_minutes, slow_minutes) == pytest.approx((10, 30), rel=0.05)
    assert 0 < edge_case_minutes < 60


def test_models_score_edge_cases_after_training_on_single_job(
    spark, awkward_dir, tmp_path
):
    records = read_records(spark, awkward_dir)
    completed_df = records["jobs"].where(
        "status_code = 'completed' AND finished_at > started_at"
    )
    ((first_finished_at,),) = collect_sorted_rows(
        completed_df.join(records["tasks"], "task_id").agg(F.min("finished_at"))
    )
    cutoff = first_finished_at + timedelta(microseconds=1)
    minutes = (
        predict_runtime(records, cutoff, f"{tmp_path}/runtime")
        .toPandas()
        .predicted_minutes
    )
    probabilities = (
        predict_failure(records, cutoff, f"{tmp_path}/failure")
        .toPandas()
        .failure_probability
    )
    assert len(minutes) > 1_000 and np.isfinite(minutes).all() and (minutes > 0).all()
    assert len(probabilities) > 1_000 and probabilities.between(0, 1).all()


def test_failure_model_has_no_leakage_from_status_retries_or_cost(
    spark, awkward_dir, tmp_path
):
    records = read_records(spark, awkward_dir)
    holdout_condition = "finished_at >= TIMESTAMP '2026-01-01 00:00:00Z'"
    modified_jobs_df = records["jobs"].withColumns(
        {
            "status_code": F.expr(
                f"if({holdout_condition} AND status_code = 'completed', 'failed', status_code)"
            ),
            "retry_count": F.expr(f"if({holdout_condition}, 9, retry_count)"),
            "total_cost": F.expr(f"if({holdout_condition}, NULL, total_cost)"),
        }
    )
    probabilities = [
        dict(
            collect_sorted_rows(
                predict_failure(
                    tables, queries.TRAINING_CUTOFF, f"{tmp_path}/{n}"
                ).drop("failed")
            )
        )
        for n, tables in enumerate(
            [records, ChainMap({"jobs": modified_jobs_df}, records)]
        )
    ]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-6)


@pytest.mark.parametrize(
    "query", [queries.predict_job_runtime, queries.predict_job_failure]
)
def test_predictions_are_null_without_training_data(spark, tiny_dir, query):
    assert {
        row[-1]
        for row in collect_sorted_rows(
            query(spark, tiny_dir, cutoff=parse_utc_timestamp("2000-01-01"))
        )
    } == {None}


def test_usage_clusters(spark, large_dir, tmp_path):
    jobs = queries.cluster_usage_profiles(
        spark, large_dir, output_dir=str(tmp_path)
    ).toPandas()
    features = jobs[["avg_cpu_usage", "avg_gpu_usage", "avg_memory_usage"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (
            scaled_features.to_numpy()[:, None]
            - scaled_features.groupby(jobs.cluster_id).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == jobs.cluster_id).mean() >= 0.99
    assert (
        squared_distances[jobs.index, jobs.cluster_id].sum()
        <= 0.2 * (scaled_features.to_numpy() ** 2).sum()
    )
    centres = np.array(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/cluster_centres"))
    )[:, 2:]
    assert centres == pytest.approx(features.groupby(jobs.cluster_id).mean().to_numpy())


def test_fewer_distinct_points_than_clusters(spark):
    metrics_df = spark.range(6).selectExpr(
        "id AS job_id", "id % 2 AS cpu_usage", "0.1 AS gpu_usage", "0 AS memory_usage"
    )
    assert (
        cluster_jobs(metrics_df)
        .select("avg_cpu_usage", "cluster_id")
        .distinct()
        .count()
        == 2
    )


def test_demand_forecast(spark, large_dir, tmp_path):
    forecast = queries.forecast_solver_demand(
        spark, large_dir, output_dir=str(tmp_path)
    ).toPandas()
    task_days_sql = "SELECT solver_type, created_at::date - DATE '2026-01-18' AS day FROM oltp_tasks"
    tasks = connect_duckdb(large_dir).sql(task_days_sql).df()
    mean_daily_tasks = (
        tasks[tasks.day < 0].solver_type.value_counts() / -tasks.day.min()
    )
    assert (
        len(forecast) == 14 * len(mean_daily_tasks)
        and forecast.actual_tasks.sum() == tasks.day.between(0, 13).sum()
    )
    model_error = (forecast.forecast_tasks - forecast.actual_tasks).abs().sum()
    baseline_error = (
        (forecast.solver_type.map(mean_daily_tasks) - forecast.actual_tasks).abs().sum()
    )
    assert model_error <= 0.7 * baseline_error
    assert quality(spark, tmp_path)[1:3] == pytest.approx((model_error, baseline_error))


def test_forecast_trained_on_single_day_ignores_tasks_after_cutoff(spark):
    tasks = (
        [("a", parse_utc_timestamp("2026-01-17 23:59"))] * 2
        + [("a", parse_utc_timestamp("2026-01-18"))] * 9
        + [("new", parse_utc_timestamp("2026-01-19"))]
    )
    forecast_df = forecast_demand(
        create_df(spark, "solver_type string, created_at timestamp", tasks),
        date(2026, 1, 18),
        2,
    )
    assert collect_sorted_rows(forecast_df) == [
        ("a", date(2026, 1, 18), 9, 2.0, 2.0),
        ("a", date(2026, 1, 19), 0, 2.0, 2.0),
    ]


def test_recommendations(spark, large_dir, tmp_path):
    connection = connect_duckdb(large_dir)
    interactions = collect_sorted_rows(connection.sql(BUYER_PROVIDER_PAIRS_SQL))
    training_pairs, holdout_pairs = (
        {row[:2] for row in interactions if row[2] is is_training}
        for is_training in (True, False)
    )
    popularity_baseline = connection.sql(
        f"""WITH known AS (FROM ({BUYER_PROVIDER_PAIRS_SQL}) WHERE trains)
            SELECT buyer, provider
            FROM (SELECT DISTINCT buyer FROM known)
            JOIN (SELECT provider, count(*) AS buyers FROM known GROUP BY ALL) ON true
            ANTI JOIN known USING (buyer, provider) WHERE buyer <> provider
            QUALIFY row_number() OVER (PARTITION BY buyer ORDER BY buyers DESC, provider) <= 5"""
    )
    rows = collect_sorted_rows(
        queries.recommend_providers(spark, large_dir, output_dir=str(tmp_path))
    )
    recommended_pairs = {(buyer, provider) for buyer, _, provider in rows}
    assert [row[:2] for row in rows] == sorted(
        {(buyer, rank) for buyer, _ in training_pairs for rank in range(1, 6)}
    )
    assert (
        len(recommended_pairs) == len(rows)
        and not recommended_pairs & training_pairs
        and all(buyer != provider for buyer, provider in recommended_pairs)
    )
    model_hits = len(recommended_pairs & holdout_pairs)
    baseline_hits = len(set(collect_sorted_rows(popularity_baseline)) & holdout_pairs)
    assert model_hits >= 1.5 * baseline_hits
    assert quality(spark, tmp_path)[1:3] == (model_hits, baseline_hits)


def test_recommendations_are_limited_to_available_candidates(spark):
    interactions_df = create_df(
        spark,
        "buyer_id bigint, provider_id bigint",
        [(1, 7), (1, 8), (1, 9), (7, 8), (2, 9)],
    )
    assert collect_sorted_rows(
        build_provider_recommendations(interactions_df).learned.drop("rank_number")
    ) == [(2, 7), (2, 8), (7, 9)]
