"""Predict job runtime and failure probability.

Each model is trained on jobs that finished before the cutoff, saved, and reloaded to score the remaining jobs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.capacity import get_jobs_with_runtime
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.lazy import Tables
from tallyhouse.learning.evaluation import report_quality
from tallyhouse.learning.job_model import (
    BINOMIAL,
    GAUSSIAN,
    ModelFamily,
    JobModel,
    build_job_features,
)
from tallyhouse.session import materialize

_JOB_COLUMNS = ("job_ref", "task_id", "node_id", "finished_at")


def predict_runtime(tables: Tables, cutoff: datetime, output_dir: str) -> DataFrame:
    """Return actual and predicted minutes for held-out completed jobs. The baseline is the mean training log runtime."""
    jobs = get_jobs_with_runtime(tables["jobs"]).selectExpr(
        *_JOB_COLUMNS, "minutes", "ln(minutes) AS label"
    )
    train_df, test_df = _train_test_split(build_job_features(jobs, tables), cutoff)
    predictions = _train_and_score(GAUSSIAN, train_df, test_df, output_dir)
    errors = predictions.withColumn(
        "usual", train_df.selectExpr("avg(label)").scalar()
    ).selectExpr(
        "sqrt(avg(pow(label - expected, 2))) AS model",
        "sqrt(avg(pow(label - usual, 2))) AS baseline",
        "count(*) AS held_out_rows",
    )
    report_quality("log_rmse", errors, output_dir)
    return predictions.selectExpr(
        "job_ref", "minutes AS actual_minutes", "exp(expected) AS predicted_minutes"
    )


def predict_failure(tables: Tables, cutoff: datetime, output_dir: str) -> DataFrame:
    """Return the actual outcome and failure probability for held-out finished jobs. The baseline is a constant."""
    finished_jobs = tables["jobs"].filter(
        "status_code IN ('completed', 'failed') AND finished_at IS NOT NULL"
    )
    jobs = finished_jobs.selectExpr(
        *_JOB_COLUMNS, "double(status_code = 'failed') AS label"
    )
    predictions = _train_and_score(
        BINOMIAL,
        *_train_test_split(build_job_features(jobs, tables), cutoff),
        output_dir,
    )
    auc = F.lit(_area_under_roc(predictions.filter("expected IS NOT NULL"))).alias(
        "model"
    )
    report_quality(
        "auc",
        predictions.agg(
            auc, F.expr("0.5 AS baseline"), F.expr("count(*) AS held_out_rows")
        ),
        output_dir,
    )
    return predictions.selectExpr(
        "job_ref", "label = 1 AS failed", "expected AS failure_probability"
    )


def _train_test_split(jobs: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    flagged_jobs = materialize(
        jobs.withColumn("trains", F.col("finished_at") < timestamp_literal(cutoff))
    )
    return flagged_jobs.filter("trains"), flagged_jobs.filter("NOT trains")


def _train_and_score(
    family: ModelFamily, train_df: DataFrame, test_df: DataFrame, output_dir: str
) -> DataFrame:
    """Train and save a model, then score ``test_df``. The ``expected`` column is null if ``train_df`` is empty."""
    if train_df.isEmpty():
        return test_df.selectExpr("*", "double(NULL) AS expected")
    model_dir = f"{output_dir}/model"
    JobModel.fit(family, train_df).save(model_dir)
    loaded_model = JobModel.load(train_df.sparkSession, family, model_dir)
    return materialize(loaded_model.score(test_df).drop("terms", "numbers"))


def _area_under_roc(predictions: DataFrame) -> float | None:
    return (
        None
        if predictions.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="expected").evaluate(
            predictions
        )
    )
