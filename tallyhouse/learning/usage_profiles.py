"""Cluster jobs by CPU, GPU and memory usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.lazy import map_concurrently
from tallyhouse.model.feeds import USAGE_COLUMNS
from tallyhouse.session import materialize

_MEANS = tuple(f"avg_{column}" for column in USAGE_COLUMNS)

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_STARTS = 5


def cluster_jobs(metrics: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Compute each job's mean usage and assign a ``cluster_id`` using k-means on the standardised means."""
    jobs = materialize(
        metrics.groupBy("job_id").agg(
            F.expr("count(*) AS sample_count"),
            *(
                F.expr(f"double(sum({column}) / count(*)) AS avg_{column}")
                for column in USAGE_COLUMNS
            ),
        )
    )
    stats = jobs.selectExpr(
        *(f"struct(avg({column}), stddev_pop({column}))" for column in _MEANS)
    ).first()
    if stats[0][0] is None:
        return jobs.selectExpr("*", "0 AS cluster_id")
    standardised = [
        (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
        for column, (mean, stddev) in zip(_MEANS, stats)
    ]
    features_df = jobs.withColumn("features", array_to_vector(F.array(*standardised)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
        ).fit(features_df)

    models = map_concurrently(metrics.sparkSession, range(_STARTS), fit_kmeans).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def cluster_centres(clustered_jobs: DataFrame) -> DataFrame:
    """Return each cluster's job count and centroid in the original units (percent and gigabytes)."""
    return clustered_jobs.groupBy("cluster_id").agg(
        F.expr("count(*) AS job_count"),
        *(F.expr(f"avg({column}) AS {column}") for column in _MEANS),
    )
