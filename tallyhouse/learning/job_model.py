"""A generalised linear model that predicts a job's outcome from features known before it runs.

MLlib fits the coefficients shared by all nodes: solver, image, GPU model, tags, and log-transformed
numeric parameters and node capacities. Terms and parameters use feature hashing, so all of them
contribute regardless of cardinality. There are too many nodes for a coefficient vector, so per-node
effects are estimated by aggregating residuals and stored in a table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parameters import extract_log_values, members
from tallyhouse.lazy import Tables, run_concurrently
from tallyhouse.session import materialize

_TERM_HASH_BUCKETS = 1 << 14
_NUMERIC_HASH_BUCKETS = 64
# Without standardisation, regularisation shrinks rare terms towards zero and barely affects common ones.
_ESTIMATOR_PARAMS = {
    "regParam": 0.003,
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-4,
}
_NODE_CAPACITY_FEATURES = ("cpu_cores", "ram_gb", "gpu_vram_gb")

# Clip the linear predictor so predictions stay finite for jobs far outside the training distribution.
_LINK_LIMIT = 30


@dataclass(frozen=True)
class ModelFamily:
    """An MLlib estimator, its linear predictor (``link``), and SQL expressions for the ``mean`` and ``variance``.

    ``node_prior`` controls shrinkage: a node with this total observation weight gets half of its raw effect.
    """

    estimator: type[Estimator]
    link: Callable[[], Column]
    mean: str
    variance: str
    node_prior: float


GAUSSIAN = ModelFamily(
    LinearRegression,
    lambda: F.col("prediction"),
    mean="link",
    variance="1",
    node_prior=5.0,
)
BINOMIAL = ModelFamily(
    LogisticRegression,
    lambda: vector_to_array(F.col("rawPrediction"))[1],
    mean="1 / (1 + exp(-link))",
    variance="mean * (1 - mean)",
    node_prior=2.0,
)


def build_job_features(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Join model features onto ``jobs`` by ``task_id`` and ``node_id``, dropping jobs with no matching task."""
    tasks = (
        tables["tasks"]
        .withColumn("members", members("parameters_json"))
        .select(
            "task_id",
            F.map_from_entries(extract_log_values("members")).alias("numbers"),
            F.expr(
                """concat(array('solver ' || solver_type, 'image ' || docker_image), coalesce(flatten(transform(
                       members, m -> array('has ' || m.tag_key, 'tag ' || m.tag_key || '=' || md5(m.tag_value))
                   )), array())) AS terms"""
            ),
        )
    )
    nodes = tables["nodes"].selectExpr(
        "node_id",
        "'gpu ' || coalesce(gpu_model, '') AS hardware",
        *_NODE_CAPACITY_FEATURES,
    )
    # Force a sort-merge join to prevent a broadcast: the terms are far larger than Spark's file-based estimate.
    return (
        jobs.join(tasks.hint("merge"), "task_id")
        .join(nodes, "node_id", "left")
        .withColumns(
            {
                "terms": F.expr(
                    "array_compact(array_append(terms, coalesce(hardware, 'no node')))"
                ),
                **{
                    column: F.expr(f"zeroifnull(ln({column}))")
                    for column in _NODE_CAPACITY_FEATURES
                },
            }
        )
        .drop("hardware")
    )


@dataclass(frozen=True)
class JobModel:
    """A fitted model consisting of the ``shared`` MLlib pipeline and the ``node_effects`` table."""

    family: ModelFamily
    shared: PipelineModel
    node_effects: DataFrame

    @classmethod
    def fit(cls, family: ModelFamily, train_df: DataFrame) -> JobModel:
        """Fit on the output of ``build_job_features``, which must be non-empty and have a ``label`` column."""
        feature_stages = [
            HashingTF(
                inputCol="terms",
                outputCol="term_flags",
                numFeatures=_TERM_HASH_BUCKETS,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["term_flags", "number_sums", *_NODE_CAPACITY_FEATURES],
                outputCol="features",
            ),
        ]
        # Fitting makes several passes, so materialize the feature vectors to avoid recomputing them.
        vectors = PipelineModel(feature_stages).transform(
            _add_hashed_numeric_features(train_df)
        )
        vectors = materialize(
            vectors.select("features", "label", "node_id").withMetadata("features", {})
        )
        regression = family.estimator(**_ESTIMATOR_PARAMS).fit(vectors)
        predictions = regression.transform(
            vectors.filter("node_id IS NOT NULL")
        ).withColumn("link", family.link())
        effect_sql = f"sum(label - mean) / (sum({family.variance}) + {family.node_prior}) AS node_effect"
        node_effects = (
            predictions.selectExpr("*", f"{family.mean} AS mean")
            .groupBy("node_id")
            .agg(F.expr(effect_sql))
        )
        return cls(family, PipelineModel([*feature_stages, regression]), node_effects)

    @classmethod
    def load(cls, spark: SparkSession, family: ModelFamily, model_dir: str) -> JobModel:
        """Load a model written by ``save``."""
        return cls(
            family,
            PipelineModel.load(f"{model_dir}/shared"),
            spark.read.parquet(f"{model_dir}/node_effects"),
        )

    def save(self, model_dir: str) -> None:
        """Write the pipeline and node effects to a new directory."""
        run_concurrently(
            self.node_effects.sparkSession,
            lambda: self.shared.save(f"{model_dir}/shared"),
            lambda: self.node_effects.write.parquet(f"{model_dir}/node_effects"),
        )

    def score(self, jobs: DataFrame) -> DataFrame:
        """Add the prediction column ``expected`` to ``build_job_features`` output. Unseen nodes get a zero effect."""
        link_sql = f"greatest(least(shared_link + zeroifnull(node_effect), {_LINK_LIMIT}), -{_LINK_LIMIT}) AS link"
        predictions = self.shared.transform(
            _add_hashed_numeric_features(jobs)
        ).withColumn("shared_link", self.family.link())
        with_link = predictions.join(self.node_effects, "node_id", "left").selectExpr(
            "*", link_sql
        )
        return with_link.selectExpr(*jobs.columns, f"{self.family.mean} AS expected")


def _add_hashed_numeric_features(jobs: DataFrame) -> DataFrame:
    """Add each numeric parameter's log value to two hash buckets, so distinct keys rarely collide in both."""
    bucket_hits_sql = " + ".join(
        f"int(pmod(hash(number.key, {seed}), {_NUMERIC_HASH_BUCKETS}) = slot)"
        for seed in (1, 2)
    )
    sums_sql = f"""aggregate(map_entries(coalesce(numbers, map())), array_repeat(0D, {_NUMERIC_HASH_BUCKETS}),
                         (sums, number) -> transform(sums, (total, slot) -> total + number.value * ({bucket_hits_sql})))"""
    return jobs.withColumn("number_sums", array_to_vector(F.expr(sums_sql)))
