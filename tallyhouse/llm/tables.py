"""Helpers for reading corpus tables and writing staging tables to the shared workspace."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_workspace_path, configure_session

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def write_staging_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared workspace as Parquet and read it back.

    The table survives executor loss and, unlike a checkpoint, supports column pruning. Upstream shuffle
    files are no longer needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Keep row groups small to limit memory: writers buffer a whole row group, and readers a batch of wide rows.
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
