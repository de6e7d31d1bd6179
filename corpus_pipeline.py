"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data folder, and processes the full output of the
previous stage. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import word_count
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.queries import (
    MIN_QUALITY_SCORE,
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    quality_score,
    training_pieces,
)
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.tables import read_table, write_staging_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by their compression classifier score. Null and empty texts are scored like any other."""
    return docs.filter(quality_score(spark, docs, sf_dir) >= MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates at 80% similarity, keeping the document with the smallest id in each cluster.

    Documents with no words or no id are retained.
    """
    return drop_near_duplicates(docs, percent=80, width=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring, recompute ``n_chars``, and drop documents left empty."""
    deduplicated = remove_repeated_passages(docs, 200, keep_empty=False)
    return deduplicated.withColumns(
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their original id."""
    return mix_sources(docs, word_count("text"), **MIX_CONFIG)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk with its token ids, sequence and offset."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in the shared folder and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = write_staging_table(stage_fn(spark, docs, sf_dir), name)
    return docs
