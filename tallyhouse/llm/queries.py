"""Queries that run this package's operators with production settings on full tables in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    html_extraction,
    mixing,
    near_duplicates,
    packing,
    repeated_passages,
    top_k_search,
    warc,
)
from tallyhouse.llm.columns import word_count
from tallyhouse.llm.quality_classifier import fit_classifier
from tallyhouse.llm.quality_rules import evaluate_quality_by_host
from tallyhouse.llm.tables import read_table, write_staging_table, get_tokenizer_path
from tallyhouse.llm.token_counts import UnigramVocabulary, count_tokens
from tallyhouse.session import new_workspace_path
from tallyhouse.sources.data_folder import EXPORT_TIME

SEQUENCE_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_rate": 2}


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for training sequences, each with a token id checksum ``ids_crc32``."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    pieces = packing.tokenize_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, end_id=1, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_score(spark: SparkSession, documents: DataFrame, data_dir: str) -> Column:
    """Fit a classifier on the folder's labels, excluding the holdout set, and return its score for ``text``."""
    return fit_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    ).score("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, using its source as the host."""
    return evaluate_quality_by_host(read_table(spark, data_dir, "documents"), "source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by integer inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k_search.quantise("embedding", 256).alias("vector")
    )
    return top_k_search.top_k_by_inner_product(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good with the compression classifier."""
    documents = read_table(spark, data_dir, "documents")
    score = quality_score(spark, documents, data_dir)
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 200-byte substrings repeated in the corpus, and hash the rest."""
    passages = repeated_passages.find_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 200
    )
    return passages.select(
        "document.doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeated_passages.concat_retained_bytes("kept"), 256).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with at least 85% five-word shingle similarity."""
    components = near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), percent=85, width=5
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its source's target."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = write_staging_table(
        documents.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    return mixing.sample_copy_counts(doc_sizes, F.col("size"), **MIX_CONFIG).selectExpr(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        "copies * document.size AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read them back and return one row per record."""
    archive_dir = new_workspace_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        EXPORT_TIME,
        min_revisit_bytes=100,
    )
    resolved = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir),
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    )
    return resolved.drop("url")
