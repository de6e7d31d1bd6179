"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null join key, shared only by rows with the same id and text, which every operator treats identically.
ROW_KEY = ["id_key", "text_key"]


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), r"[\x20\x09-\x0D]+"), "")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, as split by ``words``."""
    return F.size(words(text)).cast("long")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns used to join results back to documents, even with null or duplicate ids."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    text_key = F.xxhash64(F.isnull("doc_id"), null_to_empty("text"))
    return [id_key.alias(ROW_KEY[0]), text_key.alias(ROW_KEY[1])]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``ROW_KEY``, ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        *row_key(), F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
