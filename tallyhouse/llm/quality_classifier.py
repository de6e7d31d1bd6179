"""A text quality classifier based on which of two zstandard dictionaries compresses a text better."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import null_to_empty
from tallyhouse.session import materialize

_COMPRESSION_LEVEL = 3
# Long texts mostly compress against their own content. Chunking keeps the trained dictionary relevant.
_CHUNK_BYTES = 512
_NUM_FOLDS = 5
# Margins of short texts are noisy, so each is smoothed towards the typical margin, weighted as this many bytes.
_PRIOR_BYTES = 100
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    """Serialized compression dictionaries for good and bad text."""

    good: bytes
    bad: bytes

    def compare(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return one row per text: bytes saved by the good dictionary over the bad one, text size in bytes, and
        the 90th percentile of its chunks' *margins* (bytes saved / size). All are 0 for an empty text.
        """
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.good, self.bad)
        )

        def compute_stats(text: bytes) -> tuple[int, int, float]:
            chunk_stats = [
                (len(compress_bad(chunk)) - len(compress_good(chunk)), len(chunk))
                for chunk in _chunks(text)
            ]
            margins = sorted(
                bytes_saved / size for bytes_saved, size in chunk_stats
            ) or [0]
            return (
                sum(bytes_saved for bytes_saved, _ in chunk_stats),
                len(text),
                margins[len(margins) * 9 // 10],
            )

        return np.array([compute_stats(text) for text in texts], float).reshape(-1, 3)


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the logistic regression coefficients (``curve``) that map margins to a probability.

    The features are the whole-text margin and the 90th-percentile chunk margin. Neither dictionary saves
    bytes on repetition, so the latter distinguishes good text with repeated lines from pure repetition.
    """

    dictionaries: CompressionDictionaries
    typical_margin: float
    curve: tuple[float, float, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good. Null text is scored as an empty string."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            compression_stats = self.dictionaries.compare(
                value.as_py() for value in texts
            )
            return pa.array(
                _sigmoid(
                    _build_logistic_features(compression_stats, self.typical_margin)
                    @ self.curve
                )
            )

        return F.arrow_udf(predict_proba, "double")(null_to_empty(text).cast("binary"))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 16 << 20,
    dictionary_bytes: int = 512 << 10,
) -> CompressionClassifier:
    """Fit on the ``text`` of the documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 in ``labels``.

    For each class, a hash-based sample of at most ``sample_rows`` whole texts, totalling at most
    ``sample_bytes``, is collected to the driver. The logistic regression is fitted on out-of-fold margins,
    with the classes reweighted to their proportions among all labelled documents.

    Rows with a null id or any other label are excluded, duplicate rows count once, a document with both
    labels counts in both classes, and other columns are ignored. If either class has no text, every
    score is the smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    texts = documents.select(
        "doc_id", null_to_empty("text").cast("binary").alias("text")
    )
    texts = texts.selectExpr(
        "*", "xxhash64(doc_id, text) AS draw", "length(text) AS size"
    )
    valid_labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    labelled_docs = materialize(
        texts.drop("text").join(valid_labels, "doc_id").distinct()
    )
    class_counts = dict(labelled_docs.groupBy("quality").count().collect())

    class_hashes = [
        _sample_within_budget(
            labelled_docs.filter(F.col("quality") == label), sample_rows, sample_bytes
        )
        for label in (1, 0)
    ]
    sample_keys = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(class_hashes[0] + class_hashes[1], pa.int64())})
    )
    text_by_hash = dict(
        texts.join(F.broadcast(sample_keys), "draw", "left_semi")
        .select("draw", "text")
        .distinct()
        .collect()
    )
    good_texts, bad_texts = (
        [bytes(text_by_hash[doc_hash]) for doc_hash in hashes]
        for hashes in class_hashes
    )

    good_fraction = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
    if not any(good_texts) or not any(bad_texts):
        log_odds = float(np.log(good_fraction / (1 - good_fraction)))
        return CompressionClassifier(
            CompressionDictionaries(b"", b""), 1.0, (0.0, 0.0, log_odds)
        )
    compression_stats = _compare_held_out(good_texts, bad_texts, dictionary_bytes)
    typical_margin = (
        float(
            np.median(
                np.abs(compression_stats[:, 0]) / np.maximum(compression_stats[:, 1], 1)
            )
        )
        or 1.0
    )
    coefficients = _fit_logistic(
        _build_logistic_features(compression_stats, typical_margin),
        len(good_texts),
        good_fraction,
    )
    return CompressionClassifier(
        build_dictionaries(good_texts, bad_texts, dictionary_bytes),
        typical_margin,
        coefficients,
    )


def _sample_within_budget(
    labelled_docs: DataFrame, max_rows: int, byte_budget: int
) -> list[int]:
    """Return the lowest ``max_rows`` document hashes in order, omitting texts that exceed the remaining budget."""
    sampled_hashes = []
    for doc_hash, size in (
        labelled_docs.select("draw", "size").orderBy("draw").limit(max_rows).collect()
    ):
        if size <= byte_budget:
            sampled_hashes.append(doc_hash)
            byte_budget -= size
    return sampled_hashes


def _chunks(text: bytes) -> Iterator[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return (
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    )


def build_dictionaries(
    good_texts: list[bytes], bad_texts: list[bytes], dictionary_bytes: int
) -> CompressionDictionaries:
    """Train one dictionary per class. If either class has too little text, both fall back to raw content."""
    samples = [
        [chunk for text in dict.fromkeys(texts) for chunk in _chunks(text)]
        for texts in (good_texts, bad_texts)
    ]
    try:
        trained = [
            zstandard.train_dictionary(
                dictionary_bytes,
                chunks,
                k=200,
                d=8,
                split_point=1.0,
                level=_COMPRESSION_LEVEL,
            )
            for chunks in samples
        ]
    except zstandard.ZstdError:
        return CompressionDictionaries(
            *(b"".join(chunks)[-dictionary_bytes:] for chunks in samples)
        )
    return CompressionDictionaries(*(dictionary.as_bytes() for dictionary in trained))


def _compare_held_out(
    good_texts: list[bytes], bad_texts: list[bytes], dictionary_bytes: int
) -> np.ndarray:
    """Compute out-of-fold compression stats, good texts first. Duplicates share a fold to prevent leakage."""
    texts = good_texts + bad_texts
    folds = np.array([zlib.crc32(text) % _NUM_FOLDS for text in texts])
    compression_stats = np.zeros((len(texts), 3))
    for fold in np.unique(folds):
        train_texts = (
            [text for text in class_texts if zlib.crc32(text) % _NUM_FOLDS != fold]
            for class_texts in (good_texts, bad_texts)
        )
        held_out = np.flatnonzero(folds == fold)
        compression_stats[held_out] = build_dictionaries(
            *train_texts, dictionary_bytes
        ).compare(texts[row] for row in held_out)
    return compression_stats


def _build_logistic_features(
    compression_stats: np.ndarray, typical_margin: float
) -> np.ndarray:
    bytes_saved, size, p90_margin = compression_stats.T
    smoothed_margin = (bytes_saved + _PRIOR_BYTES * typical_margin) / (
        size + _PRIOR_BYTES
    )
    return np.column_stack(
        [
            *np.arcsinh(np.array([smoothed_margin, p90_margin]) / typical_margin),
            np.ones(len(compression_stats)),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    features: np.ndarray, num_good: int, good_fraction: float
) -> tuple[float, ...]:
    """Fit the coefficients with Newton's method. A small ridge penalty keeps them finite for separable classes."""
    class_counts = np.array([num_good, len(features) - num_good])
    labels = np.repeat([1, 0], class_counts)
    weights = np.repeat(
        [good_fraction, 1 - good_fraction] / class_counts * len(features), class_counts
    )
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (weights * predicted * (1 - predicted))[:, None]
        ) + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (labels - predicted))
            - _RIDGE_PENALTY * coefficients,
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
