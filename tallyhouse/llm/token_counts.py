"""Count tokens under a unigram model without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a word, ordered by end position. A Viterbi pass
over the matches tracks only the best score and its token count at each position.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import WordCache, lengths_to_offsets, slice_batches
from tallyhouse.llm.columns import null_to_empty

WORD_BOUNDARY_MARKER = "▁"

# Unigram tokenizers score an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Scores by piece. Unknown characters count as one token per byte with byte fallback, otherwise one per run."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load a SentencePiece model's pieces and scores as a unigram vocabulary, regardless of its model type."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


class ViterbiCounter:
    """Counts the tokens in a word's highest-scoring segmentation."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback

    def count(self, word: str) -> int:
        """Return the token count of ``word``. Ties go to the longest final piece, as in unigram tokenizers."""
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_matches(word)], key=lambda match: match[0]
            )
        # Both lists are indexed by a piece's end position; index -1 represents the start of the word.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown_end = None
        for end, (length, score, num_tokens) in matches:
            score += scores[end - length]
            if score > scores[end]:
                if num_tokens is None:
                    num_tokens = int(last_unknown_end != end - 1)
                    last_unknown_end = end
                scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[len(word) - 1]

    def _unknown_matches(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        for end, character in enumerate(word):
            if character not in self._alphabet:
                yield end, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else None,
                )


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Count the tokens in each row's full ``text``, returning ``doc_id`` and ``n_tokens``.

    Spaces become word boundary markers, and a leading marker is added if missing. Each marker starts a word
    that is segmented independently. Any other normalisation is up to the caller. Null or empty text has zero
    tokens. Every input row produces a result, even with a null or duplicate id. Other columns are ignored.
    """
    vocab_bc = documents.sparkSession.sparkContext.broadcast(
        (dict(vocabulary.scores), vocabulary.byte_fallback)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = ViterbiCounter(UnigramVocabulary(*vocab_bc.value))
        cache = WordCache(
            lambda words: [
                counter.count(WORD_BOUNDARY_MARKER + word) for word in words
            ],
            pa.int64(),
        )
        for batch in slice_batches(batches, "text"):
            texts = pc.replace_substring(batch["text"], WORD_BOUNDARY_MARKER, " ")
            words = pc.split_pattern(texts, " ")
            prefix_sums = lengths_to_offsets(cache.values(words.values).to_numpy())
            offsets = words.offsets.to_numpy()
            # Skip the empty first element that splitting produces for empty text or a leading space.
            skip_first = pc.equal(pc.list_element(words, 0), "").to_numpy(
                zero_copy_only=False
            )
            counts = prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1] + skip_first]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counts.astype(np.int64)}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(count_partition_tokens, "doc_id long, n_tokens long")
