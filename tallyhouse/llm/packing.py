"""Best-fit packing: tokenize documents, split the long ones, and bin-pack the pieces into training sequences.

Only the histogram of piece lengths is collected to the driver, where ``packing_plan`` turns it into layouts.
Each piece is then assigned a slot based on its rank among pieces of the same length, in a single shuffle.
"""

from __future__ import annotations

import string
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    WordCache,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    slice_batches,
    split_words,
)
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.packing_plan import Layout, plan_layouts
from tallyhouse.llm.tables import get_shuffle_partitions, write_staging_table

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_ENDING_CACHE_SIZE = 1024
_SALTS_PER_PARTITION = 8


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids`` (little-endian
    uint32). ``by_word`` encodes each distinct word once per task, which is several times faster. It produces
    the same ids provided the tokenizer drops whitespace, splits on whitespace and between letters and
    punctuation, and has no added tokens that begin with a letter.

    A null or empty text produces only ``end_id``. Each row is treated as a separate document, even if its id
    is null or duplicated. Other columns are ignored.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordEncoder(tokenizer) if by_word else partial(_encode_texts, tokenizer)
        )
        for batch in slice_batches(batches, "text"):
            token_ids, offsets = encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    return documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).mapInArrow(tokenize, _PIECES_SCHEMA)


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    encoded_texts = [_encode(tokenizer, text) for text in texts.to_pylist()]
    return np.concatenate(encoded_texts), lengths_to_offsets(
        [len(token_ids) for token_ids in encoded_texts]
    )


class _WordEncoder:
    """Alternative to ``_encode_texts`` that encodes and caches individual words.

    Normalization and pre-tokenization cost more than the tokenizer's model. Their output is known in advance
    for a word of plain letters, so it goes directly to the model. Trailing punctuation is encoded separately.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = dict(_iter_normalized_letters(tokenizer))
        self._letters = frozenset(map(chr, self._spellings))
        self._encode_ending = lru_cache(_ENDING_CACHE_SIZE)(self._encode_in_full)
        self._cache = WordCache(partial(map, self._encode_word), pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_words(texts)
        token_bytes, byte_offsets = flatten_bytes(self._cache.values(words))
        return (
            token_bytes.view(_TOKEN_ID_DTYPE),
            byte_offsets[word_offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_word(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if not stem or not self._letters.issuperset(stem):
            return self._encode_in_full(word)
        token_ids = [
            token.id for token in self._model.tokenize(stem.translate(self._spellings))
        ]
        return struct.pack(f"<{len(token_ids)}I", *token_ids) + self._encode_ending(
            word[len(stem) :]
        )

    def _encode_in_full(self, word: str) -> bytes:
        return _encode(self._tokenizer, word).tobytes()


def _iter_normalized_letters(tokenizer: Tokenizer) -> Iterator[tuple[int, str]]:
    """Yield (code point, normalized form) for each Latin, Greek and Cyrillic letter the tokenizer does not split on."""
    for letter in filter(str.isalpha, map(chr, range(0x500))):
        probe = (
            tokenizer.normalizer.normalize_str(f"x{letter}x")
            if tokenizer.normalizer
            else f"x{letter}x"
        )
        match tokenizer.pre_tokenizer.pre_tokenize_str(probe):
            case [(pre_token, _)] if pre_token[0] == pre_token[-1] == "x":
                yield ord(letter), pre_token[1:-1]


def _split_into_pieces(
    doc_ids: pa.Array,
    flat_token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(piece_lengths) * _TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(flat_token_ids),
    ]
    token_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_indices), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        piece_lengths,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def pack_pieces(
    pieces: DataFrame, capacity: int, small_share: float = 1 / 3, groups: int = 32
) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` (contiguous from 0) to rows with ``doc_id``, ``piece`` and ``length``.

    ``small_share`` and ``groups`` are passed to ``plan_layouts``. Duplicate rows each get their own slot,
    pieces of equal length are assigned in a deterministic order, and empty input produces no sequences.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all other columns are preserved.
    Lengths must be between 1 and ``capacity``, inclusive.
    """
    staged_pieces = write_staging_table(
        pieces.drop("sequence_id", "offset").select(
            "length", F.struct("*").alias("row")
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(staged_pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    # The plan has at most a few layouts per length, regardless of corpus size.
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(
            plan_layouts(length_counts, capacity, small_share, groups)
        )
    )
    return (
        _rank_within_length(staged_pieces, length_counts)
        .join(F.broadcast(placements), "length")
        .withColumn("place", F.expr("rank - first_rank"))
        .filter("place >= 0 AND place < sequences * per_sequence")
        # Assign round-robin so that adjacent ranks, such as copies of a document, go to different sequences.
        .selectExpr(
            "row.*",
            "first_sequence + place % sequences AS sequence_id",
            "first_offset + (place div sequences) * length AS offset",
        )
    )


def _rank_within_length(
    pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Assign a zero-based rank within each length, salting frequent lengths to avoid skew.

    Each salt bucket (``lane``) is ranked separately. There is at most one bucket per length plus a few per
    shuffle partition, so the bucket offsets are small enough to broadcast.
    """
    rows_per_salt = -(
        -sum(length_counts.values())
        // (_SALTS_PER_PARTITION * get_shuffle_partitions(pieces))
    )
    salt_counts = _build_int64_table(
        [
            (length, -(-count // rows_per_salt))
            for length, count in length_counts.items()
        ],
        ["length", "lanes"],
    )
    salted_pieces = pieces.join(
        F.broadcast(pieces.sparkSession.createDataFrame(salt_counts)), "length"
    ).selectExpr(
        "length", "row", "pmod(xxhash64(row.doc_id, row.piece), lanes) AS lane"
    )
    salt_offsets = (
        salted_pieces.groupBy("length", "lane")
        .count()
        .selectExpr(
            "length",
            "lane",
            "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS lane_start",
        )
    )
    salt_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted_pieces.withColumn("in_lane", F.row_number().over(salt_window) - 1)
        .join(F.broadcast(salt_offsets), ["length", "lane"])
        .selectExpr("length", "row", "lane_start + in_lane AS rank")
    )


def _build_placement_table(layouts: list[Layout]) -> pa.Table:
    """Map rank ranges to sequences and offsets, with one row per run of equal lengths in a layout."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, run in groupby(sorted(layout.lengths, reverse=True)):
            per_sequence = len(list(run))
            placements.append(
                (
                    length,
                    next_rank[length],
                    first_sequence,
                    layout.sequences,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length] += layout.sequences * per_sequence
            offset += length * per_sequence
        first_sequence += layout.sequences
    return _build_int64_table(
        placements,
        [
            "length",
            "first_rank",
            "first_sequence",
            "sequences",
            "per_sequence",
            "first_offset",
        ],
    )


def _build_int64_table(
    rows: list[tuple[int, ...]], column_names: list[str]
) -> pa.Table:
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
