"""Tests that sequence packing preserves all tokens, leaves no gaps and uses a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tallyhouse.llm.packing_plan import plan_layouts
from tallyhouse.llm.tables import read_table, get_tokenizer_path
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's 2024!\x0b é ́a b ΟΔΟΣ \x00 <|endoftext|> x<|endoftext|>y 😀",
    "x" * 3000,
    generate_text(1, 3000),
]


def count_packed_pieces(layouts):
    counts = Counter()
    for layout in layouts:
        for length in layout.lengths:
            counts[length] += layout.sequences
    return counts


def validate_and_get_sequence_lengths(pieces):
    """Assert that the pieces in each sequence are contiguous and return the length of each sequence."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return end_offsets


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.integers(1, 60), st.one_of(st.integers(1, 9), st.integers(1, 10**11))
    ),
    st.sampled_from([0.05, 0.2, 1 / 3]),
    st.integers(1, 12),
)
def test_plan_packs_every_piece_within_capacity(counts, small_fraction, num_groups):
    layouts = plan_layouts(counts, 60, small_fraction, num_groups)
    assert count_packed_pieces(layouts) == counts
    assert all(
        layout.sequences > 0 and 0 < sum(layout.lengths) <= 60 for layout in layouts
    )


def test_configuration_packing_outperforms_best_fit_worst_case():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        sum(
            layout.sequences
            for layout in plan_layouts(counts, 100, small_share=1, groups=5)
        )
        == 1100
    )
    assert (
        sum(
            layout.sequences
            for layout in plan_layouts(counts, 100, small_share=0.2, groups=5)
        )
        == 900
    )


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(0)
    counts = {length: rng.randint(1, 10**10) for length in range(1, 513)}
    assert len(plan_layouts(counts, 512, 1 / 3, 32)) < 4 * 512


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_full_text_encoding(spark, name, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "piece length token_ids"
    )
    expected = []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 500)):
            piece_tokens = token_ids[start : start + 500]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    np.array(piece_tokens, "<u4").tobytes(),
                )
            )
    assert (
        collect_sorted_rows(
            tokenize_pieces(docs_df, get_tokenizer_path(name), 500, 1, by_word)
        )
        == expected
    )


def test_packs_duplicate_rows_and_skewed_lengths(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "twice over")] * 2,
        (None, "no id"),
        *((10 + n, "a copy") for n in range(400)),
    ]
    pieces_df = tokenize_pieces(
        documents(spark, rows),
        get_tokenizer_path("word_bpe_49k.json"),
        64,
        1,
        by_word=True,
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "row rank lane offset sequences"), 64
    )
    assert collect_sorted_rows(
        packed_df.select(*pieces_df.columns)
    ) == collect_sorted_rows(pieces_df)
    packed_rows = packed_df.collect()
    lengths = validate_and_get_sequence_lengths(packed_rows)
    assert max(lengths.values()) == 64 and sorted(lengths) == list(range(len(lengths)))
    assert {piece.rank for piece in packed_rows} == {"extra"}

    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.token_ids)
        for piece in packed_rows
    )


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_pieces(
        documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 64, 1
    )
    assert pack_pieces(pieces_df, 64).count() == 0


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), 8)


def test_query_packs_corpus_with_near_minimal_sequence_count(spark, tiny_dir):
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    lengths = validate_and_get_sequence_lengths(pieces)
    assert (
        max(lengths.values()) <= 4096
        and len(lengths) <= -(-sum(lengths.values()) // 4096) + 1
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    texts = dict(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    assert {piece.doc_id for piece in pieces} == texts.keys()
    for piece in pieces:
        token_ids = [
            *tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids,
            1,
        ]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + 4096], "<u4")
        )
