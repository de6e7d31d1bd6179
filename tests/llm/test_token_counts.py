"""Tests for Viterbi token counts against the Unigram model from the tokenizers library."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.tables import read_table, get_tokenizer_path
from tallyhouse.llm.token_counts import UnigramVocabulary, ViterbiCounter, count_tokens
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows


def build_tokenizer(vocabulary):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(
        models.Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def load_bundled_vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=20,
    ),
    st.text("abé😀", max_size=14),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_tokenizer(scores, word, byte_fallback):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert ViterbiCounter(vocabulary).count(word) == len(
        build_tokenizer(vocabulary).model.tokenize(word)
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"abcd": -2.0, "e": -1.0, "a": -1.0, "b": -1.0, "cde": -1.0}
    assert ViterbiCounter(UnigramVocabulary(scores)).count("abcde") == 3


def test_edge_case_texts_match_tokenizer(spark):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "▁marked▁",
        "line\nbreak\t\0😀\U0010ffff",
        "x" * 50_000,
        generate_text(0, 50_000),
    ]
    rows = [(None, "no id"), *enumerate(texts), (9, "twice"), (9, "twice")]
    vocabulary = load_bundled_vocabulary()
    tokenizer = build_tokenizer(vocabulary)
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, rows), "n_tokens"), vocabulary
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    ]
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


def test_query_matches_tokenizer(spark, tiny_dir):
    tokenizer = build_tokenizer(load_bundled_vocabulary())
    rows = sorted(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(queries.unigram_token_counts(spark, tiny_dir)) == [
        (doc_id, len(tokenizer.encode(text))) for doc_id, text in rows
    ]
