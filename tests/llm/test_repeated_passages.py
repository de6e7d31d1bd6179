"""Tests for suffix-array deduplication against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, suffix_buckets
from tallyhouse.llm.batches import lengths_to_offsets, find_true_runs
from tallyhouse.llm.repeated_passages import (
    find_repeated_passages,
    concat_retained_bytes,
    remove_repeated_passages,
)
from tallyhouse.llm.tables import read_table
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows


def remove_repeated_passages_brute_force(texts, length):
    """Yield the removed spans and retained bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + length]
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        yield tuple(zip(*find_true_runs(removed_mask))), np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, length, **options):
    result = find_repeated_passages(
        add_conflicting_columns(documents(spark, rows), "bytes spans id_key document"),
        length,
        **options,
    )
    result = result.select(
        "document.doc_id", "spans", concat_retained_bytes("kept")
    ).collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        remove_repeated_passages_brute_force([text for _, text in rows], length),
    )
    assert Counter(
        (doc_id, (tuple(map(tuple, spans)), bytes(retained)))
        for doc_id, spans, retained in result
    ) == Counter(expected)


@settings(deadline=None)
@given(
    st.text("ab\0", min_size=1, max_size=12),
    st.text("ab", max_size=60),
    st.integers(8, 40),
)
def test_bucket_pointers_order_suffixes_by_prefix(pattern, middle, depth):
    data = (pattern * 9 + middle + pattern * 9).encode()
    pointers = suffix_buckets.compute_bucket_pointers(
        np.frombuffer(data, np.uint8), depth
    )
    pairs = sorted(
        {
            (data[pos : pos + depth], pointers[pos])
            for pos in range(len(data) - depth + 1)
        }
    )
    assert all(
        left[0] < right[0] and left[1] < right[1]
        for left, right in zip(pairs, pairs[1:])
    )


def test_runs_cover_each_window_once_and_equal_windows_share_a_bucket(monkeypatch):
    monkeypatch.setattr(suffix_buckets, "_SPAN", 1000)
    monkeypatch.setattr(suffix_buckets, "_CACHE_BLOCK", 300)
    shared = generate_text(0, 200)
    texts = [
        text.encode()
        for text in (
            shared,
            "",
            "short",
            generate_text(1, 90) + shared,
            "ab" * 700,
            "y" * 50,
            shared[5:],
        )
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    covered, buckets, num_runs = [], {}, 0
    for runs in suffix_buckets.bucket_window_runs(data, offsets, 50, 16):
        num_runs += len(runs.text)
        for text_index, start, num_windows, bucket, _ in zip(*runs):
            for pos in range(start, start + num_windows):
                covered.append((text_index, pos))
                assert (
                    buckets.setdefault(texts[text_index][pos : pos + 50], bucket)
                    == bucket
                )
    assert covered == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 49)
    ]
    assert num_runs < len(covered) / 10


def test_edge_case_documents_match_brute_force(spark):
    passage = generate_text(0, 80)
    intra_doc_repeat = generate_text(1, 60)
    boundary_text = "".join(random.Random(0).choices("abcdefgh", k=399))
    texts = [
        None,
        "",
        "é" * 99,
        "q" * 200,
        "z" * 201,
        f"<{boundary_text[:200]}>",
        f"[{boundary_text[:200]}]",
        f"<{boundary_text[200:]}>",
    ]
    texts += [
        f"[{boundary_text[200:]}]",
        intra_doc_repeat + generate_text(2, 70) + intra_doc_repeat,
        generate_text(3, 50_000) + passage,
        passage + " and more",
        "to " * 5000,
    ]
    rows = [
        *enumerate(texts),
        (20, generate_text(4, 70)),
        (20, generate_text(4, 70)),
        (21, generate_text(5, 70)),
        (21, passage),
        (None, passage),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length, bucket_bytes", [(14, 1 << 20), (40, 100)])
def test_finds_dense_repeats_regardless_of_bucket_size_limit(
    spark, length, bucket_bytes
):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=length // 14 * 2 - 1)) for _ in range(2)] + [
        "a",
        "b",
    ]
    assert_matches_brute_force(
        spark,
        [(n, "".join(rng.choices(parts, k=90))) for n in range(120)],
        length,
        bucket_bytes=bucket_bytes,
    )


def test_handles_bucket_skew_from_passage_in_every_document(spark):
    passage = generate_text(0, 50)
    line = generate_text(1, 20)
    rows = [
        (
            n,
            f"{generate_text(n + 10, 30)} {passage} {generate_text(n + 500, 30)} {line} {generate_text(n + 900, 30)}",
        )
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, 200, bucket_bytes=2000)


def test_drops_multibyte_characters_split_by_span_boundary(spark):
    passage = generate_text(0, 60)
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    rows = [(1, f"oneé{passage}é."), (2, f"twoĩ{passage}è!"), (3, None), (4, "� stays")]
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, rows))) == [
        (1, "one."),
        (2, "two!"),
        *rows[2:],
    ]


def test_preserves_complete_characters_adjacent_to_removed_span(spark):
    # Two- to four-byte UTF-8 characters, many sharing leading or trailing bytes, plus the replacement character.
    boundary_chars = [*"éè€₭₮ガ😀😁🙀𐐀�", "", "a"]
    rng = random.Random(0)
    passages = [f"<{n:02d}>" * 3 for n in range(70)]
    texts = [
        "".join(rng.choice(boundary_chars) + rng.choice(passages) for _ in "ab")
        + rng.choice(boundary_chars)
        for _ in range(90)
    ]
    expected = []
    for text, (spans, _) in zip(texts, remove_repeated_passages_brute_force(texts, 12)):
        boundaries = [0, *(pos for span in spans for pos in span), None]
        parts = (
            text.encode()[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append("".join(part.decode(errors="ignore") for part in parts))
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, enumerate(texts)), 12)
    ) == list(enumerate(expected))


def test_handles_empty_input(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_dir):
    doc_ids, texts = zip(
        *sorted(
            read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
        )
    )
    assert collect_sorted_rows(queries.repeated_bytes(spark, tiny_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, (spans, retained) in zip(
            doc_ids, texts, remove_repeated_passages_brute_force(texts, 200)
        )
    ]
