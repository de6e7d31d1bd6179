"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.min_max_hash import MinMaxHasher
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.rare_shingles import group_by_rare_shingles
from tallyhouse.llm.tables import read_table
from tests.llm.support import documents, generate_text, table, add_conflicting_columns
from tests.support import collect_sorted_rows


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicates_brute_force(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(doc_shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, doc_shingles in shingle_sets.items()
    )


def found(spark, rows, threshold_pct, **options):
    result_df = find_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "digest kept set_id id_key"),
        threshold_pct,
        **options,
    )
    return collect_sorted_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept")
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 9)] = "changed"
    return " ".join(words)


def test_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**63, (4000, 4), dtype=np.uint64)
    hasher = MinMaxHasher(bands=4, seed=0)
    estimates = np.array(
        [
            (hasher.signature(row[:3]) == hasher.signature(row[1:])).mean()
            for row in elements
        ]
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 24


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(0, 400).split()
    long_text = generate_text(1, 60_000)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
        "a b",
        "a b",
        long_text,
        long_text + " end",
    ]
    texts += [
        " ".join(words[8 * step : 8 * step + 150]) for step in (3, 0, 5, 1, 6, 2, 4)
    ]
    # Subsets with 17 and 16 of 20 shingles: exactly at and just below the 85% threshold.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(count + 4))
        for prefix, count in (("x", 20), ("x", 17), ("y", 20), ("y", 16))
    ]
    rows = [(10 - n, text) for n, text in enumerate(texts)]
    assert found(spark, rows, 85) == find_near_duplicates_brute_force(rows, 85)


@pytest.mark.parametrize("block_sets", [512, 16])
def test_finds_matches_between_non_representative_documents(spark, block_sets):
    rng = random.Random(0)
    original = generate_text(0, 135)
    rows = [
        (n, apply_random_edits(original, rng.randint(4, 12), rng)) for n in range(220)
    ] + [(300 + n, original) for n in range(110)]
    expected = find_near_duplicates_brute_force(rows, 85)
    assert 10 < sum(count > 1 for count in Counter(row[2] for row in expected).values())
    assert found(spark, rows, 85, block_sets=block_sets) == expected


def test_distinguishes_pages_with_shared_template(spark):
    rng = random.Random(0)
    template = generate_text(0, 120)
    bodies = [generate_text(1 + n // 2, rng.randint(12, 45)) for n in range(240)]
    rows = [(n, f"{template} {body}") for n, body in enumerate(bodies)]
    expected = find_near_duplicates_brute_force(rows, 85)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 200
    assert found(spark, rows, 85, block_sets=4) == expected


def rare_groups(spark, shingle_sets, threshold_pct):
    shingles_df = table(
        spark,
        list(enumerate(map(sorted, shingle_sets))),
        set_id=pa.int64(),
        shingles=pa.list_(pa.int64()),
    )
    groups = [set() for _ in shingle_sets]
    for group, set_id in (
        group_by_rare_shingles(shingles_df, threshold_pct)
        .select("group", "set_id")
        .collect()
    ):
        groups[set_id].add(group)
    return groups


def test_all_similar_sets_share_a_rare_shingle(spark):
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    groups = rare_groups(spark, shingle_sets, 80)
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 50 and all(
        groups[a] & groups[b] for a, b in similar_pairs
    )


def test_shared_template_alone_does_not_create_candidate_group(spark):
    # Each set is similar to the template itself, but two sets are similar only if their non-template shingles match.
    shingle_sets = [
        {*range(100), *range(1000 * n, 1000 * n + 10)} for n in [1, *range(1, 300)]
    ]
    first, second, *others = rare_groups(spark, shingle_sets, 85)
    assert len(first) == 1 and first == second and not any(others)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (3, other_text),
        (None, text),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "place document")
    )
    assert Counter(collect_sorted_rows(deduplicated_df)) == Counter(
        (*row, "extra", "extra") for row in [rows[0], *rows[3:]]
    )


def test_handles_empty_input(spark):
    assert found(spark, [], 80) == []


def test_query_matches_brute_force(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, tiny_dir)
    ) == find_near_duplicates_brute_force(rows, 85)
