"""Tests for score-at-a-time top-k search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.top_k_search import ImpactIndex, quantise, top_k_by_inner_product
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_sorted_rows


def create_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def best(rows, query_id, query, k):
    scored = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


@pytest.mark.parametrize(
    "spread, density",
    [(1, 1.0), (3, 0.2), (200, 1.0), (200, 0.05), (10**9, 0.3), (5, 0.0)],
)
def test_index_matches_brute_force(spread, density):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (600, 12)) * (
        rng.random((600, 12)) < density
    )
    ids = rng.permutation(600)
    index = ImpactIndex(ids, vectors)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for query_id, query in rows[:40]:
        assert list(zip(*index.search(np.array(query), 5, query_id))) == best(
            rows, query_id, query, 5
        )


def test_index_prunes_most_candidates():
    vectors = np.floor(
        32 * np.random.default_rng(0).standard_normal((8000, 64))
    ).astype(np.int64)
    index = ImpactIndex(np.arange(8000), vectors)
    assert (
        max(
            len(index.possible_members(vectors[query_id], 5, query_id))
            for query_id in range(20)
        )
        <= 250
    )


def test_results_merged_across_shards_and_blocks_match_brute_force(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(1).integers(-4, 5, (300, 6)).tolist())
    )
    valid_rows += [(n, [4, 4, 4, 4, 4, 4]) for n in range(300, 450)] + [
        (500, []),
        (501, [9]),
        (502, [1] * 9),
        valid_rows[0],
    ]
    vectors_df = add_conflicting_columns(
        create_vectors_df(
            spark, [*valid_rows, (600, None), (610, [1, None]), (None, [9] * 6)]
        ),
        "shard block score",
    )
    result_df = top_k_by_inner_product(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        4,
        shard_rows=100,
        block_rows=16,
    )
    queries = dict(row for row in valid_rows if row[0] % 10 == 0)
    expected = [
        (n, rank, *hit)
        for n, query in queries.items()
        for rank, hit in enumerate(best(valid_rows, n, query, 4), 1)
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    pair_df = create_vectors_df(spark, [(1, [2, -1]), (2, [3, 1])])
    empty_df = create_vectors_df(spark, [])
    assert collect_sorted_rows(top_k_by_inner_product(pair_df, pair_df, 5)) == [
        (1, 1, 2, 5),
        (2, 1, 1, 5),
    ]
    assert (
        top_k_by_inner_product(empty_df, pair_df, 5).count()
        == top_k_by_inner_product(pair_df, empty_df, 5).count()
        == 0
    )


def test_only_finite_vectors_are_quantised(spark):
    embeddings = [
        [0.5, -0.001],
        [float("nan")],
        [1.0, float("-inf")],
        [1.0, None],
        None,
    ]
    embeddings_df = table(
        spark,
        list(enumerate(embeddings)),
        n=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    assert [
        vector
        for _, vector in collect_sorted_rows(
            embeddings_df.select("n", quantise("embedding", 256))
        )
    ] == [[128, -1], *[None] * 4]
