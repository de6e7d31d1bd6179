"""Exact top-k inner product search using score-at-a-time evaluation over an impact-ordered index.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes
one shard and searches it for one query block. The per-shard results are then merged for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import ranges, find_run_starts

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "query_key", "vec_id", "score")]
)

# Quantisation levels on either side of zero.
_QUANTISATION_LEVELS = 32
# Fractions of a query's postings after which the search checks for early termination.
_EARLY_STOP_FRACTIONS = (0.25, 0.4, 0.55, 0.75, 1.0)
# Once the candidates shrink to this fraction of a shard, rescoring them is cheaper than scanning more postings.
_RESCORE_FRACTION = 1 / 32


def quantise(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    all_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 512,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. Vectors with the
    query's own id are excluded, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Duplicate vectors are kept, while queries are deduplicated.
    A query with no candidates returns no rows. Scores must fit in 64 bits.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    num_shards = max(1, -(-vectors.count() // shard_rows))
    num_blocks = max(1, -(-queries.count() // block_rows))
    vector_shards = vectors.selectExpr(
        f"pmod(xxhash64(vec_id), {num_shards}) AS shard",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
        "*",
    )
    query_blocks = queries.selectExpr(
        f"explode(sequence(0L, {num_shards - 1})) AS shard",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        "vec_id AS query_id",
        "xxhash64(vector) AS query_key",
        "vector AS query",
    )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_query_block(shard, block, k)

    hits = (
        vector_shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(
            search_block, "query_id long, query_key long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _search_query_block(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _HITS_SCHEMA.empty_table()
    width = max(
        pc.max(pc.list_value_length(column)).as_py()
        for column in (shard["vector"], block["query"])
    )
    index = ImpactIndex(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width))
    queries = zip(block["query_id"].to_numpy(), _to_matrix(block["query"], width))
    ids, scores = zip(
        *(index.search(query, k, query_id) for query_id, query in queries)
    )
    keys = block.select(["query_id", "query_key"]).take(
        np.repeat(np.arange(len(ids)), [len(hits) for hits in ids])
    )
    return pa.table(
        [*keys.columns, np.concatenate(ids), np.concatenate(scores)],
        schema=_HITS_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix.flat[ranges(np.arange(len(lengths)) * width, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


class ImpactIndex:
    """Inverted index of non-zero vector components, with one postings segment per dimension and quantised value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._largest = np.abs(vectors.astype(float)).max(axis=0)
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions].astype(float)
        levels = np.floor(
            values / self._largest[dimensions] * _QUANTISATION_LEVELS
        ).astype(np.int64)
        segment_ids = dimensions * (2 * _QUANTISATION_LEVELS + 1) + levels
        order = np.argsort(segment_ids, kind="stable")
        starts = find_run_starts(segment_ids[order])
        self._postings = np.split(rows[order], starts[1:])
        self._sizes = np.diff(starts, append=len(order))
        self._dimensions = dimensions[order[starts]]
        self._lows, self._highs = (
            ufunc.reduceat(values[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        self._postings_per_row = np.bincount(rows, minlength=len(ids))

    def search(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows by descending score, excluding ``query_id``."""
        candidates = self.possible_members(query, k, query_id)
        scores = self._rescore(candidates, query)
        top_k = np.lexsort((self._ids[candidates], -scores))[:k]
        return self._ids[candidates[top_k]], scores[top_k].astype(np.int64)

    def possible_members(self, query: np.ndarray, k: int, query_id: int) -> np.ndarray:
        """Return candidate row indices after pruning rows that provably score below ``k`` others.

        Segments are added to the per-row accumulators in descending order of absolute impact, where impact
        is the most that a posting in the segment can contribute to a score. Each unread posting adds at most
        the largest remaining impact, which gives an upper bound on a row's score. The exact scores of the
        current top ``k`` give a lower bound on the k-th best score. The scan stops once few candidates remain.
        """
        candidates = np.flatnonzero(self._ids != query_id)
        weights = query[self._dimensions]
        impacts = np.maximum(weights * self._lows, weights * self._highs)
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        cum_sizes = np.cumsum(self._sizes[order])
        tolerance = 1e-9 * self._reach(query)
        accumulators = np.zeros(len(self._ids))
        unread = self._postings_per_row.copy()
        cursor = 0
        for fraction in _EARLY_STOP_FRACTIONS:
            if len(candidates) <= max(
                k, _RESCORE_FRACTION * len(self._ids)
            ) or cursor == len(order):
                break
            segments = order[
                cursor : max(
                    cursor, np.searchsorted(cum_sizes, fraction * cum_sizes[-1])
                )
                + 1
            ]
            cursor += len(segments)
            rows = np.concatenate(
                [self._postings[segment] for segment in segments.tolist()]
            )
            accumulators += np.bincount(
                rows, np.repeat(impacts[segments], self._sizes[segments]), len(unread)
            )
            unread -= np.bincount(rows, minlength=len(unread))

            top_rows = candidates[np.argpartition(-accumulators[candidates], k - 1)[:k]]
            upper_bounds = accumulators[candidates] + unread[candidates] * impacts[
                order[cursor:]
            ].max(initial=0)
            candidates = candidates[
                upper_bounds + tolerance >= float(self._rescore(top_rows, query).min())
            ]
        return candidates

    def _reach(self, query: np.ndarray) -> float:
        """Return an upper bound on the magnitude of any partial or full inner product with ``query``."""
        return np.abs(query.astype(float)) @ self._largest

    def _rescore(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        exact_dtype = np.int64 if self._reach(query) < 2.0**62 else object
        return self._vectors[rows].astype(exact_dtype, copy=False) @ query.astype(
            exact_dtype, copy=False
        )
