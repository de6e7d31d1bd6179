"""Near-duplicate detection: min-max hashing generates candidate pairs, which are verified on full shingle sets.

Only the connected components of the matches are needed, so the pairs within a bucket are never enumerated:

1. Documents with identical shingle sets are deduplicated into one set.
2. Each bucket's leader is the member with the most bucket collisions, which in a cluster of near-duplicates
   is the one closest to the original. Every member is compared with its leaders.
3. A set's initial component (``home``) is the highest-ranked leader it matches. Sets in the same initial
   component need no comparison.
4. The candidates paired with a leader form a group. If many of them fall outside the group's largest
   component, as with pages from one template, the group is regrouped by rare shingles, which loses no matches.
5. The remaining pairs within a group are compared in tiles of bounded size, and each tile emits only the
   edges between the components it connects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import slice_batches
from tallyhouse.llm.columns import ROW_KEY, select_keyed_texts, row_key
from tallyhouse.llm.min_max_hash import (
    MIN_MATCHING_BANDS,
    MinMaxHasher,
    compute_required_bands,
    iter_shingle_sets,
    find_similar_pairs,
)
from tallyhouse.llm.rare_shingles import group_by_rare_shingles
from tallyhouse.llm.tables import write_staging_table
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import (
    broadcast_by_row_count,
    broadcast_if_small,
    lookup,
)
from tallyhouse.session import materialize

_INT64_LIST_TYPE = pa.list_(pa.int64())
# A set occupies one slot in a block per this many shingles.
_SHINGLES_PER_SLOT = 1024
# Regrouping a set costs about as much as replicating it to this many tiles.
_LARGE_GROUP_BLOCKS = 8


def find_near_duplicates(
    documents: DataFrame,
    percent: int = 80,
    width: int = 5,
    miss_rate: float = 1e-6,
    block_sets: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the ``ROW_KEY`` for each input row.

    A document's shingle set holds the 64-bit hashes of its ``width``-word n-grams after ASCII lowercasing;
    shorter texts form a single shingle. Two documents match if their Jaccard similarity is at least
    ``percent``. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    The false negative rate is about ``miss_rate`` for pairs exactly at the threshold and much lower for more
    similar pairs. ``block_sets`` bounds the work per task and never affects the result.

    Rows with no words or a null id match nothing and are kept. Rows that share an id are each evaluated on
    their own text, so duplicate rows get identical results. Other columns are ignored. Empty input produces
    empty output.
    """
    texts = select_keyed_texts(documents)
    signatures = write_staging_table(
        _compute_signatures(
            texts,
            width,
            MinMaxHasher(compute_required_bands(percent / 100, miss_rate), seed),
        ),
        "signatures",
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_signatures.groupBy("digest").agg(
        F.min(F.struct(*ROW_KEY, "n_shingles", "buckets")).alias("first")
    )
    distinct_sets = write_staging_table(
        representatives.select(
            F.monotonically_increasing_id().alias("set_id"), "digest", "first.*"
        ),
        "sets",
    )

    candidate_pairs = materialize(_pair_with_bucket_leaders(distinct_sets))
    shingles = write_staging_table(
        _compute_candidate_shingles(candidate_pairs, distinct_sets, texts, width),
        "shingles",
    )
    verified_pairs = materialize(
        _verify_candidate_pairs(candidate_pairs, shingles, percent)
    )
    initial_components = broadcast_if_small(
        verified_pairs.groupBy("set_id").agg(
            F.expr("max(struct(standing, leader)).leader AS home")
        )
    )

    leader_edges = _attach_components(
        _attach_components(verified_pairs, initial_components).selectExpr(
            "home AS a", "leader AS set_id"
        ),
        initial_components,
    )
    members = _attach_components(candidate_pairs, initial_components).selectExpr(
        "leader AS group", "set_id", "n_shingles", "home"
    )
    member_edges = _find_edges_within_tiles(
        _build_comparison_tiles(members, shingles, percent, block_sets),
        shingles,
        percent,
    )
    components = connected_components(
        leader_edges.selectExpr("a", "home AS b").union(member_edges)
    )

    components = broadcast_if_small(components.withColumnRenamed("vertex", "home"))
    candidate_sets = distinct_sets.join(
        _get_candidate_set_ids(candidate_pairs), "set_id", "left_semi"
    )
    set_components = materialize(
        lookup(
            _attach_components(candidate_sets, initial_components),
            components,
            "home",
            "left",
        ).selectExpr("digest", "id_key", "coalesce(component, home) AS component")
    )
    min_id_by_component = set_components.groupBy("component").agg(
        F.min("id_key").alias("linked_id")
    )
    candidate_min_ids = lookup(set_components, min_id_by_component, "component").select(
        "digest", "linked_id"
    )
    min_id_by_digest = distinct_sets.join(
        candidate_min_ids, "digest", "left"
    ).selectExpr("digest", "coalesce(linked_id, id_key) AS first_id")
    return lookup(signatures, min_id_by_digest, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "if(doc_id IS NULL, NULL, coalesce(first_id, doc_id)) AS component_id",
        "coalesce(first_id = doc_id, true) AS kept",
        *ROW_KEY,
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns, deduplicated by id and text."""
    retained = find_near_duplicates(documents, percent, width).filter("kept")
    keyed_documents = documents.select(*row_key(), F.struct("*").alias("document"))
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    return (
        keyed_documents.withColumn("place", row_number)
        .filter("place = 1")
        .join(retained, ROW_KEY, "left_semi")
        .select("document.*")
    )


def _compute_signatures(
    texts: DataFrame, width: int, hasher: MinMaxHasher
) -> DataFrame:
    """Replace each text with the size, 128-bit ``digest`` and LSH ``buckets`` of its shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = list(iter_shingle_sets(batch["text"], width))
            buckets = hasher.buckets(
                np.array([hasher.signature(shingles) for shingles in shingle_sets])
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "digest",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column("buckets", pa.array(list(buckets), _INT64_LIST_TYPE))
            )

    schema = "id_key long, text_key long, doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(hash_batches, schema)


def _pair_with_bucket_leaders(distinct_sets: DataFrame) -> DataFrame:
    """Return the distinct pairs of a set (``set_id``, ``n_shingles``) and the ``leader`` of one of its buckets.

    The leader is the member with the highest ``standing``: the total size of the buckets it shares with other sets.
    """
    members = distinct_sets.select(
        "set_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = broadcast_if_small(
        members.groupBy("bucket").count().filter("count > 1")
    )
    members = materialize(
        lookup(members, shared_buckets, "bucket")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.sum("count").alias("standing"), F.collect_list("bucket").alias("buckets")
        )
        .filter(F.size("buckets") >= MIN_MATCHING_BANDS)
    ).select("set_id", "n_shingles", "standing", F.explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        F.expr("max(struct(standing, set_id AS leader)) AS best")
    )
    pairs = lookup(members, leaders, "bucket").select("set_id", "n_shingles", "best.*")
    return pairs.filter("set_id != leader").distinct()


def _get_candidate_set_ids(candidate_pairs: DataFrame) -> DataFrame:
    return candidate_pairs.selectExpr(
        "explode(array(set_id, leader)) AS set_id"
    ).distinct()


def _compute_candidate_shingles(
    candidate_pairs: DataFrame, distinct_sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return ``set_id`` and ``shingles`` for every set in a candidate pair. Other sets' shingles are never stored."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles = [
                shingle_set.view(np.int64)
                for shingle_set in iter_shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch(
                {
                    "set_id": batch["set_id"],
                    "shingles": pa.array(shingles, _INT64_LIST_TYPE),
                }
            )

    candidate_keys = broadcast_if_small(
        distinct_sets.join(
            _get_candidate_set_ids(candidate_pairs), "set_id", "left_semi"
        ).select("set_id", *ROW_KEY)
    )
    candidate_texts = (
        texts.join(candidate_keys, ROW_KEY)
        .select("set_id", "text")
        .dropDuplicates(["set_id"])
    )
    return candidate_texts.mapInArrow(
        shingle_batches, "set_id long, shingles array<long>"
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least ``percent``."""
    pairs = lookup(
        candidate_pairs.join(shingles, "set_id"),
        shingles.toDF("leader", "led_by"),
        "leader",
    )
    # With |union| = |a| + |b| - |intersection|, the intersection is computed only once.
    is_similar = f"{100 + percent}L * size(array_intersect(shingles, led_by)) >= {percent} * (n_shingles + size(led_by))"
    return pairs.filter(is_similar).select("set_id", "standing", "leader")


def _attach_components(df: DataFrame, initial_components: DataFrame) -> DataFrame:
    return lookup(df, initial_components, "set_id", "left").withColumn(
        "home", F.coalesce("home", "set_id")
    )


def _build_comparison_tiles(
    members: DataFrame, shingles: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Build tiles covering every matching pair of ``members`` in a ``group``, except pairs with the same ``home``."""
    block_counts = materialize(_count_blocks(members, block_sets))
    is_large_group = F.col("side_blocks") > _LARGE_GROUP_BLOCKS
    num_groups, num_large_groups = block_counts.select(
        F.count("*"), F.count_if(is_large_group)
    ).first()
    tiles = _assign_tiles(
        members,
        broadcast_by_row_count(
            block_counts.filter(~is_large_group), num_groups - num_large_groups
        ),
    )
    if not num_large_groups:
        return tiles

    large_groups = broadcast_by_row_count(
        block_counts.filter(is_large_group).select("group"), num_large_groups
    )
    large_group_members = broadcast_if_small(
        members.join(large_groups, "group", "left_semi").drop("group").distinct()
    )
    regrouped = group_by_rare_shingles(
        shingles.join(large_group_members, "set_id", "left_semi"), percent
    )
    members = materialize(regrouped.join(large_group_members, "set_id"))
    return tiles.union(_assign_tiles(members, _count_blocks(members, block_sets)))


def _count_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """For each group with multiple components, return the largest one and the block counts for it and the rest."""
    slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    slots_by_component = members.groupBy("group", "home").agg(
        F.sum(F.least(slots, F.lit(block_sets))).alias("places")
    )
    return (
        slots_by_component.groupBy("group")
        .agg(
            F.expr("max(struct(places, home)) AS main"), F.expr("sum(places) AS places")
        )
        .filter("places > main.places")
        .selectExpr(
            "group",
            "main.home AS main_home",
            f"ceil((places - main.places) / {block_sets}) AS side_blocks",
            f"ceil(main.places / {block_sets}) AS main_blocks",
        )
    )


def _assign_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign each group's members to tiles so that any two from different components share a tile.

    Members of the largest component are hashed into the last blocks and the rest into the first. A tile is a
    pair of blocks. Pairs within the largest component are skipped, so a large group of near-duplicates needs
    very few tiles.
    """
    main_block_expr = "side_blocks + pmod(xxhash64(set_id), main_blocks)"
    side_block_expr = "pmod(xxhash64(set_id), side_blocks)"
    return (
        lookup(members, block_counts, "group")
        .selectExpr(
            "*",
            f"if(home = main_home, {main_block_expr}, {side_block_expr}) AS block",
            "explode(sequence(0, side_blocks - 1 + if(home = main_home, 0, main_blocks))) AS partner",
        )
        .filter("block != partner")
        .selectExpr(
            "group",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "set_id",
            "home",
        )
    )


def _find_edges_within_tiles(
    tiles: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Return edges (``a``, ``b``) from each component in a tile to the smallest component id reachable in that tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        component_ids = tile["home"].to_numpy()
        adjacency = find_similar_pairs(tile["shingles"], percent) | (
            component_ids[:, None] == component_ids
        )
        labels = component_ids
        while (
            (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            < labels
        ).any():
            labels = new_labels
        return pa.table({"a": component_ids, "b": labels}).filter(
            component_ids != labels
        )

    return (
        tiles.join(shingles, "set_id")
        .groupBy("group", "low", "high")
        .applyInArrow(find_edges, "a long, b long")
    )
