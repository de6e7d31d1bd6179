"""Prefix filtering (Chaudhuri et al., 2006): split a large bucket into small groups covering all similar pairs.

Pages built from one template collide in many LSH bands without being near duplicates. The shingles that
distinguish them are rare, so each set is indexed by its rarest shingles only. A set with enough unique
shingles is not indexed at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import write_staging_table
from tallyhouse.operators.joins import broadcast_if_small, lookup


def group_by_rare_shingles(
    shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return candidate group memberships as (``group``, ``set_id``) rows.

    Each row of ``shingle_sets`` holds a unique ``set_id`` and its distinct ``shingles``. Any two sets with a
    Jaccard similarity of at least ``threshold_percent`` share a group: that of their rarest common shingle,
    or one with the same members. A set may belong to several groups or to none.
    """
    prefix_index = write_staging_table(
        _build_prefix_index(shingle_sets, threshold_percent), "rare-shingles"
    )
    min_sizes = prefix_index.groupBy("shingle").agg(F.min("size").alias("smallest"))
    candidates = lookup(prefix_index, min_sizes, "shingle").filter(
        f"{100 + threshold_percent}L * reach >= {threshold_percent}L * (size + smallest)"
    )
    members = write_staging_table(
        candidates.selectExpr("shingle AS group", "set_id"), "rare-groups"
    )
    distinct_groups = (
        members.groupBy("group")
        .agg(
            F.expr(
                "struct(count(*) AS sets, min(set_id), bit_xor(xxhash64(set_id))) AS members"
            )
        )
        .filter("members.sets > 1")
        .groupBy("members")
        .agg(F.min("group").alias("group"))
    )
    return lookup(members, distinct_groups.select("group"), "group")


def _build_prefix_index(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return ``set_id`` and ``size`` for each ``shingle`` that could be the rarest a set shares with a similar set.

    ``reach`` is an upper bound on such a pair's overlap: this shingle plus the set's more frequent ones.
    """
    exploded = shingle_sets.selectExpr(
        "set_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = broadcast_if_small(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    return (
        lookup(exploded, shared_shingles, "shingle")
        .groupBy("set_id", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, shingle)), false).shingle AS frequent_first"
            )
        )
        .selectExpr("set_id", "size", "posexplode(frequent_first) AS (place, shingle)")
        .selectExpr("set_id", "size", "shingle", "place + 1 AS reach")
        .filter(f"100L * reach >= {threshold_percent} * size")
    )
