"""Graph analyses of jobs: nodes linked by identical result checksums, and buyer-to-provider payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_amount
from tallyhouse.lazy import Tables
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize


def get_trades(records: Tables) -> DataFrame:
    """Return jobs that one account ran for another, with their ``buyer_id`` and ``provider_id``."""
    return (
        records["jobs"]
        .join(records["tasks"].selectExpr("task_id", "user_id AS buyer_id"), "task_id")
        .join(
            records["nodes"].selectExpr("node_id", "provider_user_id AS provider_id"),
            "node_id",
        )
        .filter("buyer_id != provider_id")
    )


def find_checksum_components(records: Tables) -> DataFrame:
    """Return each node that shares a result checksum with another node, along with its connected component.

    Nodes with the same checksum are linked only to the one with the lowest id, which yields the same
    components as linking every pair.
    """
    nodes = records["nodes"].select("node_id", "node_code", "provider_user_id")
    checksums = (
        records["jobs"]
        .filter("checksum != ''")
        .select("checksum", "node_id")
        .distinct()
    )
    known_node_checksums = materialize(checksums.join(nodes, "node_id", "left_semi"))
    checksum_stats = known_node_checksums.groupBy("checksum").agg(
        F.expr("min(node_id) AS hub"), F.expr("count(*) AS nodes")
    )
    edges = lookup(
        known_node_checksums, checksum_stats.filter("nodes > 1"), "checksum"
    ).selectExpr("node_id AS a", "hub AS b")

    members = materialize(
        connected_components(edges)
        .withColumnRenamed("vertex", "node_id")
        .join(nodes, "node_id")
    )
    component_stats = members.groupBy("component").agg(
        F.expr("min(node_id) AS group_node_id"),
        F.expr("count(*) AS group_size"),
        F.expr("count(DISTINCT provider_user_id) AS provider_count"),
    )
    return lookup(members, component_stats, "component").drop(
        "component", "provider_user_id"
    )


def compute_trade_pagerank(
    records: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each trading account's weighted PageRank in the payment graph, with its total spend and earnings."""
    payments = materialize(
        get_trades(records)
        .filter("total_cost > 0")
        .groupBy(F.expr("buyer_id AS source"), F.expr("provider_id AS target"))
        .agg(sum_amount("total_cost").alias("weight"))
    )
    account_totals = (
        payments.selectExpr(
            "stack(2, source, weight, NULL, target, NULL, weight) AS (vertex, spent, earned)"
        )
        .groupBy("vertex")
        .agg(sum_amount("spent").alias("spent"), sum_amount("earned").alias("earned"))
    )
    return (
        page_rank(payments, iterations, damping)
        .join(account_totals, "vertex")
        .withColumnRenamed("vertex", "user_id")
    )
