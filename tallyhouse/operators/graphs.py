"""Connected components, community detection and PageRank, implemented with joins and aggregations.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor costs only one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``vertex`` in the undirected edges (``a``, ``b``), ignoring self-loops.

    A component is identified by an arbitrary member vertex. Each iteration contracts every vertex
    into the lowest-hash vertex among itself and its neighbours. This shrinks any graph, including long
    chains, by a constant factor on average, so the number of iterations is logarithmic.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        # Include each vertex as its own neighbour so that it can map to itself.
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (vertex, neighbour)"
        )
        representative = F.expr(
            f"min_by(neighbour, xxhash64(neighbour, {len(contractions)})) AS component"
        )
        contraction = materialize(neighbours.groupBy("vertex").agg(representative))
        contractions.append(contraction)
        for end in ("a", "b"):
            edges = (
                edges.join(contraction.toDF(end, "merged"), end)
                .drop(end)
                .withColumnRenamed("merged", end)
            )
        edges = materialize(_normalize_edges(edges))

    components = edges.selectExpr("a AS vertex", "b AS component").limit(0)
    for contraction in reversed(contractions):
        resolved = components.selectExpr(
            "vertex AS component", "component AS merged_into"
        )
        components = contraction.join(resolved, "component", "left").selectExpr(
            "vertex", "coalesce(merged_into, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def bipartite_communities(
    edges: DataFrame, left: str, right: str, iterations: int
) -> DataFrame:
    """Return each left vertex's ``community`` and ``degree``, given distinct edges (``left``, ``right``, ``weight``).

    Uses label propagation. Each right vertex starts in its own community, then the two sides alternately
    adopt the community with the highest weight among their neighbours. A neighbour's vote is divided by
    the square root of its total weight, so that hubs do not collapse the graph into one community.
    """

    def propagate(labels: DataFrame, source_col: str, target_col: str) -> DataFrame:
        votes = (
            lookup(edges, labels, source_col)
            .groupBy(target_col, "community")
            .agg(
                F.expr("round(sum(weight / sqrt(strength)), 9) AS support"),
                F.expr("sum(weight) AS strength"),
                F.expr("count(*) AS degree"),
            )
        )
        return votes.groupBy(target_col).agg(
            F.expr("min_by(community, struct(-support, community)) AS community"),
            F.expr("sum(strength) AS strength"),
            F.expr("sum(degree) AS degree"),
        )

    initial_labels = edges.groupBy(right).agg(
        F.expr(f"{right} AS community"), F.expr("sum(weight) AS strength")
    )
    communities = materialize(propagate(initial_labels, right, left))
    for _ in range(iterations):
        communities = materialize(
            propagate(propagate(communities, left, right), right, left)
        )
    return communities.drop("strength")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the ``score`` of each ``vertex``, given distinct edges (``source``, ``target``, positive ``weight``).

    Scores start uniform and always sum to 1. Each vertex distributes its score over its outgoing edges
    in proportion to their weights. Dangling vertices distribute theirs evenly across all vertices.
    """
    outflow = edges.groupBy("source").agg(F.expr("double(sum(weight)) AS outflow"))
    shares = lookup(edges, outflow, "source").selectExpr(
        "source", "target", f"{damping}D * weight / outflow AS share"
    )
    vertices = edges.selectExpr("explode(array(source, target)) AS vertex").distinct()
    # Zero-weight self-loops keep vertices without incoming edges from being dropped between iterations.
    transitions = materialize(
        shares.union(vertices.selectExpr("vertex", "vertex", "0D")).hint("rebalance")
    )

    # A vertex's score is the sum of its incoming contributions plus an equal share of the remaining rank.
    inflow = materialize(vertices.selectExpr("vertex AS source", "0D AS received"))
    for _ in range(iterations):
        contribs = _with_score(inflow).join(transitions, "source")
        inflow = materialize(
            contribs.groupBy(F.expr("target AS source")).agg(
                F.expr("sum(score * share) AS received")
            )
        )
    return _with_score(inflow).selectExpr("source AS vertex", "score")


def _with_score(inflow: DataFrame) -> DataFrame:
    base_score = inflow.selectExpr("try_divide(1 - sum(received), count(*))").scalar()
    return inflow.withColumn("score", F.col("received") + base_score)
