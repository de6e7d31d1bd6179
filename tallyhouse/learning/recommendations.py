"""Recommend providers that a buyer has not used yet.

Buyers trade in small communities whose number grows with the service, so a model with a fixed number of
latent factors degrades as the data grows. Instead, label propagation detects the communities, and
providers are ranked by popularity within the buyer's community, then by global popularity. All steps
are linear in the number of buyer-provider pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import bipartite_communities
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import build_ordered_groups, sum_of
from tallyhouse.session import materialize

_PAIR_KEY = ["buyer_id", "provider_id"]


@dataclass(frozen=True)
class Recommendations:
    """Model (``learned``) and baseline (``popular``) rankings as (``buyer_id``, ``rank_number``, ``provider_id``)."""

    learned: DataFrame
    popular: DataFrame

    def hits(self, test_trades: DataFrame) -> DataFrame:
        """Return one row counting the held-out buyer-provider pairs recommended by the model and by the baseline."""
        return (
            test_trades.select(*_PAIR_KEY)
            .distinct()
            .join(
                self.learned.withColumnRenamed("rank_number", "learned"),
                _PAIR_KEY,
                "left",
            )
            .join(
                self.popular.withColumnRenamed("rank_number", "popular"),
                _PAIR_KEY,
                "left",
            )
            .selectExpr(
                "count(learned) AS model",
                "count(popular) AS baseline",
                "count(*) AS held_out_rows",
            )
        )


def build_provider_recommendations(
    trades: DataFrame, top_k: int = 5
) -> Recommendations:
    """Recommend up to ``top_k`` providers per buyer in ``trades``, excluding the buyer and providers already used."""
    pairs = materialize(trades.groupBy(*_PAIR_KEY).agg(F.expr("count(*) AS weight")))
    communities = bipartite_communities(pairs, *_PAIR_KEY, iterations=2)
    # Candidates come from two rankings: scope 0 is the buyer's community and scope 1 is global.
    buyer_scopes = communities.selectExpr(
        "buyer_id", "degree", "stack(2, 0, community, 1, 0L) AS (scope, community)"
    )
    scoped_pairs = pairs.join(buyer_scopes, "buyer_id")
    popularity = scoped_pairs.groupBy("scope", "community", "provider_id").agg(
        F.expr("-count(*) AS descent")
    )
    provider_ranks = (
        build_ordered_groups(
            popularity, ["scope", "community"], ["descent", "provider_id"]
        )
        .fold(place=sum_of(F.lit(1)))
        .rows
    )

    # Only the buyer and their existing providers are excluded, so the top degree + 1 + top_k ranks are enough.
    candidates = materialize(
        lookup(
            buyer_scopes.selectExpr(
                "*", f"explode(sequence(1, degree + 1 + {top_k})) AS place"
            ),
            provider_ranks,
            ["scope", "community", "place"],
        )
        .filter("buyer_id != provider_id")
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr("min(if(scope = 0, place, NULL)) AS circle_place"),
            F.expr("min(if(scope = 1, place, NULL)) AS overall_place"),
        )
        .join(pairs, _PAIR_KEY, "left_anti")
    )
    return Recommendations(
        learned=_select_top_candidates(
            candidates, top_k, "circle_place", "overall_place"
        ),
        popular=_select_top_candidates(candidates, top_k, "overall_place"),
    )


def _select_top_candidates(
    candidates: DataFrame, top_k: int, *rank_cols: str
) -> DataFrame:
    """Return the ``top_k`` candidates for each buyer, ordered by ``rank_cols``.

    Spark also applies the rank limit before the shuffle, so window partitions stay small for high-volume buyers.
    """
    rank_window = Window.partitionBy("buyer_id").orderBy(
        *map(F.asc_nulls_last, rank_cols)
    )
    ranked = candidates.select(
        "buyer_id", F.row_number().over(rank_window).alias("rank_number"), "provider_id"
    )
    return ranked.filter(f"rank_number <= {top_k}")
