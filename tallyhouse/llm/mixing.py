"""Mixing sources to target weights by repeating and sampling their documents. Built-in functions only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, lookup
from tallyhouse.operators.ordered import Span, build_ordered_groups, sum_of
from tallyhouse.session import materialize

# A weight per source, 0 for those not named; or weights that repeat over the sources in code point order, null last.
Weights = Mapping[str | None, float] | Sequence[float]


def compute_sampling_rates(
    documents: DataFrame, size: Column, weights: Weights, budget: float, max_rate: float
) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` (their quotient) for each source.

    The sources share ``budget`` times the size of the corpus by weight. No target exceeds ``max_rate`` times
    its source's size; the excess goes to the others by weight, as far as they can take it.
    """
    sizes = materialize(
        documents.groupBy("source").agg(
            F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
        )
    )
    sources = _assign_weights(sizes, weights).withColumn(
        "cap", F.col("source_size") * float(max_rate)
    )
    total = sizes.agg(F.sum("source_size")).first()[0] or 0

    # Sources reach their caps in the order of cap per weight. Supposing that all before a source have, and
    # no other, gives a size per weight that is too low unless the supposition is right.
    fillable = sources.filter("weight > 0").selectExpr(
        "source", "weight", "cap", "cap / weight AS level", "0 AS corpus"
    )
    in_filling_order = build_ordered_groups(
        fillable, ["corpus"], ["level", "source"]
    ).fold(
        capped=sum_of("cap", Span.BEFORE),
        gone=sum_of("weight", Span.BEFORE),
        weights=sum_of("weight", Span.GROUP),
    )
    supposed = (budget * total - F.zeroifnull("capped")) / F.expr(
        "greatest(weights - zeroifnull(gone), weight)"
    )
    level = in_filling_order.rows.agg(F.max(supposed)).first()[0] or 0.0
    return sources.select(
        "source", "source_size", F.least("cap", F.col("weight") * level).alias("target")
    ).withColumn(
        "rate",
        F.least(
            F.expr("zeroifnull(try_divide(target, source_size))"),
            F.lit(float(max_rate)),
        ),
    )


def _assign_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        chosen = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sizes.withColumn("weight", F.coalesce(*chosen, F.lit(0.0)))
    flagged = sizes.selectExpr("*", "source IS NULL AS unnamed", "0 AS corpus")
    ordered = build_ordered_groups(flagged, ["corpus"], ["unnamed", "source"])
    turn = ((F.col("position") - 1) % len(weights)).cast("int")
    return ordered.fold(position=sum_of(F.lit(1))).rows.select(
        *sizes.columns,
        F.lit([float(weight) for weight in weights])[turn].alias("weight"),
    )


def sample_copy_counts(
    documents: DataFrame,
    size: Column,
    weights: Weights,
    budget: float,
    max_rate: float,
    seed: int = 0,
) -> DataFrame:
    """Each input row as the struct ``document``, with the columns of ``source_rates`` and its number of ``copies``.

    That is the whole part of its source's rate, and one more with the probability of the fraction. The draw
    is a hash of ``doc_id`` and ``seed``, so reruns and retried tasks agree.

    Documents without a source form one source, a null size counts as 0, and a source of size 0 gives
    nothing. Repeated rows each count; rows with equal or null ids share their draw. No rows give no rows.
    """
    # Wrapped in an array, a null source is a key like any other.
    key = F.array("source").alias("key")
    rates = broadcast_if_small(
        compute_sampling_rates(documents, size, weights, budget, max_rate).select(
            key, "*"
        )
    )
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "document.doc_id"), 11
    ) / float(2**53)
    copies = F.floor("rate") + (uniform < F.col("rate") - F.floor("rate")).cast("long")
    return lookup(
        documents.select(key, F.struct("*").alias("document")), rates, "key"
    ).select(
        "document", "source", "source_size", "target", "rate", copies.alias("copies")
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Weights,
    budget: float,
    max_rate: float,
    seed: int = 0,
) -> DataFrame:
    """The mix: every row with all its columns unchanged, as many times as ``draw_copies`` says."""
    drawn = sample_copy_counts(documents, size, weights, budget, max_rate, seed)
    return drawn.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )
