"""Frequent itemset mining on weighted baskets, with measures summed over the baskets containing each itemset.

MLlib's FP-growth supports neither weights nor measures, and sends all baskets with a popular item to
one task. This implementation merges identical baskets and uses only aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rows import union_all
from tallyhouse.session import materialize

# Once every basket has at most this many candidate items left, all their subsets are counted in one pass.
_MAX_ENUMERABLE_ITEMS = 10


def frequent_itemsets(
    baskets: DataFrame, weight_col: str, min_weight: int, measures: Sequence[str] = ()
) -> DataFrame:
    """Return each non-empty, sorted ``itemset`` in the baskets' ``items`` with weighted support >= ``min_weight``.

    The result includes the sums of ``weight_col`` and ``measures`` over the baskets containing the itemset. Itemsets
    grow by one item per iteration, and each basket is pruned to the later items that are frequent with its prefix.
    """
    sum_cols = [weight_col, *measures]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in sum_cols]

    def find_frequent(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("itemset")
            .agg(*sum_exprs)
            .filter(f"{weight_col} >= {min_weight}")
        )

    frequent_levels = []
    pending = baskets.selectExpr(
        "slice(items, 1, 0) AS prefix", "array_distinct(items) AS items", *sum_cols
    )
    while True:
        merged = (
            pending.filter("size(items) > 0").groupBy("prefix", "items").agg(*sum_exprs)
        )
        extended = (
            materialize(merged.withColumn("basket", F.monotonically_increasing_id()))
            .selectExpr("basket", "prefix", "explode(items) AS item", *sum_cols)
            .selectExpr("*", "array_append(prefix, item) AS itemset")
        )
        frequent_levels.append(materialize(find_frequent(extended)))
        pruned = materialize(
            extended.join(frequent_levels[-1], "itemset", "left_semi")
            .groupBy("basket", "prefix", *sum_cols)
            .agg(F.expr("sort_array(collect_list(item)) AS items"))
            .groupBy("prefix", "items")
            .agg(*sum_exprs)
        )
        if pruned.filter(f"size(items) > {_MAX_ENUMERABLE_ITEMS}").isEmpty():
            return union_all(
                [*frequent_levels, find_frequent(_expand_prefixes(pruned))]
            )
        pending = pruned.selectExpr(
            "*", "posexplode(items) AS (place, item)"
        ).selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(items, place + 2, size(items)) AS items",
            *sum_cols,
        )


def _expand_prefixes(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per extension of its prefix by two or more of its items."""
    return (
        baskets.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(items)) - 1)) AS chosen"
        )
        .filter("bit_count(chosen) > 1")
        .selectExpr(
            "*",
            "concat(prefix, filter(items, (item, place) -> bit_get(chosen, place) = 1)) AS itemset",
        )
    )
