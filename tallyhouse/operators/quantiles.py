"""Exact quantiles for groups too large for ``percentile``, which collects all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import Span, build_ordered_groups, sum_of


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **fractions: float
) -> DataFrame:
    """Return one row per group with ``value_count`` and a quantile column per named fraction, ignoring nulls.

    For n values sorted in ascending order, quantile q is the value at zero-based position
    q(n-1), with linear interpolation. Decimal inputs produce exact decimal quantiles.
    """
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(F.expr("count(*) AS _copies"))
    )
    ranked = build_ordered_groups(counts_df, group_cols, [value_col]).fold(
        _through=sum_of("_copies"), _n=sum_of("_copies", Span.GROUP)
    )

    def build_quantile_expr(fraction: float) -> Column:
        lower_sql = f"min(CASE WHEN _through > floor({fraction}BD * (_n - 1)) THEN {value_col} END)"
        upper_sql = f"min(CASE WHEN _through > ceil({fraction}BD * (_n - 1)) THEN {value_col} END)"
        return F.expr(
            f"{lower_sql} + ({fraction}BD * (max(_n) - 1) % 1) * ({upper_sql} - {lower_sql})"
        )

    return ranked.rows.groupBy(*group_cols).agg(
        F.expr("max(_n) AS value_count"),
        *(
            build_quantile_expr(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )
