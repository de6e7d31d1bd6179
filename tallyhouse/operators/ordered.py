"""Skew-tolerant running aggregates (sum, min, max and last value) over groups of any size.

A window sends a whole group to one task, which fails once a single account or job holds a large
share of a table. Instead, rows are range-partitioned by (group, order) into slices of similar size, so
a large group spans many slices. Each slice evaluates the window locally and merges in a one-row
aggregate of the group's other slices. Only split groups need these aggregates, and each slice boundary
splits at most one group, so there are fewer than two per slice and they are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialize

_SLICE = "_slice"


class Span(Enum):
    """Upper bound of a window frame that starts at the first row of the group."""

    BEFORE = -1
    SO_FAR = Window.currentRow
    GROUP = Window.unboundedFollowing


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged with ``join(earlier, later)``."""

    value: Column | str
    span: Span
    aggregate: Callable[[Column | str], Column]
    join: Callable[[Column, Column], Column]
    depends_on_order: bool = False

    def summary(self, order_cols: Sequence[str]) -> Column:
        """Return the partial aggregate for a whole slice, whose rows may be unsorted."""
        if self.depends_on_order:
            return F.max_by(
                self.value, F.when(F.isnotnull(self.value), F.struct(*order_cols))
            )
        return self.aggregate(self.value)


def sum_of(value: Column | str, span: Span = Span.SO_FAR) -> MergeableAggregate:
    """Build an aggregate for the sum of ``value``; null if the frame has no non-null values."""
    return MergeableAggregate(
        value,
        span,
        F.sum,
        lambda earlier, later: F.coalesce(earlier + later, earlier, later),
    )


def min_of(value: Column | str, span: Span = Span.SO_FAR) -> MergeableAggregate:
    """Build an aggregate for the minimum ``value``; null if the frame has no non-null values."""
    return MergeableAggregate(value, span, F.min, F.least)


def max_of(value: Column | str, span: Span = Span.SO_FAR) -> MergeableAggregate:
    """Build an aggregate for the maximum ``value``; null if the frame has no non-null values."""
    return MergeableAggregate(value, span, F.max, F.greatest)


def last_of(value: Column | str, span: Span = Span.SO_FAR) -> MergeableAggregate:
    """Build an aggregate for the last non-null ``value``; null if the frame has none."""
    return MergeableAggregate(
        value,
        span,
        aggregate=lambda values: F.last(values, ignorenulls=True),
        join=lambda earlier, later: F.coalesce(later, earlier),
        depends_on_order=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by ``build_ordered_groups``. ``fold`` adds aggregates and ``rows`` returns the result."""

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregate columns added so far."""
        return self.sliced.drop(_SLICE)

    def fold(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add a column for each aggregate. Chained calls may reference columns added by earlier ones."""
        slice_cols = [*self.group, _SLICE]
        carryover = self._carried(aggregates)
        join_cond = F.expr(
            " AND ".join(f"{column} <=> _at_{column}" for column in slice_cols)
        )
        window = Window.partitionBy(*slice_cols).orderBy(*self.order)

        def merge_partials(name: str, agg: MergeableAggregate) -> Column:
            local = agg.aggregate(agg.value).over(
                window.rowsBetween(Window.unboundedPreceding, agg.span.value)
            )
            carry = F.col(f"_carry_{name}")
            return (
                F.coalesce(carry, local)
                if agg.span is Span.GROUP
                else agg.join(carry, local)
            )

        aggregated = self.sliced.join(
            F.broadcast(carryover), join_cond, "left"
        ).withColumns(
            {name: merge_partials(name, agg) for name, agg in aggregates.items()}
        )
        return OrderedGroups(
            aggregated.drop(*carryover.columns), self.group, self.order
        )

    def _carried(self, aggregates: dict[str, MergeableAggregate]) -> DataFrame:
        """For each slice of a split group, aggregate the preceding slices, or all slices for ``GROUP`` frames."""
        partials = self.sliced.groupBy(*self.group, _SLICE).agg(
            *(
                agg.summary(self.order).alias(f"_part_{name}")
                for name, agg in aggregates.items()
            )
        )
        window = Window.partitionBy(*self.group).orderBy(_SLICE)
        preceding_slices = window.rowsBetween(
            Window.unboundedPreceding, Span.BEFORE.value
        )
        all_slices = window.rowsBetween(Window.unboundedPreceding, Span.GROUP.value)
        return partials.select(
            *(F.expr(f"{column} AS _at_{column}") for column in (*self.group, _SLICE)),
            F.count(_SLICE).over(all_slices).alias("_slices"),
            *(
                agg.aggregate(f"_part_{name}")
                .over(all_slices if agg.span is Span.GROUP else preceding_slices)
                .alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            ),
        ).filter("_slices > 1")


def build_ordered_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Range-partition ``df`` for running aggregates. ``order_cols`` sort ascending and must be unique per group."""
    sliced = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        _SLICE, F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize once to give the partial aggregates and the rows the same slices.
    return OrderedGroups(materialize(sliced), tuple(group_cols), tuple(order_cols))
