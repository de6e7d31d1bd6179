"""Bin packing of pieces into sequences, using linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is computed from a histogram of piece lengths and describes batches of sequences with the
same layout, so its size depends on the sequence capacity rather than on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# The configuration LP stops once it is provably within this relative gap of its optimum.
_OPTIMALITY_GAP = 1e-4
# Degenerate pivots could cycle. Every basis is a feasible packing, so stopping early drops no pieces.
_MAX_PRICING_ITERATIONS = 1000


class Layout(NamedTuple):
    """A batch of ``sequences`` sequences, each holding one piece per entry of ``lengths``, in that order."""

    sequences: int
    lengths: tuple[int, ...]


def plan_layouts(
    length_counts: Mapping[int, int], capacity: int, small_share: float, groups: int
) -> list[Layout]:
    """Return layouts with exactly ``length_counts[length]`` slots per length, none exceeding ``capacity``.

    Lengths above ``small_share`` of the capacity are split into ``groups`` groups of equal piece count
    and rounded up to the group maximum. A linear program packs the rounded sizes, which are then
    replaced by the actual lengths. Small pieces, and any left over from rounding down the LP solution,
    are packed with best-fit decreasing.
    """
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if small_share * capacity < length < capacity
    }
    remaining_counts = Counter(
        {
            length: count
            for length, count in length_counts.items()
            if length not in large_counts
        }
    )
    queues = _round_up_in_groups(large_counts, groups)
    demand = {size: sum(count for _, count in queue) for size, queue in queues.items()}
    layouts = [
        actual
        for rounded in _solve_cutting_stock(demand, capacity)
        for actual in _restore_actual_lengths(rounded, queues)
    ]
    for queue in queues.values():
        for length, count in queue:
            remaining_counts[length] += count
    return _pack_best_fit_decreasing(layouts, remaining_counts, capacity)


def _round_up_in_groups(
    length_counts: Mapping[int, int], groups: int
) -> dict[int, deque[list[int]]]:
    """Map each group's maximum length to a queue of the [length, count] pairs rounded up to it."""
    pieces_per_group = -(-sum(length_counts.values()) // groups)
    queues = defaultdict(deque)
    rounded_size = free_slots = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size = length
                free_slots = pieces_per_group
            num_assigned = min(count, free_slots)
            queues[rounded_size].append([length, num_assigned])
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return queues


def _solve_cutting_stock(demand: Mapping[int, int], capacity: int) -> list[Layout]:
    """Solve the cutting-stock LP relaxation by simplex with column generation, and round the solution down."""
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    basis = np.eye(len(sizes), dtype=np.int64)
    basis_inverse = np.eye(len(sizes))
    # Perturb each demand by a different amount, since equal demands would tie in every ratio test.
    solution = (
        np.array([demand[size] for size in sizes])
        + np.sqrt(np.arange(1, len(sizes) + 1)) * 1e-5
    )
    for _ in range(_MAX_PRICING_ITERATIONS):
        columns = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        for num_pivots in range(len(sizes)):
            column_values = columns @ basis_inverse.sum(axis=0)
            if column_values.max() < 1 + _OPTIMALITY_GAP:
                break
            entering_column = columns[column_values.argmax()]
            direction = basis_inverse @ entering_column
            ratios = np.where(
                direction > _TOLERANCE,
                solution / np.maximum(direction, _TOLERANCE),
                np.inf,
            )
            leaving = ratios.argmin()
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            basis[leaving], basis_inverse[leaving], solution[leaving] = (
                entering_column,
                pivot_row,
                ratios[leaving],
            )
        else:
            continue
        if not num_pivots:
            break
    return [
        Layout(int(count + 1e-3), tuple(np.repeat(sizes, pattern)[::-1].tolist()))
        for pattern, count in zip(basis, solution)
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value packing pattern that includes it, as a row of counts per size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        num_fitting = np.searchsorted(sizes, capacities[-1], "right")
        remaining = capacities[:, None] - sizes[:num_fitting]
        values = np.where(
            remaining >= 0, best_value[remaining] + dual_prices[:num_fitting], 0
        )
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    patterns = np.eye(len(sizes))
    capacities = capacity - sizes
    while (active_rows := np.flatnonzero(last_item[capacities] >= 0)).size:
        added_items = last_item[capacities[active_rows]]
        patterns[active_rows, added_items] += 1
        capacities[active_rows] -= sizes[added_items]
    return patterns


def _restore_actual_lengths(
    rounded_layout: Layout, queues: Mapping[int, deque[list[int]]]
) -> list[Layout]:
    """Replace rounded sizes with actual piece lengths, consuming them from each group's queue."""

    def fill_slot(layout: Layout, queue: deque[list[int]]) -> Iterator[Layout]:
        num_unfilled = layout.sequences
        while num_unfilled and queue:
            num_assigned = min(num_unfilled, queue[0][1])
            yield Layout(num_assigned, (*layout.lengths, queue[0][0]))
            num_unfilled -= num_assigned
            queue[0][1] -= num_assigned
            if not queue[0][1]:
                queue.popleft()
        if num_unfilled:
            yield Layout(num_unfilled, layout.lengths)

    layouts = [Layout(rounded_layout.sequences, ())]
    for size in rounded_layout.lengths:
        layouts = [
            extended
            for layout in layouts
            for extended in fill_slot(layout, queues[size])
        ]
    return [layout for layout in layouts if layout.lengths]


def _pack_best_fit_decreasing(
    layouts: list[Layout], length_counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, opening a new one if needed."""

    def get_free_space(layout: Layout) -> int:
        return capacity - sum(layout.lengths)

    sorted_layouts = sorted(layouts, key=get_free_space)
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            index = bisect_left(sorted_layouts, length, key=get_free_space)
            best_fit = (
                sorted_layouts.pop(index)
                if index < len(sorted_layouts)
                else Layout(count, ())
            )
            # The selected sequence remains the best fit for pieces of this length until it runs out of space.
            pieces_per_sequence = min(get_free_space(best_fit) // length, count)
            num_filled = min(best_fit.sequences, count // pieces_per_sequence)
            insort(
                sorted_layouts,
                Layout(num_filled, best_fit.lengths + (length,) * pieces_per_sequence),
                key=get_free_space,
            )
            if best_fit.lengths and num_filled < best_fit.sequences:
                insort(
                    sorted_layouts,
                    Layout(best_fit.sequences - num_filled, best_fit.lengths),
                    key=get_free_space,
                )
            count -= num_filled * pieces_per_sequence
    return sorted_layouts
