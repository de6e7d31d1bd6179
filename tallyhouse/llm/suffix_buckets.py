"""The two NumPy routines used by ``repeated_passages``: initial q-gram bucketing and bucket refinement.

A window is the first ``length`` bytes of a suffix. Both routines take texts as one flat byte array plus
their start offsets, and ignore windows that would cross a text boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import chain_hashes, ranges, find_run_starts

WORD_BYTES = 8

_CACHE_BLOCK = 1 << 15
_SPAN = 4 << 20
_MERGED_WINDOWS = 256


class WindowRuns(NamedTuple):
    """Runs of consecutive windows assigned to the same bucket."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    # Whether the bucket's q-gram is an anchor at more than one position among these runs.
    recurs: np.ndarray


def bucket_window_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, qgram_length: int
) -> Iterator[WindowRuns]:
    """Bucket each window by its anchor (minimizer): its ``qgram_length``-byte substring with the smallest hash.

    The anchor depends only on the window's bytes, so identical windows share a bucket. Most adjacent windows
    do too, so a whole run of suffixes can be shuffled as one row. Long texts are processed in chunks, and a
    text's runs never depend on the texts around it.
    """
    long_texts = np.flatnonzero(np.diff(offsets) > _SPAN)
    span_starts = [
        0,
        *(
            split
            for text_index in long_texts
            for split in range(
                offsets[text_index] + _SPAN, offsets[text_index + 1], _SPAN
            )
        ),
    ]
    for span_start, span_end in pairwise([*span_starts, len(data)]):
        span = data[span_start : span_end + length - 1]
        if len(span) < length:
            continue
        text_bounds = np.clip(offsets - span_start, 0, len(span))
        run_starts, anchor_hashes = _find_anchor_runs(span, length, qgram_length)
        splits = np.sort(
            np.concatenate(
                [run_starts, text_bounds, np.maximum(text_bounds - length + 1, 0)]
            )
        )
        splits = splits[find_run_starts(splits)]
        text_index = np.searchsorted(text_bounds, splits[:-1], "right") - 1
        in_bounds = splits[:-1] + length <= text_bounds[text_index + 1]
        if not in_bounds.any():
            continue
        text_index, start_in_span, window_counts = (
            text_index[in_bounds],
            splits[:-1][in_bounds],
            np.diff(splits)[in_bounds],
        )
        bucket = anchor_hashes[np.searchsorted(run_starts, start_in_span, "right") - 1]
        _, bucket_index, counts = np.unique(
            bucket, return_inverse=True, return_counts=True
        )
        start = span_start + start_in_span - offsets[text_index]
        # Merge adjacent runs in the same bucket, since periodic text moves to an identical anchor every few bytes.
        heads = np.unique(
            np.concatenate(
                [
                    find_run_starts(key)
                    for key in (text_index, bucket, start // _MERGED_WINDOWS)
                ]
            )
        )
        merged_counts = np.add.reduceat(window_counts, heads)
        yield WindowRuns(
            text_index[heads],
            start[heads],
            merged_counts,
            bucket[heads].view(np.int64),
            counts[bucket_index[heads]] > 1,
        )


def _find_anchor_runs(
    data: np.ndarray, length: int, qgram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor hash of each run of windows that share an anchor."""
    position_mask = np.uint64((1 << (_CACHE_BLOCK + length).bit_length()) - 1)
    positions = np.arange(_CACHE_BLOCK + length, dtype=np.uint64)
    block_results = []
    for block_start in range(0, len(data) - length + 1, _CACHE_BLOCK):
        words = _pack_uint64_words(
            data[block_start : block_start + _CACHE_BLOCK + length - 1]
        )
        hashes = chain_hashes(
            _widen_by_doubling(words, WORD_BYTES, qgram_length, chain_hashes),
            np.uint64(qgram_length),
        )
        # Store the position in the low bits so that ties for the minimum hash resolve to the leftmost q-gram.
        minimizers = _widen_by_doubling(
            hashes & ~position_mask | positions[: len(hashes)],
            1,
            length - qgram_length + 1,
            np.minimum,
        )
        run_starts = find_run_starts(minimizers)
        anchors = (minimizers[run_starts] & position_mask).astype(np.int64)
        block_results.append(
            (block_start + run_starts, block_start + anchors, hashes[anchors])
        )
    run_starts, anchors, hashes = map(np.concatenate, zip(*block_results))
    anchor_changes = find_run_starts(anchors)
    return run_starts[anchor_changes], hashes[anchor_changes]


def _pack_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, preserving lexicographic order."""
    return np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=(1,)).astype(
        np.uint64
    )


def _widen_by_doubling(
    values: np.ndarray, width: int, target_width: int, join: Callable[..., np.ndarray]
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` bytes by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = join(values[:-step], values[step:])
        width = width + step
    return values


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are initially bucketed by their first
    eight bytes. A bucket with several members is sorted by the pointers at an offset into each suffix and split
    where those differ. Pointers are updated in place, so each pass builds on all earlier ones and can double
    the sorted depth. The last step is shortened to end at ``depth``.
    """
    pointers = np.full(len(data) + depth, -1)
    pointers[: len(data)] = 0

    def refine(suffixes: np.ndarray, keys: np.ndarray, sorted_depth: int) -> None:
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        old_starts = find_run_starts(pointers[suffixes])
        new_starts = find_run_starts(keys)
        old_sizes = np.diff(old_starts, append=len(keys))
        new_sizes = np.diff(new_starts, append=len(keys))
        pointers[suffixes] += np.repeat(new_starts, new_sizes) - np.repeat(
            old_starts, old_sizes
        )
        tied = suffixes[np.repeat(new_sizes > 1, new_sizes)]
        offset = min(sorted_depth, depth - sorted_depth)
        if offset and tied.size:
            refine(
                tied,
                pointers[tied] * len(pointers) + pointers[tied + offset],
                sorted_depth + offset,
            )

    refine(
        np.arange(len(data)),
        _pack_uint64_words(np.pad(data, (0, WORD_BYTES - 1))),
        WORD_BYTES,
    )
    return pointers[: len(data)]


def flag_unique_windows(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose window occurs exactly once, weighting each text by ``copy_counts``."""
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = ranges(offsets[:-1], window_counts)
    buckets = compute_bucket_pointers(data, length)[starts]
    is_unique = np.zeros(len(data), bool)
    is_unique[starts] = (
        np.bincount(buckets, np.repeat(copy_counts, window_counts))[buckets] == 1
    )
    return is_unique
