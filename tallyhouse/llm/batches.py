"""Arrow and NumPy helpers for the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1_000_000


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of ``column`` data each, to bound per-task memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts((np.cumsum(sizes) - sizes) // _SLICE_BYTES)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            parts.offsets.to_numpy()
        ],
    )


class WordCache:
    """A per-task cache of an expensive batch function's result for each word, cleared when it grows too large."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], value_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._value_type = value_type
        self._known: dict[str, object] = {}

    def values(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only cache misses."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_misses = [word for word in distinct_words if word not in self._known]
        self._known.update(zip(cache_misses, self._compute(cache_misses), strict=True))
        return pa.array(
            [self._known[word] for word in distinct_words], self._value_type
        ).take(encoded.indices)


def chain_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two arrays of unsigned 64-bit hashes element-wise. The result depends on argument order."""
    mixed = earlier * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += later
    return mixed
