"""Shingling, min-max hash signatures (Ji et al., 2013), and exact pairwise Jaccard comparison."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import chain_hashes, find_run_starts, split_words

# Each LSH band holds the minimum and maximum hash for this many permutations.
_PERMUTATIONS_PER_BAND = 3
# A set becomes a candidate only if it collides with other sets in at least this many bands.
MIN_MATCHING_BANDS = 2

_HASH_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 4096


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words forms a single shingle, or none if it has no words.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    ngram_hashes = [vocab_hashes[encoded.indices.to_numpy()]]
    for width_index in range(1, width):
        ngram_hashes.append(
            chain_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][width_index:])
        )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        width_index = max(min(width, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[width_index][start : end - width_index])
        yield shingles[find_run_starts(shingles)]


def compute_required_bands(similarity: float, miss_rate: float) -> int:
    """Return the minimum band count with a false negative rate of at most ``miss_rate`` at ``similarity``.

    A pair is missed if it matches in fewer than two bands.
    """
    match_prob = similarity ** (2 * _PERMUTATIONS_PER_BAND)
    return next(
        bands
        for bands in count(MIN_MATCHING_BANDS)
        if (1 - match_prob) ** bands
        + bands * match_prob * (1 - match_prob) ** (bands - 1)
        <= miss_rate
    )


class MinMaxHasher:
    """Keeps a set's minimum and maximum hash per permutation, so one evaluation gives two signature values.

    For either value, the collision probability of two sets equals their Jaccard similarity. The minimum and
    maximum are sampled without replacement, which slightly reduces the variance of the similarity estimate.
    """

    def __init__(self, bands: int, seed: int) -> None:
        coefficients = (
            np.random.SeedSequence(seed)
            .generate_state(2 * bands * _PERMUTATIONS_PER_BAND)
            .reshape(2, -1, 1)
        )
        # An odd multiplier makes the affine map a permutation of the 32-bit integers.
        self._factors = coefficients[0] | np.uint32(1)
        self._shifts = coefficients[1]
        self._bands = bands

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a shingle set, with one (minimum, maximum) row per permutation."""
        min_max = np.zeros((2, len(self._factors)), np.uint32)
        min_max[0] = np.iinfo(np.uint32).max
        for start in range(0, len(shingles), _HASH_BATCH_SIZE):
            permuted = self._factors * shingles[
                start : start + _HASH_BATCH_SIZE
            ].astype(np.uint32)
            permuted += self._shifts
            np.minimum(min_max[0], permuted.min(axis=1), out=min_max[0])
            np.maximum(min_max[1], permuted.max(axis=1), out=min_max[1])
        return min_max.T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return LSH bucket keys, with one row per signature and one column per band."""
        band_values = signatures.astype(np.uint64).reshape(
            len(signatures), self._bands, -1
        )
        band_ids = np.broadcast_to(
            np.arange(1, self._bands + 1, dtype=np.uint64), band_values.shape[:2]
        )
        return reduce(chain_hashes, np.moveaxis(band_values, 2, 0), band_ids).view(
            np.int64
        )


def find_similar_pairs(shingle_sets: pa.ChunkedArray, percent: int) -> np.ndarray:
    """Return a square boolean matrix marking pairs of distinct rows with Jaccard similarity of at least ``percent``."""
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(shingle_sets).to_numpy()
    sort_order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[sort_order]), append=len(sort_order))
    rows = np.repeat(np.arange(len(sizes)), sizes)[sort_order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )

    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_starts = find_run_starts(columns // _COLUMN_BATCH_SIZE)
    for start, end in zip(batch_starts, [*batch_starts[1:], len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return 100 * intersection_sizes >= percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
