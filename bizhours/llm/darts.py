"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020)."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from bizhours.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
    run_starts,
)
from bizhours.llm.words import WHITESPACE_LOWER_TABLE, Words, window_hashes

# Map the top 16 bits of an area's hash to its dart count, which is Poisson with mean 1.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty weighted sets in CSR layout: set `i` is `elements[bounds[i]:bounds[i + 1]]`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(
        cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int
    ) -> "WeightedSets":
        """Build each text's set of word shingles, weighted by 1 + ln(count).

        A text with fewer than `shingle_size` words produces a single shingle.
        """
        words = Words(texts, WHITESPACE_LOWER_TABLE)
        offsets = lengths_to_offsets(np.maximum(words.counts, shingle_size))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        n_shingles = np.diff(offsets) - shingle_size + 1
        shingles = window_hashes(padded, shingle_size)[
            concat_ranges(offsets[:-1], n_shingles)
        ]

        row_bits = len(n_shingles).bit_length()
        keys = (
            lengths_to_row_indices(n_shingles).astype(np.uint64) << 64 - row_bits
            | shingles >> row_bits
        )
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        weights = 1 + np.log(np.diff(starts, append=len(keys)))
        return cls(
            shingles[order[starts]],
            weights,
            np.searchsorted(starts, lengths_to_offsets(n_shingles)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.bounds[:-1])


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Compute a DartMinHash signature of `length` values for each set.

    Two signatures match at each coordinate with probability equal to the weighted Jaccard
    similarity of their sets.

    Each element's hash seeds a Poisson process of points (darts) on a weight-by-rank plane. A dart
    hits a set if it lies below the element's weight in that set. Each dart maps to one coordinate,
    which keeps the lowest-ranked hit. Ranks are scanned in regions of doubling height until a set
    has a hit in every coordinate, so the cost per set is about its number of elements plus
    `length * ln(length)`, rather than their product.
    """
    set_indices = lengths_to_row_indices(sets.sizes)
    min_ranks = np.full(len(sets.sizes) * length, np.inf)
    signatures = np.zeros(len(min_ranks), np.uint64)
    pending = np.arange(len(set_indices))
    for rank_region in count():
        active = pending
        for weight_region in count():
            active = active[sets.weights[active] > 2**weight_region - 1]
            if not len(active):
                break
            hit_indices, darts, ranks = _find_dart_hits(
                sets.elements[active], sets.weights[active], weight_region, rank_region
            )
            coordinates = ((darts * GOLDEN_GAMMA >> 32) * length >> 32).view(np.int64)
            slots = (set_indices[active] * length)[hit_indices] + coordinates
            np.minimum.at(min_ranks, slots, ranks)
            min_indices = np.flatnonzero(min_ranks[slots] == ranks)
            signatures[slots[min_indices]] = darts[min_indices]
        is_incomplete = np.isinf(min_ranks).reshape(-1, length).any(axis=1)
        pending = pending[is_incomplete[set_indices[pending]]]
        if not len(pending):
            return signatures.reshape(-1, length)


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into `bands` equal LSH bands and hash each band to a 64-bit key."""
    keys = np.arange(bands, dtype=np.uint64)
    for values in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)


def _find_dart_hits(
    elements: np.ndarray, weights: np.ndarray, weight_region: int, rank_region: int
):
    """Return the element index, hash and rank of each dart hit in one region.

    Region `n` of either axis spans 2^n - 1 to 2^(n+1) - 1. The weight and rank regions form a grid
    of unit areas. Only the columns that start below an element's weight are sampled.
    """
    n_cols, n_rows = 2**rank_region, 2**weight_region
    col_limits = np.minimum((weights - (n_rows - 1)) * n_cols / n_rows, n_cols)
    area_counts = np.ceil(col_limits).astype(np.int64) * n_rows
    element_idx = lengths_to_row_indices(area_counts)
    area_idx = concat_ranges(0, area_counts)
    region_hashes = mix64(elements ^ np.uint64(weight_region << 8 | rank_region))
    area_hashes = mix64(region_hashes[element_idx] + area_idx.view(np.uint64))

    dart_counts = _DART_COUNT_LOOKUP[(area_hashes >> 48).view(np.int64)]
    dart_to_area = lengths_to_row_indices(dart_counts)
    darts = mix64(
        area_hashes[dart_to_area] + concat_ranges(0, dart_counts).view(np.uint64)
    )
    element_idx = element_idx[dart_to_area]
    area_idx = area_idx[dart_to_area]
    if (col_limits < n_cols).any():
        is_hit = (area_idx >> weight_region) + (
            darts & 0xFFFFFF
        ) / 2**24 < col_limits[element_idx]
        element_idx = element_idx[is_hit]
        area_idx = area_idx[is_hit]
        darts = darts[is_hit]
    rank_offsets = (area_idx & n_rows - 1) + (darts >> 24).view(np.int64) / 2**40
    return element_idx, darts, n_cols - 1 + rank_offsets * (n_cols / n_rows)
