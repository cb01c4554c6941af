"""Batch-updated top-k lists, such as nearest neighbours per node or search beams per query."""

from collections.abc import Iterator

import numpy as np

from bizhours.llm.arrays import run_starts

_CHUNK_BYTES = 2 << 20
_MAX_PENDING_CANDIDATES = 2_000_000


def iter_chunks(num_rows: int, row_bytes: int) -> Iterator[slice]:
    """Split `num_rows` rows into slices small enough to fit in the CPU cache."""
    chunk_size = max(_CHUNK_BYTES // row_bytes, 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


class TopKLists:
    """A batch of lists, each holding its `k` highest-scoring distinct items, best first.

    List and item ids start at 0. Each entry packs the list id, score, item id and a `fresh` flag
    into 64 bits, in that order, so that a single sort ranks all lists. Empty slots hold the
    sentinel item `num_items` with a score of negative infinity. With `others_only`, self-matches
    (item id equal to list id) are excluded.
    """

    def __init__(
        self, num_lists: int, num_items: int, k: int, others_only: bool = False
    ):
        self._others_only = others_only
        self._item_bits = num_items.bit_length() + 1
        self._score_bits = min(32, 64 - self._item_bits - num_lists.bit_length())
        self._low_bits = self._item_bits + self._score_bits
        self._floors = np.full(num_lists, -np.inf, np.float32)
        sentinels = self._by_item(
            np.arange(num_lists), np.full(num_lists, num_items), self._floors, fresh=0
        )
        self._entries = np.repeat(
            self._rotated(sentinels, self._score_bits)[:, None], k, axis=1
        )
        self._offers, self._waiting = [], 0

    def items(self) -> np.ndarray:
        """Return the item ids, one row per list."""
        return self._items_of(self._entries)

    def scores(self) -> np.ndarray:
        """Return the scores, aligned with `items()`."""
        return self._scores_of(self._entries)

    def refuse_below(self, thresholds: np.ndarray) -> None:
        """Raise the per-list thresholds that scores must exceed in `offer`, even for empty slots."""
        self._floors = np.maximum(self._floors, thresholds)

    def offer(
        self, list_ids, item_ids, scores: np.ndarray, mask: np.ndarray | None = None
    ) -> None:
        """Buffer `item_ids[g, i]` for `list_ids[g, j]` with `scores[g, i, j]` until `merge`."""
        above_threshold = scores > self._floors.take(list_ids)[:, None, :]
        score_indices = np.flatnonzero(
            above_threshold if mask is None else above_threshold & mask
        )
        item_indices = score_indices // list_ids.shape[1]
        list_indices = (
            score_indices
            + (item_indices // item_ids.shape[1] - item_indices) * list_ids.shape[1]
        )
        self.offer_pairs(
            list_ids.take(list_indices),
            item_ids.take(item_indices),
            scores.take(score_indices),
        )

    def offer_pairs(
        self, list_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer candidates given as parallel arrays of list ids, item ids and scores."""
        candidates = self._by_item(list_ids, item_ids, scores, fresh=1)
        self._offers.append(
            candidates[list_ids != item_ids] if self._others_only else candidates
        )
        self._waiting += len(list_ids)
        if self._waiting > _MAX_PENDING_CANDIDATES:
            self.merge()

    def merge(self) -> None:
        """Merge the buffered candidates into the lists, flagging newly added items as fresh."""
        candidates = np.concatenate([np.empty(0, np.uint64), *self._offers])
        self._offers, self._waiting = [], 0
        candidates.sort()
        list_prefixes = (
            np.arange(len(self._entries) + 1, dtype=np.uint64) << self._low_bits
        )
        offsets = np.searchsorted(candidates, list_prefixes)
        k = self._entries.shape[1]
        affected_ids = np.flatnonzero(np.diff(offsets))
        for chunk in iter_chunks(len(affected_ids), 128 * k):
            list_ids = affected_ids[chunk]
            existing = np.sort(self._rotated(self._entries[list_ids], self._item_bits))
            merged = np.append(
                existing, candidates[offsets[list_ids[0]] : offsets[list_ids[-1] + 1]]
            )
            merged.sort(kind="stable")
            merged = self._rotated(
                merged[run_starts(merged >> self._score_bits + 1)], self._score_bits
            )
            merged.sort()
            starts = np.searchsorted(merged, list_prefixes[list_ids])
            last_indices = np.append(starts[1:], len(merged)) - 1
            top_k = merged[
                np.minimum(starts[:, None] + np.arange(k), last_indices[:, None])
            ]
            self._entries[list_ids] = top_k
        self.refuse_below(self._scores_of(self._entries[:, -1]))

    def take_fresh(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the mask and ids of each list's top `limit` fresh items and clear their flags."""
        selected = np.empty(self._entries.shape, bool)
        item_ids = []
        for chunk in iter_chunks(len(selected), 32 * selected.shape[1]):
            entries = self._entries[chunk]
            fresh = (entries & 1).astype(bool)
            selected[chunk] = fresh & (fresh.cumsum(axis=1, dtype=np.int32) <= limit)
            entries ^= selected[chunk]
            item_ids.append(
                self._items_of(entries.take(np.flatnonzero(selected[chunk])))
            )
        return selected, np.concatenate(item_ids)

    def _by_item(self, list_ids, item_ids, scores, fresh: int) -> np.ndarray:
        """Pack entries with the score in the lowest bits, so sorting groups duplicate items."""
        keys = (
            list_ids.astype(np.uint64) << self._item_bits
            | item_ids.astype(np.uint64) << 1
            | fresh
        )
        encoded_scores = (
            _flip_float_bits(scores.view(np.int32)).view(np.uint32)
            >> 32 - self._score_bits
        )
        return keys << self._score_bits | encoded_scores

    def _rotated(self, entries: np.ndarray, num_bits: int) -> np.ndarray:
        """Rotate the bits below the list id right by `num_bits`."""
        payload = entries & (1 << self._low_bits) - 1
        return (
            entries ^ payload
            | (payload & (1 << num_bits) - 1) << self._low_bits - num_bits
            | payload >> num_bits
        )

    def _items_of(self, entries: np.ndarray) -> np.ndarray:
        return (entries.astype(np.int32) & (1 << self._item_bits) - 1) >> 1

    def _scores_of(self, entries: np.ndarray) -> np.ndarray:
        encoded_scores = (entries >> self._item_bits).astype(
            np.uint32
        ) << 32 - self._score_bits
        return _flip_float_bits(encoded_scores.view(np.int32)).view(np.float32)


def _flip_float_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bits to or from keys whose unsigned order is descending float order."""
    return bits ^ (~bits >> 31 & 0x7FFFFFFF)
