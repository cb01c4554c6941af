"""Adaptive PPM code lengths, where each text is modelled by a trie of its own preceding bytes.

Trie updates are vectorized rather than applied byte by byte. A node's count at a position is that
position's rank among those visiting the node, so each depth needs a few sorts of all positions.
"""

import numpy as np

from bizhours.llm.arrays import lengths_to_row_indices, concat_ranges, run_starts

_ESCAPES_PER_STEP = 8192


def adaptive_log_probabilities(
    packed_ngrams: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    """Return the log10 probability of each text, using PPM escape method C with exclusion.

    `lengths` gives the number of positions in each text. Each packed n-gram holds a position's
    symbol in the lowest byte and the preceding `order` bytes in the higher ones.
    """
    text_indices = lengths_to_row_indices(lengths)
    symbols = packed_ngrams & 255
    level = _Level(text_indices, symbols)
    log_probs = np.zeros(len(packed_ngrams))
    log_probs[level.escapes] = -np.log10(256 - level.kinds[level.escapes])
    for depth in range(1, order + 1):
        lower_level = level
        level = _Level(level.nodes << 8 | packed_ngrams >> 8 * depth & 255, symbols)
        escapes = level.escapes
        totals = lower_level.totals[escapes] - level.excluded_from(lower_level)
        log_probs[escapes] += _symbol_log_probability(
            lower_level.counts[escapes],
            totals,
            lower_level.kinds[escapes] - level.kinds[escapes],
        )
    log_probs += _symbol_log_probability(level.counts, level.totals, level.kinds)
    return np.bincount(text_indices, log_probs, len(lengths))


class _Level:
    """Context statistics at one trie depth, as of just before each position.

    For each position's node, `totals` is the number of symbols seen, `kinds` the number of
    distinct symbols and `counts` the occurrences of the position's own symbol. `escapes` lists
    the positions whose symbol is new to their node, ordered by node and then by position.
    """

    def __init__(self, contexts: np.ndarray, symbols: np.ndarray):
        node_order, self.nodes, self.totals = _group_occurrences(contexts)
        edge_order, self._edges, self.counts = _group_occurrences(
            self.nodes << 8 | symbols
        )
        self._timeline = self._edges[edge_order] * len(symbols) + edge_order
        is_new = self.counts[node_order] == 0
        prior_new_counts = np.cumsum(is_new) - is_new
        self.kinds = (
            prior_new_counts[self.nodes + self.totals] - prior_new_counts[self.nodes]
        )
        self.escapes = node_order[is_new]

    def counts_at(self, positions: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
        """Count occurrences of the (context, symbol) pairs at `positions` before `cutoffs`."""
        edges = self._edges[positions]
        return (
            np.searchsorted(self._timeline, edges * len(self.nodes) + cutoffs) - edges
        )

    def excluded_from(self, lower_level: "_Level") -> np.ndarray:
        """Return, per escape, the total count of excluded symbols in the lower-order context."""
        batch_totals = []
        for start in range(0, len(self.escapes), _ESCAPES_PER_STEP):
            positions = self.escapes[start : start + _ESCAPES_PER_STEP]
            num_distinct = self.kinds[positions]
            prior_escapes = self.escapes[
                concat_ranges(
                    start + np.arange(len(positions)) - num_distinct, num_distinct
                )
            ]
            counts = lower_level.counts_at(
                prior_escapes, np.repeat(positions, num_distinct)
            )
            batch_totals.append(
                np.bincount(
                    lengths_to_row_indices(num_distinct), counts, len(positions)
                )
            )
        return np.concatenate(batch_totals)


def _group_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable argsort of `keys`, plus each position's group offset and rank in group."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    group_offsets, ranks = np.empty((2, len(keys)), np.int64)
    group_offsets[order] = np.repeat(starts, np.diff(starts, append=len(keys)))
    ranks[order] = np.arange(len(keys))
    return order, group_offsets, ranks - group_offsets


def _symbol_log_probability(
    counts: np.ndarray, totals: np.ndarray, num_distinct: np.ndarray
) -> np.ndarray:
    """Return a symbol's log10 probability, or the escape's if unseen; 0 for an empty context."""
    numerators = np.where(counts > 0, counts, num_distinct)
    return np.log10(np.maximum(numerators, 1) / np.maximum(totals + num_distinct, 1))
