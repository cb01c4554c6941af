"""Word sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence, template: Sequence) -> list[Pair]:
    """Return increasing index pairs that align matching words in `text` and `template`.

    The anchors are the longest common subsequence of the words that occur exactly once in both.
    The gaps between anchors are aligned in the same way, since more words are unique within a
    gap. In a gap without anchors, only the common prefix and suffix are matched.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        left_pos, right_pos = _unique_positions(text, left), _unique_positions(
            template, right
        )
        anchors = longest_increasing_subsequence(
            [(left_pos[w], right_pos[w]) for w in left_pos if w in right_pos]
        )
        pairs += anchors
        if anchors:
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            )
            gaps += filter(all, new_gaps)
            continue
        for end, rest in ((-1, slice(None, -1)), (0, slice(1, None))):
            while left and right and text[left[end]] == template[right[end]]:
                pairs.append((left[end], right[end]))
                left, right = left[rest], right[rest]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    tails, piles = [], []
    for pair in pairs:
        pile_idx = bisect_left(tails, pair[1])
        tails[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_positions(words: Sequence, positions: range) -> dict:
    counts = Counter(words[positions.start : positions.stop])
    return {words[i]: i for i in positions if counts[words[i]] == 1}
