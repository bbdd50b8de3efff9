"""Find pairs of 64-bit values within a given Hamming distance using a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Node pairs are expanded depth-first in batches of this size to bound the join's memory usage.
_PAIRS_AT_ONCE = 1 << 16


class Tries:
    """A path-compressed binary trie for each run of a sorted array of distinct unsigned values.

    Node i < n is the leaf for value i. Node n + i is the branch node between values i and i + 1.
    """

    def __init__(self, values: np.ndarray, run_starts: np.ndarray) -> None:
        num_values = len(values)
        # Mask the highest bit in which adjacent values differ and every bit below it.
        suffix_masks = values[:-1] ^ values[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> np.uint64(shift)
        heights = np.bitwise_count(suffix_masks)
        heights[run_starts[1:] - 1] = 0

        self._value = np.concatenate([values, values[:-1]])
        self._open = np.concatenate([np.zeros(num_values, np.uint64), suffix_masks])
        self._zero, self._one = np.zeros((2, len(self._value)), np.intp)
        # Merge subtrees bottom-up. Each subtree is indexed by both its first and its last leaf.
        roots = np.arange(num_values)
        opposite_end = np.arange(num_values)
        for height in np.unique(heights[heights > 0]):
            splits = np.flatnonzero(heights == height)
            self._zero[num_values + splits], self._one[num_values + splits] = (
                roots[splits],
                roots[splits + 1],
            )
            first = opposite_end[splits]
            last = opposite_end[splits + 1]
            opposite_end[first], opposite_end[last] = last, first
            roots[first] = roots[last] = num_values + splits
        self._branches = num_values + np.flatnonzero(heights)

    def close_pairs(self, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs in each run with Hamming distance at most `budget`, once each.

        Two values share a prefix until they branch, so traversal starts from the children of
        each branch node.
        """
        stack = [(self._zero[self._branches], self._one[self._branches])]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_AT_ONCE:
                stack.append((left[_PAIRS_AT_ONCE:], right[_PAIRS_AT_ONCE:]))
                left = left[:_PAIRS_AT_ONCE]
                right = right[:_PAIRS_AT_ONCE]
            left_mask = self._open[left]
            right_mask = self._open[right]
            suffix_mask = left_mask | right_mask
            distances = np.bitwise_count(
                (self._value[left] ^ self._value[right]) & ~suffix_mask
            )
            within_budget = distances <= budget
            is_match = within_budget & (suffix_mask == 0)
            if is_match.any():
                yield left[is_match], right[is_match]
            to_expand = within_budget & ~is_match
            if to_expand.any():
                left = left[to_expand]
                right = right[to_expand]
                swap = (left_mask < right_mask)[to_expand]
                higher = np.where(swap, right, left)
                lower = np.where(swap, left, right)
                children = np.concatenate([self._zero[higher], self._one[higher]])
                stack.append((children, np.tile(lower, 2)))
