"""Threshold retrieval from an inverted index using block-max WAND.

Implements Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011), with a
fixed threshold instead of a top-k heap. The thousands of queries in a block of text advance in
lockstep, so each step takes only a few vectorized array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from clicksieve.llm.blocks import (
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    sizes_to_offsets,
)

_POSTING_BITS = 32


class BlockMaxIndex:
    """Posting lists with positive integer weights and a maximum weight per block.

    Term and entry ids are contiguous and start at 0. Every list ends with a zero-weight sentinel
    posting, one past the last entry id, where exhausted cursors stop.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 8,
    ) -> None:
        self._end = int(entries.max()) + 1
        all_terms = np.arange(int(terms.max()) + 1)
        keys = np.concatenate(
            [self._key(terms, entries), self._key(all_terms, self._end)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.concatenate([weights, np.zeros_like(all_terms)])[order]
        terms, entries = np.divmod(self._keys, self._end + 1)

        list_starts = find_run_starts(terms)
        offset_in_list = np.arange(len(terms)) - list_starts[terms]
        is_block_start = (offset_in_list % block_size == 0) | (entries == self._end)
        block_starts = np.flatnonzero(is_block_start)
        block_last_idx = np.append(block_starts[1:], len(terms)) - 1
        self._block_of = np.cumsum(is_block_start) - 1
        self._block_keys = self._keys[block_last_idx]
        self._block_last = entries[block_last_idx]
        self._block_max = np.maximum.reduceat(self._weights, block_starts)

        # A cursor packs its query id and its posting's position in entry order into one integer,
        # so sorting cursors orders them by query, then by entry.
        self._posting_at = np.argsort(entries, kind="stable")
        self._place = np.argsort(self._posting_at)
        self._first_place = self._place[list_starts]
        self._term_at, self._entry_at = (
            terms[self._posting_at],
            entries[self._posting_at],
        )
        self._last_entry_at = entries[np.flatnonzero(entries == self._end) - 1][
            self._term_at
        ]
        self._places_of = sizes_to_offsets(np.bincount(entries))
        # A cursor's upper bound is the maximum weight from its posting to the end of its list.
        term_offsets = (len(list_starts) - terms) * (int(weights.max()) + 1)
        suffix_max = (
            np.maximum.accumulate((self._weights + term_offsets)[::-1])[::-1]
            - term_offsets
        )
        self._bound_at = suffix_max[self._posting_at]

    def _key(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return terms.astype(np.int64, copy=False) * (self._end + 1) + entries

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query, entry, score) arrays listing each match scoring at least `threshold` once.

        Query `queries[i]` contains term `terms[i]`. An entry's score is the sum of its weights
        over the query's distinct terms.
        """
        cursors = np.sort(queries << _POSTING_BITS | self._first_place[terms])
        cursors = cursors[find_run_starts(cursors)]
        while len(cursors):
            cursors, hits = self._step(cursors, threshold)
            if len(hits[0]):
                yield hits

    def _step(self, cursors: np.ndarray, threshold: int) -> tuple[np.ndarray, tuple]:
        query_ids = cursors >> _POSTING_BITS
        positions = cursors & ((1 << _POSTING_BITS) - 1)
        query_starts = find_run_starts(query_ids)
        query_ends = np.append(query_starts[1:], len(cursors))

        # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
        # A query with no pivot is finished.
        cum_bounds = sizes_to_offsets(self._bound_at[positions])
        pivot_idx = (
            np.searchsorted(cum_bounds, cum_bounds[query_starts] + threshold) - 1
        )
        has_pivot = pivot_idx < query_ends
        query_starts = query_starts[has_pivot]
        query_ends = query_ends[has_pivot]
        pivot = self._entry_at[positions[pivot_idx[has_pivot]]]
        active_queries = query_ids[query_starts]
        pivot_ends = np.searchsorted(
            cursors, active_queries << _POSTING_BITS | self._places_of[pivot + 1]
        )

        # Drop posting lists that end before the pivot. In the rest, the blocks that would contain
        # the pivot give a tighter upper bound on its score.
        leading_pos = positions[concat_ranges(query_starts, pivot_ends - query_starts)]
        query_idx = get_parent_indices(pivot_ends - query_starts)
        live_idx = np.flatnonzero(self._last_entry_at[leading_pos] >= pivot[query_idx])
        leading_pos = leading_pos[live_idx]
        query_idx = query_idx[live_idx]
        group_starts = find_run_starts(query_idx)
        current_postings = self._posting_at[leading_pos]
        term_keys = self._key(self._term_at[leading_pos], 0)
        pivot_keys = term_keys + pivot[query_idx]
        block_idx = _seek(
            self._block_keys, self._block_of[current_postings], pivot_keys
        )
        is_candidate = (
            np.add.reduceat(self._block_max[block_idx], group_starts) >= threshold
        )

        candidate_idx = np.flatnonzero(is_candidate[query_idx])
        postings = _seek(
            self._keys, current_postings[candidate_idx], pivot_keys[candidate_idx]
        )
        weights = self._weights[postings] * (
            self._keys[postings] == pivot_keys[candidate_idx]
        )
        scores = np.bincount(query_idx[candidate_idx], weights, len(pivot)).astype(
            np.int64
        )
        is_hit = scores >= threshold

        # If the block-max bound is below the threshold, no entry can match until one of these
        # blocks ends or another term starts contributing, so skip ahead.
        next_entry = self._entry_at[positions[np.minimum(pivot_ends, len(cursors) - 1)]]
        skip_to = np.minimum(
            np.minimum.reduceat(self._block_last[block_idx], group_starts) + 1,
            np.where(pivot_ends < query_ends, next_entry, self._end),
        )
        target = np.where(is_candidate, pivot + 1, skip_to)
        advanced = self._place[
            _seek(self._keys, current_postings + 1, term_keys + target[query_idx])
        ]
        advanced = (active_queries[query_idx] << _POSTING_BITS | advanced)[
            advanced < self._places_of[self._end]
        ]
        cursors = np.sort(
            np.concatenate(
                [advanced, cursors[concat_ranges(pivot_ends, query_ends - pivot_ends)]]
            )
        )
        return cursors, (active_queries[is_hit], pivot[is_hit], scores[is_hit])


def _seek(keys: np.ndarray, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Find the first index at or after each start with key >= target (usually the start itself)."""
    indices = starts.copy()
    search_idx = np.flatnonzero(keys[starts] < targets)
    indices[search_idx] = np.searchsorted(keys, targets[search_idx])
    return indices
