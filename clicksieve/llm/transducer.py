"""Byte-pair encoding as a streaming transducer with bounded lookahead.

Appending input to a word prefix can change only its last few tokens, and the merge list alone
bounds how far back a change can propagate (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). A word of any length can therefore be encoded with a fixed-size window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import numpy as np

from clicksieve.llm.blocks import (
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    sizes_to_offsets,
)

# The token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]

_NO_TOKEN = -1


def compute_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of symbols that must follow a token before no further input can change it.

    Apply the merges in order to a text and to any extension of it, and track the first token at
    which the two may diverge. That point moves only when the token merges with its left neighbor,
    by the neighbor's length, and each further move requires a later merge. `max_shift` maps each
    token to the maximum distance the divergence point can have moved when it is at that token.

    Raises `ValueError` if a token is produced after an earlier merge has used it, because the
    merges then cannot be applied in a single pass.
    """
    lengths: dict[int, int] = defaultdict(lambda: 1)
    max_shift: dict[int, int] = defaultdict(int)
    used_tokens: set[int] = set()
    for left, right, merged in merges:
        if merged in used_tokens:
            raise ValueError(
                f"token {merged} is used by an earlier merge than one that makes it"
            )
        used_tokens.update((left, right))
        lengths[merged] = lengths[left] + lengths[right]
        max_shift[left] = max(max_shift[left], max_shift[right] + lengths[left])
        max_shift[merged] = max(max_shift[merged], max_shift[left])
    return max(max_shift.values(), default=0)


class Transducer:
    """Streaming BPE encoder that buffers `lookahead + step` symbols per word."""

    def __init__(
        self, merges: Sequence[Merge], vocabulary_size: int, step: int = 2048
    ) -> None:
        self.lookahead = compute_lookahead(merges)
        self._size = vocabulary_size
        self._lengths = np.ones(vocabulary_size, np.int64)
        for left, right, merged in merges:
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
        # The first token of a full window must be stable, or the window could not advance.
        self.window = self.lookahead + max(step, int(self._lengths.max()))

        left_ids, right_ids, self._results = np.array(merges, np.int64).reshape(-1, 3).T
        pair_keys = np.append(
            left_ids * vocabulary_size + right_ids, vocabulary_size**2
        )
        self._no_merge = len(merges)
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the tokens of a single word of any length.

        Each iteration fills the window, emits the stable tokens and slides the window past them.
        At the end of the word, all remaining tokens are stable.
        """
        symbol_iter, buffer = iter(symbols), []
        while True:
            buffer += islice(symbol_iter, self.window - len(buffer))
            tokens = self._merge_window(buffer)
            if len(buffer) < self.window:
                yield from tokens
                return
            ends = np.cumsum(self._lengths[tokens])
            num_stable = np.searchsorted(ends, self.window - self.lookahead, "right")
            yield from tokens[:num_stable]
            del buffer[: ends[num_stable - 1]]

    def run(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words of the given sizes, returning tokens and per-word token counts.

        Words no longer than the lookahead cannot emit tokens early, so they are merged together in
        one vectorized batch. Longer words are streamed.
        """
        offsets = sizes_to_offsets(sizes)
        word_ids = get_parent_indices(sizes)
        is_short = sizes[word_ids] <= self.lookahead
        parts = [self._merge_together(symbols[is_short], word_ids[is_short])]
        for word_id in np.flatnonzero(sizes > self.lookahead):
            word_symbols = memoryview(symbols[offsets[word_id] : offsets[word_id + 1]])
            tokens = np.fromiter(self.stream(word_symbols), np.int64)
            parts.append((tokens, np.full(len(tokens), word_id)))
        tokens, word_ids = map(np.concatenate, zip(*parts))
        return tokens[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=len(sizes)
        )

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable token pair to its (rank, merged token)."""
        ranks = self._ranks[:-1]
        pairs = (divmod(pair_key, self._size) for pair_key in self._pairs[:-1].tolist())
        return dict(zip(pairs, zip(ranks.tolist(), self._results[ranks].tolist())))

    def _merge_window(self, symbols: list[int]) -> list[int]:
        """Merge tokens in a circular linked list, using a heap ordered by rank, then position."""
        rules, tokens = self._rules, [*symbols, _NO_TOKEN]
        prev_pos = [*range(-1, len(symbols))]
        next_pos = [*range(1, len(tokens)), 0]
        heap = [
            (rules[pair], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in rules
        ]
        heapify(heap)
        while heap:
            rule, pos = heappop(heap)
            right = next_pos[pos]
            if rules.get((tokens[pos], tokens[right])) is rule:
                tokens[pos], tokens[right] = rule[1], _NO_TOKEN
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if rule := rules.get((tokens[left], tokens[next_pos[left]])):
                        heappush(heap, (rule, left))
        return [token for token in tokens if token != _NO_TOKEN]

    def _merge_together(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly apply the lowest-rank merge in every word until no merges remain.

        Returns the tokens and their word ids, with words in order of completion.
        """
        done_tokens = [tokens[:0]]
        done_word_ids = [word_ids[:0]]
        ranks = self._ranks_at(np.arange(len(tokens)), tokens, word_ids)
        while len(tokens):
            word_starts = find_run_starts(word_ids)
            min_ranks = np.minimum.reduceat(ranks, word_starts).repeat(
                np.diff(word_starts, append=len(word_ids))
            )
            is_active = min_ranks < self._no_merge
            done_tokens.append(tokens[~is_active])
            done_word_ids.append(word_ids[~is_active])

            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            run_starts = find_run_starts(merge_idx - np.arange(len(merge_idx)))
            merge_idx = merge_idx[
                concat_ranges(
                    np.zeros_like(run_starts),
                    np.diff(run_starts, append=len(merge_idx)),
                )
                % 2
                == 0
            ]
            tokens[merge_idx] = self._results[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active_idx = np.flatnonzero(is_active)
            tokens = tokens[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(stale_idx, tokens, word_ids)
        return np.concatenate(done_tokens), np.concatenate(done_word_ids)

    def _ranks_at(
        self, positions: np.ndarray, tokens: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the token pairs starting at `positions`."""
        next_pos = np.minimum(positions + 1, len(tokens) - 1)
        pair_keys = tokens[positions] * self._size + tokens[next_pos]
        pair_idx = np.searchsorted(self._pairs, pair_keys)
        can_merge = (
            (self._pairs[pair_idx] == pair_keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (next_pos > positions)
        )
        return np.where(can_merge, self._ranks[pair_idx], self._no_merge)
