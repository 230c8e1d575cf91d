"""Suffix arrays over the tokens of one shard."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from staylake.llm.arrays import run_start_mask


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array over `tokens`, where `order` holds the start positions of the sorted suffixes.

    `ranks[p]` is the first index in `order` whose suffix equals the suffix at p up to the sort depth.
    """

    tokens: np.ndarray
    order: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, depth: int) -> Self:
        """Build the suffix array by prefix doubling, sorting up to the smallest power of two >= `depth`.

        Each pass sorts only the suffixes that are still tied, as in Larsson and Sadakane, "Faster Suffix
        Sorting" (2007).
        """
        size = len(tokens)
        order = np.arange(size)
        ranks = np.full(size + 1, -1)
        tied = np.arange(size)
        keys = tokens
        prefix_length = 1
        while True:
            sort_indices = np.argsort(keys)
            suffixes = order[tied][sort_indices]
            is_group_start = run_start_mask(keys[sort_indices])
            order[tied] = suffixes
            ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
            tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
            if prefix_length >= depth or not len(tied):
                return cls(tokens, order, ranks[:size])
            suffixes = order[tied]
            keys = (
                ranks[suffixes] * (size + 1)
                + ranks[np.minimum(suffixes + prefix_length, size)]
            )
            prefix_length *= 2

    def search(
        self, pattern: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Run a vectorized binary search for the non-empty `pattern[start:end]` queries, one token per step.

        Yields the prefix length, the indices of the queries that still match, and each one's range `low, high`
        in `order`. The last element of `tokens` must not occur in the pattern.
        """
        active, length = np.arange(len(starts)), 0
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.order))
        while len(active):
            targets = pattern[starts[active] + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            length += 1
            found = low < high
            yield length, active[found], low[found], high[found]
            still_active = found & (starts[active] + length < ends[active])
            active = active[still_active]
            low = low[still_active]
            high = high[still_active]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low
