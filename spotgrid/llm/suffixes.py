"""Suffix array and wavelet tree for next-occurrence and longest common extension queries.

Each task builds both structures over the texts it is processing. All queries are vectorized.
"""

import numpy as np

from spotgrid.llm.arrays import changes


class SuffixArray:
    """Suffix array built by prefix doubling. The last symbol of the sequence must be unique.

    Attributes:
        order: Start positions of the suffixes, in lexicographic order.
        ranks: ``ranks[k][i]`` is the number of suffixes whose first ``2 ** k`` symbols sort before
            those of suffix ``i``. All ranks are distinct at the last level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.order = np.arange(len(symbols))
        self.ranks = []
        tied = np.arange(len(symbols))
        keys = symbols
        rank = np.zeros(len(symbols), np.int32)
        while len(tied):
            key_order = np.argsort(keys)
            starts = self.order[tied] = self.order[tied][key_order]
            is_group_start = changes(keys[key_order])
            rank[starts] = np.maximum.accumulate(tied * is_group_start)
            prefix_length = 1 << len(self.ranks)
            self.ranks.append(rank.copy())
            still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
            tied = tied[still_tied]
            starts = starts[still_tied]
            keys = rank[starts].astype(np.int64) << 32 | rank[starts + prefix_length]

    def occurrences(
        self, starts: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range ``low:high`` of ``order`` sharing each start's ``2 ** level`` prefix."""
        lows = self.ranks[level][starts]
        return lows, np.searchsorted(
            self.ranks[level], lows, "right", sorter=self.order
        )

    def extent(
        self, starts: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each ``start:start + period`` to the maximal ``begin:end`` with that period."""
        begins, right = starts.copy(), starts.copy()
        for level, rank in reversed(list(enumerate(self.ranks))):
            step = 1 << level
            right += step * (rank[right] == rank[right + periods])
            left = np.maximum(begins - step, 0)
            begins -= step * ((begins >= step) & (rank[left] == rank[left + periods]))
        return begins, right + periods


class WaveletTree:
    """Wavelet tree over a permutation of ``range(n)``, split from the most significant bit down.

    Each level is stored in one array, with all 0-children before all 1-children (a wavelet matrix).
    """

    def __init__(self, values: np.ndarray) -> None:
        self._size, self._levels = len(values), []
        values = values.astype(np.int32)
        for bit in reversed(range(self._size.bit_length())):
            is_zero = values & (1 << bit) == 0
            zeros_before = np.zeros(self._size + 1, np.int32)
            np.cumsum(is_zero, out=zeros_before[1:])
            self._levels.append((bit, zeros_before))
            values = np.concatenate(
                (values.compress(is_zero), values.compress(~is_zero))
            )

    def successor(
        self, lows: np.ndarray, highs: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value ``>= bound`` in each ``values[low:high]``, or ``n`` if none.

        The first traversal counts the values below the bound, and the second selects the next one.
        """
        bounds = np.minimum(bounds, self._size)
        query_ranges = np.stack((lows, highs))
        ranges = query_ranges
        num_smaller = np.zeros(len(bounds), np.int64)
        for bit, zeros_before in self._levels:
            zeros = zeros_before[ranges]
            is_one = bounds >> bit & 1
            num_smaller += is_one * (zeros[1] - zeros[0])
            ranges = np.where(is_one, zeros_before[-1] + ranges - zeros, zeros)

        has_successor = num_smaller < highs - lows
        ranges = query_ranges
        successors = np.zeros(len(bounds), np.int64)
        for bit, zeros_before in self._levels:
            zeros = zeros_before[ranges]
            is_one = num_smaller >= zeros[1] - zeros[0]
            num_smaller -= is_one * (zeros[1] - zeros[0])
            successors += is_one * (1 << bit)
            ranges = np.where(is_one, zeros_before[-1] + ranges - zeros, zeros)
        return np.where(has_successor, successors, self._size)
