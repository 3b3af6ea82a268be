"""T-occurrence search over an inverted index of the sets in a single task.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's coefficient for how many lists to probe rather than merge.
_MU = 0.0085
_SHORT_LIST_LENGTH = 16


class InvertedIndex:
    """Finds the sets that share a minimum number of tokens with a query.

    Near-duplicates would make every posting list as long as their cluster. To avoid this, a long
    list that covers most sets is stored as its complement: the sets that lack its token. With
    ``C`` as the complemented tokens, ``|A & B| = |(A ^ C) & (B ^ C)| + |A & C| + |B & C| - |C|``.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.n_sets = len(sets)
        tokens, lengths = np.unique(np.concatenate(sets), return_counts=True)
        self._turned = tokens[lengths > max(self.n_sets // 2, _SHORT_LIST_LENGTH)]

        entries, n_complemented = zip(*map(self._turn, sets), strict=True)
        self._held = np.array(n_complemented)
        self._n_entries = np.array([len(row) for row in entries])
        self._tokens, list_ids = np.unique(np.concatenate(entries), return_inverse=True)
        # All posting lists share one sorted array, encoded as list_id * n_sets + set_id.
        set_ids = np.repeat(np.arange(self.n_sets), self._n_entries)
        self._postings = np.sort(list_ids * self.n_sets + set_ids)

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, first: int = 0
    ) -> np.ndarray:
        """Return the indices, from ``first`` on, of sets that meet their ``min_overlaps`` entry."""
        entries, n_complemented = self._turn(query)
        indexed_tokens = entries[_isin_sorted(entries, self._tokens)]
        thresholds = min_overlaps - (n_complemented + self._held - len(self._turned))
        is_feasible = thresholds <= np.minimum(self._n_entries, len(indexed_tokens))
        is_feasible[:first] = False

        occurrences = np.zeros(self.n_sets, np.int64)
        is_pending = is_feasible & (thresholds > 0)
        if is_pending.any():
            offsets = np.searchsorted(self._tokens, indexed_tokens) * self.n_sets
            occurrences = self._divide_skip(
                offsets, int(thresholds[is_pending].min()), is_pending
            )
        return np.flatnonzero(is_feasible & (occurrences >= thresholds))

    def _divide_skip(
        self, offsets: np.ndarray, threshold: int, is_pending: np.ndarray
    ) -> np.ndarray:
        """Count the lists containing each set; exact for pending sets that reach ``threshold``."""
        starts = np.searchsorted(self._postings, offsets + is_pending.argmax())
        ends = np.searchsorted(self._postings, offsets + self.n_sets)
        max_length = max((ends - starts).max(), 1)
        n_long = min(int(threshold / (_MU * np.log2(max_length) + 1)), threshold - 1)
        long_idx, short_idx = np.split(np.argsort(starts - ends), [n_long])

        occurrences = np.zeros(self.n_sets, np.int64)
        short_lists = [
            (self._postings[starts[i] : ends[i]] - offsets[i]).tolist()
            for i in short_idx[ends[short_idx] > starts[short_idx]]
        ]
        for candidate, count in merge_skip(short_lists, threshold - n_long):
            occurrences[candidate] = count
        candidates = np.flatnonzero(is_pending & (occurrences > 0))
        occurrences[candidates] += _isin_sorted(
            offsets[long_idx, None] + candidates, self._postings
        ).sum(0)
        return occurrences

    def _turn(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a set's index entries, ``A ^ C``, and complemented token count, ``|A & C|``."""
        entries = np.setxor1d(tokens, self._turned, assume_unique=True)
        return entries, (len(tokens) + len(self._turned) - len(entries)) // 2


def merge_skip(
    lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield each value in at least ``threshold`` of the sorted, non-empty lists, with its count."""
    heap = [(values[0], i, 0) for i, values in enumerate(lists)]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # Values below the next list's head appear in too few lists to reach the threshold.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, i, position in popped:
            position = bisect_left(lists[i], target, position)
            if position < len(lists[i]):
                heappush(heap, (lists[i][position], i, position))


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Test each value for membership in a sorted array using binary search."""
    if len(sorted_array) == 0:
        return np.zeros(values.shape, bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )
