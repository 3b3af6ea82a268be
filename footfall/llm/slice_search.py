"""Exact nearest-neighbour search over a codebook by slicing and intersecting bitmasks.

An entry within a given radius of a point is also within that radius along every dimension (Nene
and Nayar, 1997). Entries are sorted per dimension, and each position stores a prefix bitmask of the
preceding entries. A range query is then the difference of two masks, and a hypercube query is the
AND of its ranges.
"""

import numpy as np

_MAX_DISTANCE = np.iinfo(np.int64).max
_WORD_BITS = 64


class SlicedCodebook:
    """A search index over ``entries``, a non-empty integer matrix with one row per entry."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        self._norms = (entries**2).sum(axis=1)
        order = np.argsort(entries.T, axis=1)
        self._coordinates = np.take_along_axis(entries.T, order, axis=1)

        n_bits = -(-len(entries) // _WORD_BITS) * _WORD_BITS
        one_hot = np.packbits(np.eye(len(entries), n_bits, dtype=bool), axis=1).view(
            np.uint64
        )
        self._everything = np.bitwise_or.reduce(one_hot)
        self._before = np.insert(
            np.bitwise_or.accumulate(one_hot[order], axis=1), 0, 0, axis=1
        )
        self._first_radius = self._usual_spacing()

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry.

        Ties go to the lower index. A point's search ends once its hypercube contains the ball
        whose radius is the best distance so far. Until then, the hypercube expands to enclose
        that ball, or doubles in radius while it has no candidates.
        """
        indices = np.zeros(len(points), np.int64)
        distances = np.full(len(points), _MAX_DISTANCE)
        pending = np.arange(len(points))
        radii = np.full(len(points), self._first_radius)
        seen = np.zeros((len(points), len(self._everything)), np.uint64)
        while len(pending):
            cube_masks = self.within(points[pending], radii)
            index, distance = self._best_of(points[pending], cube_masks & ~seen)
            is_tied = (distance == distances[pending]) & (index < indices[pending])
            better = (distance < distances[pending]) | is_tied
            indices[pending[better]], distances[pending[better]] = (
                index[better],
                distance[better],
            )

            best = distances[pending]
            is_pending = best >= (radii + 1) ** 2
            radii = (
                np.where(
                    best == _MAX_DISTANCE, 2 * radii, np.sqrt(best).astype(np.int64)
                )
                + 1
            )
            pending = pending[is_pending]
            radii = radii[is_pending]
            seen = cube_masks[is_pending]
        return indices, distances

    def within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the entries within its radius along every dimension."""
        masks = np.tile(self._everything, (len(points), 1))
        for values, coordinates, prefix_masks in zip(
            points.T, self._coordinates, self._before
        ):
            start = coordinates.searchsorted(values - radii)
            end = coordinates.searchsorted(values + radii, "right")
            masks &= prefix_masks.take(end, axis=0) ^ prefix_masks.take(start, axis=0)
        return masks

    def members(self, masks: np.ndarray) -> np.ndarray:
        """Unpack bitmasks into a boolean matrix with one row per mask and one column per entry."""
        return np.unpackbits(
            masks.view(np.uint8), axis=1, count=len(self._entries)
        ).view(bool)

    def _best_of(
        self, points: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's nearest entry, evaluating only the candidates in its mask."""
        norms = (points**2).sum(axis=1)
        is_member = np.ascontiguousarray(self.members(masks).T)
        indices = np.zeros(len(points), np.int64)
        distances = np.full(len(points), _MAX_DISTANCE)
        for index, (entry, rows) in enumerate(
            zip(self._entries, map(np.flatnonzero, is_member))
        ):
            sq_dists = (
                norms[rows]
                + self._norms[index]
                - 2 * (points.take(rows, axis=0) @ entry)
            )
            nearer = np.flatnonzero(sq_dists < distances[rows])
            indices[rows[nearer]], distances[rows[nearer]] = index, sq_dists[nearer]
        return indices, distances

    def _usual_spacing(self) -> int:
        """Return the 90th percentile nearest-neighbour Chebyshev distance of distinct entries."""
        distinct = np.unique(self._entries, axis=0)
        distances = (
            np.sort(abs(distinct - entry).max(axis=1, initial=0)) for entry in distinct
        )
        return int(np.quantile([row[:2][-1] for row in distances], 0.9))
