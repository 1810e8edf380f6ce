"""Pivot partitioning for the Jaccard join, applied recursively to regions that fit in one task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from moodmill.llm.arrays import sizes_to_offsets, concat_ranges, union_groups

N_PIVOTS = 8
# Partition a region into cells only if at most this fraction of its pairs remains to be compared.
PRUNING_THRESHOLD = 0.75
_ROUNDING_TOLERANCE = 1e-9


class JaccardSpace:
    """Non-empty sets, where two are linked if their Jaccard similarity is at least `threshold`."""

    def __init__(self, sets: pa.ChunkedArray, threshold: Fraction):
        lists = sets.combine_chunks()
        unique_elements, self._elements = np.unique(
            lists.flatten().to_numpy(), return_inverse=True
        )
        self._n_elements = len(unique_elements)
        self._sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        self._threshold = threshold

    def split(
        self, members: np.ndarray, n_pivots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition `members` into cells, using the first `n_pivots` of them as pivots.

        Returns two member-by-pivot masks: whether the member is linked to the pivot, and whether
        it is in the pivot's cell.

        Pivots within the distance window of each other share a cell. Each set of a linked pair
        lies in the other's window, so members are replicated only to lower-numbered cells.
        """
        intersection_sizes, union_sizes = self._overlaps(members, members[:n_pivots])
        is_linked = (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
        distance = 1 - intersection_sizes / union_sizes
        window = 2 * float(1 - self._threshold) + _ROUNDING_TOLERANCE
        pivot_cells = (distance[:n_pivots] <= window).argmax(axis=1)
        primary_cells = pivot_cells[distance.argmin(axis=1)]
        in_window = distance <= distance.min(axis=1, keepdims=True) + window
        is_assigned = in_window & (pivot_cells <= primary_cells[:, None])
        return is_linked, is_assigned @ (pivot_cells[:, None] == np.arange(n_pivots))

    def connect(self, roots: np.ndarray) -> np.ndarray:
        """Merge known groups into connected components, each rooted at its lowest-indexed set."""
        pending = [np.arange(len(roots))]
        while pending:
            members = pending.pop()
            outside_largest = (
                roots[members] != np.bincount(roots[members], minlength=1).argmax()
            )
            n_pivots = min(N_PIVOTS, outside_largest.sum())
            if not n_pivots:
                continue
            members = np.append(members[outside_largest], members[~outside_largest])
            is_linked, in_cell = self.split(members, n_pivots)
            rows, columns = np.nonzero(is_linked)
            roots = union_groups(roots, members[rows], members[columns])
            # The pivots have been compared with every member, so even an unsplit region shrinks.
            remaining, in_cell = members[n_pivots:], in_cell[n_pivots:]
            should_split = (
                np.square(in_cell.sum(axis=0)).sum()
                <= PRUNING_THRESHOLD * len(remaining) ** 2
            )
            pending += (
                [remaining[cell] for cell in in_cell.T] if should_split else [remaining]
            )
        return roots

    def _overlaps(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return intersection and union sizes, with a row per member and a column per pivot."""
        sizes = self._sizes[members]
        elements = self._elements_of(members)
        starts = sizes_to_offsets(sizes)[:-1]
        intersection_sizes = np.empty((len(members), len(pivots)), np.int64)
        for column in range(len(pivots)):
            in_pivot = np.zeros(self._n_elements, bool)
            in_pivot[self._elements_of(pivots[[column]])] = True
            intersection_sizes[:, column] = np.add.reduceat(
                in_pivot[elements], starts, dtype=np.int64
            )
        return (
            intersection_sizes,
            sizes[:, None] + self._sizes[pivots] - intersection_sizes,
        )

    def _elements_of(self, members: np.ndarray) -> np.ndarray:
        return self._elements[
            concat_ranges(self._starts[members], self._sizes[members])
        ]
