"""A task-local sparse matrix for multiplying features by the weights of all classes at once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Use dense multiplication for matrices above this density.
_DENSITY_THRESHOLD = 0.25
# Maximum number of logits that a task computes at a time.
_MAX_LOGITS = 1 << 21


class SparseRows:
    """A CSR-style matrix with `lengths` entries per row. Duplicate entries are summed."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        self.lengths = lengths
        self.columns = columns
        self.values = values
        self.width = width
        self._rows = np.repeat(np.arange(len(lengths)), lengths)
        self._ends = lengths.cumsum()
        self._dense = None
        if len(values) > _DENSITY_THRESHOLD * len(lengths) * width:
            flat_dense = np.bincount(
                self._rows * width + columns, values, len(lengths) * width
            )
            self._dense = flat_dense.reshape(-1, width)

    def mapped(self, func: np.ufunc) -> "SparseRows":
        return SparseRows(self.lengths, self.columns, func(self.values), self.width)

    def excerpt(self, rows: np.ndarray) -> tuple[np.ndarray, "SparseRows"]:
        """Return the column indices used by `rows` and the submatrix of those rows and columns."""
        lengths = self.lengths[rows]
        indices = np.arange(lengths.sum()) + np.repeat(
            self._ends[rows] - lengths.cumsum(), lengths
        )
        active_columns, columns = np.unique(self.columns[indices], return_inverse=True)
        return active_columns, SparseRows(
            lengths, columns, self.values[indices], len(active_columns)
        )

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Return weighted row sums for each weight vector: ``column_weights @ X.T``."""
        if self._dense is not None:
            return np.einsum(
                "kj,ij->ki", np.ascontiguousarray(column_weights), self._dense
            )
        return self._scattered(
            column_weights, self.columns, self._rows, len(self.lengths)
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return weighted column sums for each weight vector: ``row_weights @ X``."""
        if self._dense is not None:
            return np.einsum("ki,ij->kj", row_weights, self._dense)
        return self._scattered(row_weights, self._rows, self.columns, self.width)

    def _scattered(
        self,
        weights: np.ndarray,
        source_idx: np.ndarray,
        target_idx: np.ndarray,
        size: int,
    ) -> np.ndarray:
        sums = [
            np.bincount(target_idx, w.take(source_idx) * self.values, size)
            for w in weights
        ]
        return np.array(sums, float).reshape(len(weights), size)


def row_slices(n_rows: int, n_classes: int) -> list[slice]:
    """Split rows into slices whose logits fit in memory for any number of classes."""
    step = max(_MAX_LOGITS // n_classes, 1)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix; the inverse of `matrix_to_lists`."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
