"""A term lookup table that tasks can search directly, without building a local index."""

from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Number of terms converted to Python strings per hashing batch.
_HASHED_AT_ONCE = 1 << 16


class TermTable(NamedTuple):
    """A lookup table whose `rows` are unique by ``term`` and sorted by their term `hashes`."""

    rows: pa.Table
    hashes: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        hashes = _hashes(rows["term"])
        sort_idx = hashes.argsort(kind="stable")
        return cls(rows.take(sort_idx).combine_chunks(), hashes[sort_idx])

    def find(self, terms: pa.Array) -> np.ndarray:
        """Return each term's row index, or -1 if absent. Hash collisions use linear probing."""
        row_idx = np.full(len(terms), -1)
        hashes = _hashes(terms)
        pending = hashes.argsort()
        positions = self.hashes.searchsorted(hashes[pending])
        while len(pending):
            mask = positions < len(self.hashes)
            mask[mask] = self.hashes[positions[mask]] == hashes[pending[mask]]
            pending = pending[mask]
            positions = positions[mask]
            is_equal = pc.equal(self.rows["term"].take(positions), terms.take(pending))
            is_match = np.asarray(is_equal.fill_null(False), bool)
            row_idx[pending[is_match]] = positions[is_match]
            pending = pending[~is_match]
            positions = positions[~is_match] + 1
        return row_idx


def _hashes(terms: pa.Array | pa.ChunkedArray) -> np.ndarray:
    hashes = np.empty(len(terms), np.uint64)
    for start in range(0, len(terms), _HASHED_AT_ONCE):
        batch_slice = slice(start, start + _HASHED_AT_ONCE)
        strings = terms[batch_slice].to_numpy(zero_copy_only=False)
        hashes[batch_slice] = pd.util.hash_array(strings, categorize=False)
    return hashes
