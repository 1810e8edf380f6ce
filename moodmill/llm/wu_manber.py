"""Wu-Manber (1994) multi-pattern matching, over word IDs instead of characters."""

import numpy as np

from moodmill.llm.arrays import sizes_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The scan is vectorised across many cursors, each of which covers this many positions of the text.
_SEGMENT_LENGTH = 128


class WuManber:
    """Finds equal-length patterns, given as the rows of a matrix, in a sequence of word IDs."""

    def __init__(self, patterns: np.ndarray):
        n_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(3, (self.length + 1) // 2)
        self._bits = max(16, n_patterns.bit_length() + 3)
        flat = patterns.ravel()
        starts = np.arange(n_patterns) * self.length

        # Shift table: how far a window can advance without missing a match, by its last block.
        self._shift = np.full(
            1 << self._bits, min(self.length - self._block + 1, 255), np.uint8
        )
        for end in range(self._block, self.length + 1):
            slots = _hash_windows(flat, starts + end, self._block, self._bits)
            self._shift[slots] = min(self.length - end, 255)

        # Hash the whole pattern to keep buckets small even if many patterns end in the same block.
        self._bucket_bits = n_patterns.bit_length() + 1
        buckets = _hash_windows(
            flat, starts + self.length, self.length, self._bucket_bits
        )
        self._by_bucket = buckets.argsort().astype(np.int32)
        sizes = np.bincount(buckets, minlength=1 << self._bucket_bits)
        self._bucket_bounds = sizes_to_offsets(sizes).astype(np.int32)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (start positions, pattern IDs) of all matches, including overlapping ones."""
        ends = self._possible_ends(text)
        buckets = _hash_windows(text, ends, self.length, self._bucket_bits)
        offsets = self._bucket_bounds[buckets]
        sizes = self._bucket_bounds[buckets + 1] - offsets
        starts = np.repeat(ends - self.length, sizes)
        pattern_ids = self._by_bucket[concat_ranges(offsets, sizes)]
        for pos in range(self.length):
            is_match = text[starts + pos] == self._patterns[pattern_ids, pos]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the end positions of the candidate windows that the shift table cannot skip."""
        ends = np.arange(self.length, len(text) + 1, _SEGMENT_LENGTH)
        limits = np.minimum(ends + _SEGMENT_LENGTH, len(text) + 1)
        candidates = [ends[:0]]
        while len(ends):
            shifts = self._shift[_hash_windows(text, ends, self._block, self._bits)]
            candidates.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidates)


def _hash_windows(
    word_ids: np.ndarray, ends: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Return a `bits`-bit hash of the `length` word IDs before each end position."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, length + 1):
        hashes = (hashes + word_ids[ends - offset].astype(np.uint64)) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.intp)
