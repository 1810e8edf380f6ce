"""Top-k search over integer vectors within score windows, using joins at decreasing thresholds.

The join follows Anastasiu and Karypis (2014), "L2AP: fast cosine similarity search with prefix L-2
norm bounds". Two suffixes contribute at most the product of their norms to a dot product, so a
suffix whose norm is too small to reach the threshold on its own need not be indexed.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Maximum number of bands of dimensions. A prefix always ends on a band boundary.
_N_BANDS = 16
# Maximum number of elements in a temporary matrix.
_MAX_CELLS = 1 << 19
# Thresholds to try in order, as cosine similarities with a vector of median norm.
_THRESHOLD_LEVELS = (*(0.75**step for step in range(1, 12)), -np.inf)
# To cover rounding error, bounds are widened by this value squared times the product of the norms.
_TOLERANCE = 1e-5

# Takes query indices and vector indices, and returns a mask of the pairs that may match.
EligibilityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Matches(NamedTuple):
    queries: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray


class PrefixIndex:
    """An inverted index over the leading dimensions of integer-valued `vectors`.

    Supports queries whose threshold is at least `least` times their norm. Dimensions are sorted by
    descending sum of squares, and a vector is indexed only until its suffix norm is below `least`.
    Vectors with the same prefix length form a segment, in which each dimension's posting list is a
    matrix row, so a matrix multiplication accumulates the partial scores.
    """

    def __init__(self, vectors: np.ndarray, least: float):
        self._order = np.argsort(
            -np.einsum("ij,ij->j", vectors, vectors), kind="stable"
        )
        self._vectors = np.ascontiguousarray(vectors[:, self._order])
        self._edges = np.unique(
            np.linspace(0, vectors.shape[1], _N_BANDS + 1).astype(int)
        )
        self._rests = self._suffix_norms(self._vectors)
        prefix_bands = (self._rests[:, :-1] >= least * (1 - _TOLERANCE)).sum(axis=1)
        self._segments = {}
        for n_bands in np.unique(prefix_bands[prefix_bands > 0]):
            members = np.flatnonzero(prefix_bands == n_bands)
            postings = self._bounded(
                self._vectors[members], self._rests[members], n_bands
            ).T
            self._segments[n_bands] = members, np.ascontiguousarray(postings)

    @property
    def n_postings(self) -> int:
        return sum(
            len(members) * self._edges[n_bands]
            for n_bands, (members, _) in self._segments.items()
        )

    def join(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        is_eligible: EligibilityPredicate,
    ) -> Iterator[Matches]:
        """Yield, in batches, all eligible pairs whose dot product is within the query's bounds."""
        queries = np.ascontiguousarray(queries[:, self._order])
        suffix_norms = self._suffix_norms(queries)
        for left, right in self._candidates(
            queries, suffix_norms, min_scores, max_scores
        ):
            eligible_pairs = np.flatnonzero(is_eligible(left, right))
            for chunk in _row_slices(len(eligible_pairs), queries.shape[1]):
                query_idx = left[eligible_pairs[chunk]]
                vector_idx = right[eligible_pairs[chunk]]
                norm_products = suffix_norms[query_idx, 0] * self._rests[vector_idx, 0]
                scores, fits_int64 = _exact_dot_products(
                    queries[query_idx], self._vectors[vector_idx], norm_products
                )
                in_range = (
                    fits_int64
                    & (min_scores[query_idx] <= scores)
                    & (scores <= max_scores[query_idx])
                )
                yield Matches(
                    query_idx[in_range], vector_idx[in_range], scores[in_range]
                )

    def _candidates(
        self,
        queries: np.ndarray,
        suffix_norms: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs that could score in range, given their partial score and suffix norms."""
        for n_bands, (members, postings) in self._segments.items():
            probes = self._bounded(queries, suffix_norms, n_bands)
            for chunk in _row_slices(len(queries), len(members)):
                upper_bounds = probes[chunk] @ postings
                flat_idx = np.flatnonzero(
                    upper_bounds >= min_scores[chunk, None].astype(float)
                )
                left = chunk.start + flat_idx // len(members)
                right = flat_idx % len(members)
                suffix_bounds = (probes[left, -2:] * postings[-2:, right].T).sum(axis=1)
                is_candidate = (
                    upper_bounds.ravel()[flat_idx] - 2 * suffix_bounds
                    <= max_scores[left]
                )
                yield left[is_candidate], members[right[is_candidate]]

    def _suffix_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's suffix norm at every band boundary."""
        squares = np.add.reduceat(vectors * vectors, self._edges[:-1], axis=1)
        return np.sqrt(
            np.pad(squares, ((0, 0), (0, 1)))[:, ::-1].cumsum(axis=1)[:, ::-1]
        )

    def _bounded(
        self, vectors: np.ndarray, suffix_norms: np.ndarray, n_bands: int
    ) -> np.ndarray:
        """Append suffix norms to prefixes, so the dot product of two rows is an upper bound."""
        prefixes = vectors[:, : self._edges[n_bands]]
        return np.column_stack(
            [prefixes, suffix_norms[:, n_bands], _TOLERANCE * suffix_norms[:, 0]]
        )


class WindowedTopK:
    """Tracks the top `count` vectors in each score window of each query.

    `min_scores` and `max_scores` are inclusive bounds, with a row per query and a column per
    window. Matches are ranked by descending score, then ascending id. A full window raises its
    lower bound, so later batches of vectors need only a single join at a high threshold.
    """

    def __init__(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        count: int,
    ):
        self._queries = queries
        self._lows = min_scores.copy()
        self._highs = max_scores
        self._norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        self._ids, self._scores = np.zeros((2, min_scores.size, count), np.int64)
        self._is_taken = np.zeros((min_scores.size, count), bool)

    def offer(
        self,
        query_idx: np.ndarray,
        vectors: np.ndarray,
        ids: np.ndarray,
        is_eligible: EligibilityPredicate,
    ) -> None:
        """Match the queries at `query_idx` against `vectors` and update their top-k results.

        The vectors must not have more dimensions than the queries.
        """
        median_norm = max(np.median(np.linalg.norm(vectors, axis=1)), 1)
        score_caps = np.full(len(query_idx), HIGHEST)
        for level in _THRESHOLD_LEVELS:
            lows = self._lows[query_idx]
            highs = np.minimum(self._highs[query_idx], score_caps[:, None])
            is_open = lows <= highs
            is_full = self._is_taken[:, -1].reshape(self._lows.shape)[query_idx]
            min_scores = np.where(is_open, lows, HIGHEST).min(axis=1)
            max_scores = np.where(is_open, highs, LOWEST).max(axis=1)
            trial_thresholds = np.clip(
                level * median_norm * self._norms[query_idx], LOWEST, 2.0**62
            )
            is_trial = (is_open & ~is_full).any(axis=1) & (
                trial_thresholds > min_scores
            )
            thresholds = np.where(
                is_trial, trial_thresholds.astype(np.int64), min_scores
            )
            if (needs_join := thresholds <= max_scores).any():
                self._join(
                    query_idx[needs_join],
                    thresholds[needs_join],
                    max_scores[needs_join],
                    vectors,
                    ids,
                    is_eligible,
                )
            query_idx = query_idx[is_trial]
            score_caps = thresholds[is_trial] - 1
            if not len(query_idx):
                return

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, window index, vector id and score of each top-k match."""
        query_idx, windows = np.divmod(
            np.nonzero(self._is_taken)[0], self._lows.shape[1]
        )
        return (
            query_idx,
            windows,
            self._ids[self._is_taken],
            self._scores[self._is_taken],
        )

    def _join(
        self,
        query_idx: np.ndarray,
        thresholds: np.ndarray,
        max_scores: np.ndarray,
        vectors: np.ndarray,
        ids: np.ndarray,
        is_eligible: EligibilityPredicate,
    ) -> None:
        index = PrefixIndex(vectors, (thresholds / self._norms[query_idx]).min())
        queries = self._queries[query_idx, : vectors.shape[1]]
        for matches in index.join(
            queries, thresholds, max_scores, lambda q, v: is_eligible(query_idx[q], v)
        ):
            self._keep(query_idx[matches.queries], ids[matches.vectors], matches.scores)

    def _keep(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        score, count = scores[:, None], self._ids.shape[1]
        pairs, window_idx = np.nonzero(
            (self._lows[query_idx] <= score) & (score <= self._highs[query_idx])
        )
        match_windows = query_idx[pairs] * self._lows.shape[1] + window_idx
        affected_windows = np.unique(match_windows)
        is_occupied = self._is_taken[affected_windows]
        windows = np.append(match_windows, affected_windows[np.nonzero(is_occupied)[0]])
        ids = np.append(ids[pairs], self._ids[affected_windows][is_occupied])
        scores = np.append(scores[pairs], self._scores[affected_windows][is_occupied])

        order = np.lexsort((ids, ~scores, windows))
        ranks = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
        top_k = order[ranks < count]
        kth = order[ranks == count - 1]
        slots = windows[top_k], ranks[ranks < count]
        self._ids[slots], self._scores[slots] = ids[top_k], scores[top_k]
        self._is_taken[slots] = True
        self._lows.flat[windows[kth]] = scores[kth]


def _row_slices(n_rows: int, width: int) -> Iterator[slice]:
    step = max(_MAX_CELLS // width, 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _exact_dot_products(
    left: np.ndarray, right: np.ndarray, norm_products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact row-wise dot products and a mask of those that fit in int64.

    `norm_products` gives an upper bound on the magnitude of each dot product.
    """
    fits = norm_products < 2.0**52
    scores = np.where(fits, np.einsum("ij,ij->i", left, right), 0).astype(np.int64)
    for pair in np.flatnonzero(~fits):
        product = sum(
            int(a) * int(b) for a, b in zip(left[pair], right[pair], strict=True)
        )
        if LOWEST <= product <= HIGHEST:
            scores[pair], fits[pair] = product, True
    return scores, fits
