"""A semi-Markov conditional random field over token spans (Sarawagi and Cohen, 2004).

A segmentation splits a line into non-entity tokens, which score 0, and typed entities of bounded
length. An entity's score is the sum of its feature weights for its kind, plus a transition weight
if it directly follows another entity. The probability of a segmentation is proportional to the
exponential of its total score.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.pii_features import (
    MAX_SPAN_TOKENS,
    CandidateSpans,
    TokenClassPatterns,
    Tokens,
)
from moodmill.llm.pii_patterns import Span

_EPOCHS, _LINES_PER_STEP, _RATE = 3, 50, 0.3
# Minimum frequency to keep a feature that never occurs in an annotated entity.
_MIN_COUNT = 8


class _Path(NamedTuple):
    """The best segmentation ending in a given entity, with a backpointer to the previous one."""

    score: float
    start: int = 0
    end: int = 0
    kind: int = 0
    previous: "_Path | None" = None


class _TrainingBatch(NamedTuple):
    """A mini-batch of candidate spans, each with its line, token position and true kind or -1."""

    spans: CandidateSpans
    lines: np.ndarray
    places: np.ndarray
    truth: np.ndarray
    # Annotated spans that match no candidate.
    missed: list[Span]


@dataclass(frozen=True)
class SemiMarkovModel:
    kinds: tuple[str, ...]
    # Sorted feature hashes. `weights` has one row for each, plus a zero row for unknown features.
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    # Token class patterns for entities without a digit or an "@", learnt from the training spans.
    forms: TokenClassPatterns

    @classmethod
    def fit(
        cls, lines: Sequence[str], spans: Sequence[Sequence[Span]]
    ) -> "SemiMarkovModel":
        """Fit the model by maximum likelihood with AdaGrad. Lines should be short and shuffled.

        Warns about spans that cannot be learnt because they are too long or not token-aligned.
        """
        kinds = tuple(sorted({span.kind for entities in spans for span in entities}))
        patterns = _extract_class_patterns(Tokens(lines), spans)
        starts = range(0, len(lines) or 1, _LINES_PER_STEP)
        chunks = (slice(start, start + _LINES_PER_STEP) for start in starts)
        batches = [
            _build_training_batch(Tokens(lines[chunk]), spans[chunk], kinds, patterns)
            for chunk in chunks
        ]
        if missed := [span for batch in batches for span in batch.missed]:
            warnings.warn(
                f"{len(missed)} annotated spans cannot be learnt, as they are not 1 to"
                f" {MAX_SPAN_TOKENS} whole tokens. The first are {missed[:5]}.",
                stacklevel=2,
            )
        all_features = np.concatenate([batch.spans.features for batch in batches])
        is_entity = np.concatenate([batch.truth >= 0 for batch in batches])
        distinct, counts = np.unique(all_features, return_counts=True)
        features = np.union1d(distinct[counts >= _MIN_COUNT], all_features[is_entity])

        shapes = ((len(features) + 1, len(kinds)), (len(kinds), len(kinds)))
        model = cls(kinds, features, *map(np.zeros, shapes), patterns)
        accumulators = [np.full(shape, 0.01) for shape in shapes]
        for batch, feature_indices in _EPOCHS * [
            (b, model._rows(b.spans)) for b in batches
        ]:
            parameters = (model.weights, model.transitions)
            gradients = model._ascent(batch, feature_indices)
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators, strict=True
            ):
                accumulator += gradient**2
                parameter += _RATE * gradient / np.sqrt(accumulator)
        return model

    def find(self, lines: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield (line index, span) for each entity in the most likely segmentation."""
        tokens = Tokens(lines)
        scored_spans = (
            (spans, self._scores(self._rows(spans)))
            for spans in tokens.candidates(self.forms)
        )
        for start, end, kind in viterbi_decode(scored_spans, self.transitions):
            span = Span(
                self.kinds[kind], int(tokens.start[start]), int(tokens.end[end - 1])
            )
            yield int(tokens.line[start]), span

    def _rows(self, spans: CandidateSpans) -> np.ndarray:
        indices = pc.index_in(spans.features.ravel(), pa.array(self.features))
        return (
            indices.fill_null(len(self.features))
            .to_numpy()
            .reshape(spans.features.shape)
        )

    def _scores(self, feature_indices: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in feature_indices.T)

    def _ascent(
        self, batch: _TrainingBatch, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients: observed counts minus expected counts."""
        spans, lines, positions, labels, _ = batch
        span_indices = (positions, lines, spans.lengths - 1)
        batch_shape = (
            (positions + spans.lengths).max(initial=0),
            lines.max(initial=0) + 1,
        )
        potentials = np.zeros((*batch_shape, MAX_SPAN_TOKENS, len(self.kinds)))
        potentials[span_indices] = np.exp(self._scores(feature_indices))
        marginals, expected_transitions = compute_marginals(
            potentials, np.exp(self.transitions)
        )

        residuals = (labels[:, None] == np.arange(len(self.kinds))) - marginals[
            span_indices
        ]
        weight_grad = np.zeros_like(self.weights)
        for kind, residual in enumerate(residuals.T):
            contributions = np.repeat(residual, feature_indices.shape[1])
            weight_grad[:-1, kind] = np.bincount(
                feature_indices.ravel(), contributions, len(weight_grad)
            )[:-1]

        gold = np.flatnonzero(labels >= 0)
        is_adjacent = (spans.starts + spans.lengths)[gold[:-1]] == spans.starts[
            gold[1:]
        ]
        transition_grad = -expected_transitions
        np.add.at(
            transition_grad,
            (labels[gold[:-1]][is_adjacent], labels[gold[1:]][is_adjacent]),
            1,
        )
        return weight_grad, transition_grad


def compute_marginals(
    potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each entity and the expected count of each transition.

    Both inputs are exponentiated scores; `potentials` is indexed by (start, line, length - 1,
    kind). Uses the forward-backward algorithm, with state 0 for a non-entity token. Sums are
    rescaled at every position, since they would otherwise overflow within a few hundred tokens.
    """
    n_positions, n_lines, max_length, n_kinds = potentials.shape
    entry_potentials = np.vstack([np.ones(n_kinds), transition_potentials])
    forward = np.zeros((n_lines, n_positions + max_length + 1, n_kinds + 1))
    forward[:, 0, 0] = 1
    marginals = np.empty_like(potentials)
    scales = np.ones((*forward.shape[:2], 1))
    for pos in range(n_positions):
        scales[:, pos] = forward[:, pos].sum(axis=1, keepdims=True)
        forward[:, pos : pos + max_length] /= scales[:, pos, None]
        marginals[pos] = (forward[:, pos] @ entry_potentials)[:, None] * potentials[pos]
        forward[:, pos + 1 : pos + 1 + max_length, 1:] += marginals[pos]
        forward[:, pos + 1, 0] = forward[:, pos].sum(axis=1)

    backward = np.zeros_like(forward)
    backward[:, n_positions] = 1 / forward[:, n_positions].sum(axis=1, keepdims=True)
    pair_sums = np.zeros_like(transition_potentials)
    for pos in reversed(range(n_positions)):
        span_ends = slice(pos + 1, pos + 1 + max_length)
        rescaled = backward[:, span_ends] * (1 / scales[:, span_ends]).cumprod(axis=1)
        entity_backward = rescaled[:, :, 1:]
        marginals[pos] *= entity_backward
        outgoing = (potentials[pos] * entity_backward).sum(axis=1)
        backward[:, pos] = rescaled[:, 0, :1] + outgoing @ entry_potentials.T
        pair_sums += forward[:, pos, 1:].T @ outgoing
    return marginals, pair_sums * transition_potentials


def viterbi_decode(
    scored_spans: Iterator[tuple[CandidateSpans, np.ndarray]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return (start, end, kind) for each entity in the highest-scoring segmentation.

    Candidates whose score is too negative for two transitions to offset cannot be on the best path
    and are pruned.
    """
    min_score = -2 * transitions.max(initial=0)
    # The best path that ends before the current start, and all paths that end there or later.
    best_closed, open_paths = _Path(0.0), []
    for spans, scores in scored_spans:
        for row, kind in np.argwhere(scores > min_score).tolist():
            start = int(spans.starts[row])
            best_closed = max(
                [best_closed, *(path for path in open_paths if path.end < start)],
                key=_score,
            )
            open_paths = [path for path in open_paths if path.end >= start]
            adjacent = (path for path in open_paths if path.end == start)
            options = [
                (path.score + transitions[path.kind, kind], path) for path in adjacent
            ]
            prefix_score, previous = max(
                [(best_closed.score, best_closed), *options], key=_score
            )
            end = start + int(spans.lengths[row])
            open_paths.append(
                _Path(prefix_score + scores[row, kind], start, end, kind, previous)
            )
    path, entities = max([best_closed, *open_paths], key=_score), []
    while path.previous is not None:
        entities.append((path.start, path.end, path.kind))
        path = path.previous
    return entities[::-1]


def _score(option: tuple) -> float:
    return option[0]


def _extract_class_patterns(
    tokens: Tokens, spans: Sequence[Sequence[Span]]
) -> TokenClassPatterns:
    token_spans = (
        tokens.located(line, *span[1:])
        for line, entities in enumerate(spans)
        for span in entities
    )
    return tokens.forms(list(filter(None, token_spans)))


def _build_training_batch(
    tokens: Tokens,
    spans: Sequence[Sequence[Span]],
    kinds: Sequence[str],
    patterns: TokenClassPatterns,
) -> _TrainingBatch:
    candidates = CandidateSpans(
        *map(np.concatenate, zip(*tokens.candidates(patterns), strict=True))
    )
    line_ids = tokens.line[candidates.starts]
    starts = tokens.start[candidates.starts]
    ends = tokens.end[candidates.starts + candidates.lengths - 1]
    labels, missed = np.full(len(line_ids), -1), []
    for line_id, entities in enumerate(spans):
        for kind, start, end in entities:
            is_match = (line_ids == line_id) & (starts == start) & (ends == end)
            labels[is_match] = kinds.index(kind)
            if not is_match.any():
                missed.append(Span(kind, start, end))
    return _TrainingBatch(
        candidates,
        line_ids,
        candidates.starts - tokens.breaks[line_ids] - 1,
        labels,
        missed,
    )
