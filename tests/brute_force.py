"""Single-machine reference implementations of featurization and training to verify Spark results."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh64_digest

from moodmill import Cleaner, FeatureSpec
from moodmill.functions.porter import stem


def extract_terms(text: str | None, cleaner: Cleaner) -> list[str]:
    token_letters = (
        re.findall("[a-z]", token) for token in (text or "").lower().split()
    )
    words = [
        word
        for word in map("".join, token_letters)
        if word and word not in cleaner.stop_words
    ]
    return [stem(word) for word in words] if cleaner.stem else words


def count_ngrams(terms: Sequence[str], orders: Sequence[int]) -> Counter:
    windows = (
        zip(*(terms[i:] for i in range(order)), strict=False) for order in orders
    )
    return Counter("_".join(ngram) for ngrams in windows for ngram in ngrams)


def assign_blocks(doc_ids: Sequence[int], block_rows: int = 8192) -> list[np.ndarray]:
    """Partition ascending `doc_ids` using Spark's hash and return their positions per block."""
    digests = (
        xxh64_digest(doc_id.to_bytes(8, "little", signed=True), seed=42)
        for doc_id in doc_ids
    )
    hashes = np.array([int.from_bytes(digest, signed=True) for digest in digests])
    n_blocks = max(len(hashes) // block_rows, 1)
    return [np.flatnonzero(hashes % n_blocks == block) for block in range(n_blocks)]


class Features:
    """Vectorizer that fits a vocabulary on texts and converts any text to an {ngram: value} row."""

    def __init__(
        self, texts: Sequence[str | None], cleaner: Cleaner, spec: FeatureSpec
    ):
        self.cleaner, self.spec = cleaner, spec
        corpus_freq, doc_freq = Counter(), Counter()
        for ngram_counts in map(self._bag, texts):
            corpus_freq.update(ngram_counts)
            doc_freq.update(ngram_counts.keys())
        vocabulary = [
            ngram for ngram in corpus_freq if corpus_freq[ngram] >= spec.min_freq
        ]
        self.idf = {
            ngram: math.log(len(texts) / (doc_freq[ngram] + 1)) for ngram in vocabulary
        }

    def __len__(self) -> int:
        return len(self.idf)

    def rows(self, texts: Sequence[str | None]) -> list[dict]:
        return [self._row(self._bag(text)) for text in texts]

    def _bag(self, text: str | None) -> Counter:
        return count_ngrams(extract_terms(text, self.cleaner), self.spec.orders)

    def _row(self, ngram_counts: Counter) -> dict:
        raw_values = {
            ngram: {"tfidf": n * self.idf[ngram], "count": n, "binary": 1}[
                self.spec.weighting
            ]
            for ngram, n in ngram_counts.items()
            if ngram in self.idf
        }
        norm = math.hypot(*raw_values.values()) or 1
        return {ngram: value / norm for ngram, value in raw_values.items()}


class Matrix:
    """Sparse COO matrix built from {column: value} rows, with a trailing bias column of ones."""

    def __init__(self, rows: Sequence[dict], columns: Sequence):
        column_index = {column: j for j, column in enumerate(columns)}
        entries = [(i, len(columns), 1.0) for i in range(len(rows))]
        for i, row in enumerate(rows):
            entries += [
                (i, column_index[column], row[column])
                for column in row
                if column in column_index
            ]
        self.i, self.j, self.value = map(np.array, zip(*entries, strict=True))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self.i, self.value * w[self.j]) for w in weights.T]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self.j, self.value * r[self.i]) for r in row_values.T]
        )

    def proba(self, weights: np.ndarray) -> np.ndarray:
        logits = self.times(weights)
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


@dataclass
class Model:
    columns: list
    weights: np.ndarray

    def proba(self, rows: Sequence[dict]) -> np.ndarray:
        return Matrix(rows, self.columns).proba(self.weights)

    def accuracy(self, rows: Sequence[dict], labels: Sequence[int]) -> float:
        return float(np.mean(self.proba(rows).argmax(axis=1) == np.asarray(labels)))


class Loss:
    """Class-weighted cross-entropy loss with an L2 penalty."""

    def __init__(self, rows, labels, penalty=0.0005, n_classes=3, balanced=True):
        self.columns = sorted({column for row in rows for column in row})
        self.matrix = Matrix(rows, self.columns)
        self.truth = np.eye(n_classes)[np.asarray(labels)]
        class_size = self.truth @ self.truth.sum(axis=0)
        self.share = 1 / (
            n_classes * class_size if balanced else np.full(len(rows), len(rows))
        )
        self.penalty = np.append(np.full(len(self.columns), penalty), 0)[:, None]
        self.zeros = np.zeros((len(self.columns) + 1, n_classes))

    def value(self, weights: np.ndarray) -> float:
        true_class_proba = (self.matrix.proba(weights) * self.truth).sum(axis=1)
        return float(
            self.share @ -np.log(true_class_proba)
            + (self.penalty * weights**2).sum() / 2
        )

    def descend(self, epochs: int, learning_rate: float) -> Model:
        weights = self.zeros
        for step_size in learning_rate * 0.98 ** np.arange(epochs):
            weights = (weights - step_size * self._slope(weights)) * (
                1 - step_size * self.penalty
            )
        return Model(self.columns, weights)

    def descend_in_blocks(
        self, blocks: list, epochs: int, learning_rate: float, batch_size=256
    ) -> Model:
        """Run mini-batch SGD per block and average the weights, with momentum between epochs."""
        n_rows = len(self.truth)
        n_steps = math.ceil(max(map(len, blocks)) / batch_size)
        weights = prev_weights = self.zeros
        for epoch, step_size in enumerate(
            learning_rate * 0.98 ** np.arange(epochs), start=1
        ):
            start_weights = weights + min(1 - 1 / len(blocks), 2 / 3) * (
                weights - prev_weights
            )
            prev_weights, weights = weights, self.zeros
            for row_indices in blocks:
                block_weights = start_weights
                shuffled = np.random.default_rng((42, epoch)).permutation(row_indices)
                for batch in np.array_split(shuffled, n_steps):
                    row_scales = (
                        np.bincount(batch, minlength=n_rows) * n_rows / len(batch)
                    )
                    block_weights = (
                        block_weights
                        - step_size * self._slope(block_weights, row_scales)
                    ) * (1 - step_size * self.penalty)
                weights = weights + block_weights * len(row_indices) / n_rows
        return Model(self.columns, weights)

    def minimise(self) -> Model:
        """Minimise the loss with Newton's method, independently of the library's solvers."""
        weights = self.zeros
        while (
            np.abs(gradient := self._slope(weights) + self.penalty * weights).max()
            > 1e-8
        ):
            step = self._newton_step(weights, gradient)
            while self.value(weights - step) > self.value(weights) + 1e-14:
                step /= 2
            weights = weights - step
        return Model(self.columns, weights)

    def _slope(
        self, weights: np.ndarray, row_scales: np.ndarray | float = 1.0
    ) -> np.ndarray:
        errors = self.matrix.proba(weights) - self.truth
        return self.matrix.transposed_times((self.share * row_scales)[:, None] * errors)

    def _newton_step(self, weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Solve Hessian * step = gradient by conjugate gradients."""
        proba = self.matrix.proba(weights)
        step = self.zeros
        residual = gradient
        direction = gradient
        while (residual_norm_sq := (residual**2).sum()) > 1e-4 * (gradient**2).sum():
            proba_delta = proba * self.matrix.times(direction)
            proba_delta -= proba * proba_delta.sum(axis=1, keepdims=True)
            hessian_product = self.matrix.transposed_times(
                self.share[:, None] * proba_delta
            )
            hessian_product += self.penalty * direction
            step_size = residual_norm_sq / (direction * hessian_product).sum()
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual**2).sum() / residual_norm_sq * direction
        return step
