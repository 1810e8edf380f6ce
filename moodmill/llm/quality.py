"""Text quality classifier: a small neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from moodmill.llm.arrays import (
    Words,
    build_byte_class_table,
    list_array,
    iter_chunk_slices,
    split_words,
)
from moodmill.llm.batches import map_texts, summed
from moodmill.llm.frames import bounded_sample
from moodmill.llm.network import Network

MIN_GOOD_SCORE = 0.7

# A word is a run of digits, of ASCII symbols or of any other non-whitespace bytes. Case is
# preserved, because all-caps text and stray symbols are strong quality signals.
_CLASSES = build_byte_class_table(
    b" \t\n\v\f\r", b"0123456789", b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", default=3
)
# The nonzero entries of an index vector.
_SIGNS = (1.0, 1.0, -1.0, -1.0)
# Pseudocount that smooths each text's mean towards the corpus mean, so short texts aren't outliers.
_PRIOR_WORDS = 30
# Convert context sums to word vectors in place, in this many chunks, to avoid copying the table.
_FINISHING_STEPS = 32


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with a fixed number of slots, into which words are hashed."""

    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        slots: int = 2**15,
        dims: int = 64,
        window: int = 1,
        seed: int = 0,
    ) -> "WordVectors":
        """Fit word vectors on all texts by random indexing (Kanerva, Kristoferson and Holst, 2000).

        Each slot has a sparse random index vector. A word's context is the sum of the index vectors
        of the words within `window` of its occurrences, rotated by their distance. Its vector is
        the sum of its L2-normalized context and index vectors, minus the corpus mean.
        """
        nonzero_dims = np.random.default_rng(seed).integers(
            dims, size=(len(_SIGNS), slots)
        )

        def accumulate_contexts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in iter_chunk_slices(batch["text"]):
                words, word_slots = _hash_words_to_slots(batch["text"][chunk], slots)
                text_indices = words.owners()
                acc[:, -1] += np.bincount(word_slots, minlength=slots)
                for distance in range(1, window + 1):
                    same_text = text_indices[distance:] == text_indices[:-distance]
                    left = word_slots[:-distance][same_text]
                    right = word_slots[distance:][same_text]
                    _add_index_vectors(
                        acc, left, right, (nonzero_dims + distance) % dims
                    )
                    _add_index_vectors(
                        acc, right, left, (nonzero_dims - distance) % dims
                    )

        totals = summed(docs.select("text"), accumulate_contexts, (slots, dims + 1))
        vectors, counts = totals[:, :-1], totals[:, -1]
        for chunk_slots in np.array_split(np.arange(slots), _FINISHING_STEPS):
            index_vectors = np.zeros((len(chunk_slots), dims))
            _add_index_vectors(
                index_vectors, np.arange(len(chunk_slots)), chunk_slots, nonzero_dims
            )
            vectors[chunk_slots] = _normalize_rows(
                vectors[chunk_slots]
            ) + _normalize_rows(index_vectors)
        vectors -= counts @ vectors / max(counts.sum(), 1)
        return cls(vectors.astype(np.float32))

    @property
    def n_features(self) -> int:
        return self.vectors.shape[1] + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool each text's word vectors and append statistics that the mean cannot capture.

        These are the log word count, the normalized word entropy, and the word repetition rates at
        lags 1 and 2. A text without words gets a zero vector.
        """
        words, word_slots = _hash_words_to_slots(texts, len(self.vectors))
        pooled = np.zeros((len(texts), self.n_features))
        for features, slots in zip(
            pooled, np.split(word_slots, words.bounds[1:-1]), strict=True
        ):
            if n_words := len(slots):
                unique_slots, counts = np.unique(slots, return_counts=True)
                mean = (
                    counts.astype(np.float32)
                    @ self.vectors[unique_slots]
                    / (n_words + _PRIOR_WORDS)
                )
                freqs = counts / n_words
                log_length = np.log1p(n_words)
                repeat_rates = [
                    np.count_nonzero(slots[lag:] == slots[:-lag]) / n_words
                    for lag in (1, 2)
                ]
                features[:] = np.append(
                    mean,
                    [log_length, -freqs @ np.log(freqs) / log_length, *repeat_rates],
                )
        return pooled


@dataclass(frozen=True)
class QualityClassifier:
    """Scores whole texts by the calibrated probability that they would be labelled good."""

    words: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        words: WordVectors | None = None,
        max_labels: int = 30_000,
        hidden: int = 16,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on `docs` (doc_id, text) and `labels` (doc_id, quality), where 1 means good.

        Word vectors are fitted on all documents unless `words` is given. The network is trained on
        at most `max_labels` labelled documents, sampled by a hash of their id. Label rows with a
        null are dropped and labels are averaged per id. If an id has several texts, only one is
        used. With no labels, every text that contains words scores 0.5.
        """
        words = words or WordVectors.fit(docs, seed=seed)
        valid_labels = (
            labels.select("doc_id", "quality").dropna().join(docs, "doc_id", "semi")
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
        sample = bounded_sample(mean_labels, col("doc_id"), max_labels)
        labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")

        def extract_features(texts: pa.Array) -> pa.Array:
            pooled = words.pool(texts).astype(np.float32)
            return list_array(
                pooled.ravel(), np.arange(len(texts) + 1) * words.n_features
            )

        featurized = labelled.withColumn(
            "features", map_texts("text", extract_features, "array<float>")
        )
        by_id = featurized.groupBy(xxhash64("doc_id").alias("lot"), "target")
        table = by_id.agg(F.max("features").alias("features")).toArrow().sort_by("lot")
        features = table["features"].combine_chunks().flatten().to_numpy()
        inputs = features.reshape(-1, words.n_features)
        has_words = inputs.any(axis=1)
        targets = table["target"].to_numpy()
        return cls(
            words, Network.fit(inputs[has_words], targets[has_words], hidden, seed)
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        pooled = self.words.pool(texts)
        # Round because the low-order bits of a matrix product depend on a row's batch position.
        return pa.array(
            self.network.probabilities(pooled).round(9) * pooled.any(axis=1)
        )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add a ``score`` column to `docs` (text, ...), replacing any existing one.

    The score depends only on the text, so duplicate rows get the same score. Null and blank texts
    score 0, texts are never truncated, and empty input gives empty output.
    """
    return docs.withColumn("score", map_texts("text", classifier.scores, "double"))


def filter_by_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = MIN_GOOD_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `score_quality` score is at least `min_score`."""
    return docs.filter(map_texts("text", classifier.scores, "double") >= min_score)


def _hash_words_to_slots(texts: pa.Array, n_slots: int) -> tuple[Words, np.ndarray]:
    words = split_words(texts, _CLASSES, lower=False)
    return words, (words.hashes() % np.uint64(n_slots)).astype(np.intp)


def _add_index_vectors(
    acc: np.ndarray, rows: np.ndarray, slots: np.ndarray, nonzero_dims: np.ndarray
) -> None:
    """Add the index vector of each ``slots[i]`` to row ``rows[i]`` of `acc`, in place."""
    row_offsets = rows * acc.shape[1]
    for dim_by_slot, sign in zip(nonzero_dims, _SIGNS, strict=True):
        np.add.at(acc.reshape(-1), row_offsets + dim_by_slot[slots], sign)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
