"""Per-row sparse dot products of a document's n-gram features and broadcast model weights."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from moodmill.functions.grams import compute_ngram_weights
from moodmill.functions.portions import iter_bag_chunks
from moodmill.functions.sparse import matrix_to_lists

TOP_WORDS_TYPE = "array<struct<term: string, strength: double, scores: array<double>>>"


class SharedModel(NamedTuple):
    """A broadcast model. `terms` is a `TermTable` with place (alphabetical rank), idf, w_0, ..."""

    terms: Broadcast
    orders: Sequence[int]
    weighting: str
    n_classes: int


def compute_model_sums(
    bag: Column | str,
    models: Sequence[SharedModel],
    explain_idx: int | None,
    top_k: int,
) -> Column:
    """Return a struct of a bag's ``n_terms`` and these aggregates for the model at each index i:

    - ``_known_<i>`` and ``_matched_<i>``: distinct and total counts of in-vocabulary n-grams;
    - ``_length_<i>``: the L2 norm of their raw values;
    - ``_dot_<i>_<label>``: the dot product of those values and the weights for a class.

    The model at `explain_idx` also returns its `top_k` highest-contributing ``words``. When applied
    directly to `grams.ngram_bag`, both UDFs run in the same Python call.
    """
    field_types = {"n_terms": "int"}
    for i, model in enumerate(models):
        field_types |= dict.fromkeys([f"_known_{i}", f"_matched_{i}"], "bigint")
        dot_fields = (f"_dot_{i}_{label}" for label in range(model.n_classes))
        field_types |= dict.fromkeys([f"_length_{i}", *dot_fields], "double")
    if explain_idx is not None:
        field_types["words"] = TOP_WORDS_TYPE

    def compute_fields(bags: pa.Array) -> Iterator[np.ndarray | pa.Array]:
        yield bags.field("n_terms")
        top_words = []
        for i, model in enumerate(models):
            doc_idx, features = compute_ngram_weights(
                bags, model.orders, model.terms.value, model.weighting
            )
            scores = [
                features[f"w_{label}"] * features["raw_val"]
                for label in range(model.n_classes)
            ]
            addends = (features["n"].to_numpy(), features["raw_val"] ** 2, *scores)
            n_matched, sq_norms, *dots = (
                np.bincount(doc_idx, arr, len(bags)) for arr in addends
            )
            yield from (
                np.bincount(doc_idx, minlength=len(bags)),
                n_matched.astype(np.int64),
            )
            yield from np.array([np.sqrt(sq_norms), *dots], float)
            if i == explain_idx:
                top_words = [
                    _top_ngrams(doc_idx, features, np.array(scores).T, len(bags), top_k)
                ]
        yield from top_words

    @arrow_udf(f"struct<{', '.join(map(': '.join, field_types.items()))}>")
    def multiply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in iter_bag_chunks(batches):
            yield pa.StructArray.from_arrays(
                list(compute_fields(bags)), list(field_types)
            )

    # Mark as nondeterministic so the optimiser doesn't run it twice, for a filter and a projection.
    return multiply.asNondeterministic()(bag)


def _top_ngrams(
    doc_idx: np.ndarray, features: dict, scores: np.ndarray, n_docs: int, count: int
) -> pa.ListArray:
    """Return each document's top `count` n-grams by max absolute score, then alphabetically."""
    strengths = np.abs(scores).max(axis=1)
    sort_idx = np.lexsort((features["place"], -strengths, doc_idx))
    ranks = np.arange(len(sort_idx)) - doc_idx[sort_idx].searchsorted(doc_idx[sort_idx])
    top_idx = sort_idx[ranks < count]
    top_words = pa.StructArray.from_arrays(
        [
            features["term"].take(top_idx),
            strengths[top_idx],
            matrix_to_lists(scores[top_idx]),
        ],
        ["term", "strength", "scores"],
    )
    offsets = doc_idx[top_idx].searchsorted(np.arange(n_docs + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), top_words)
