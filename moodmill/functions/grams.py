"""N-gram functions for term arrays. An n-gram of order n is n adjacent terms joined by '_'.

Orders are an explicit list, not a range: (1, 3) means unigrams and trigrams, but no bigrams.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    length,
    lit,
    replace,
    size,
    transform,
)

from moodmill.functions.portions import iter_bag_chunks, iter_term_chunks
from moodmill.functions.term_table import TermTable

SEPARATOR = "_"
_FIELD_TYPES = {
    "term": "string",
    "n": "int",
    "idx": "bigint",
    "raw_val": "double",
    "val": "double",
}


def ngrams(terms: Column, order: int) -> Column:
    """Return the n-grams of size `order` by start position; empty if there are too few terms."""
    if order == 1:
        return terms
    last_terms = F.slice(terms, order, size(terms))
    return transform(
        last_terms,
        lambda last_term, start: concat_ws(
            SEPARATOR,
            *(terms[start + offset] for offset in range(order - 1)),
            last_term,
        ),
    )


def gram_order(ngram: Column | str) -> Column:
    """Return the number of terms in an n-gram."""
    return length(ngram) - length(replace(ngram, lit(SEPARATOR))) + 1


def ngram_bag(terms: Column | str, orders: Sequence[int]) -> Column:
    """Return a struct of ``n_terms`` and one list of n-gram counts, ``order_<n>``, per order.

    Each list holds distinct (term, n) pairs in order of first occurrence. This is an Arrow UDF
    because Spark cannot count an array's elements without sorting or shuffling them. When applied
    directly to the stemmer's output, both UDFs run in the same Python call.
    """
    list_names = [f"order_{order}" for order in orders]
    fields_ddl = ", ".join(
        f"{name}: array<struct<term: string, n: int>>" for name in list_names
    )

    @arrow_udf(f"struct<n_terms: int, {fields_ddl}>")
    def count_grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for docs in iter_term_chunks(batches):
            ngram_counts = [_count_ngrams(docs, order) for order in orders]
            n_terms = docs.value_lengths().fill_null(0)
            yield pa.StructArray.from_arrays(
                [n_terms, *ngram_counts], ["n_terms", *list_names]
            )

    return count_grams(terms)


def lookup_ngrams(
    bag: Column | str,
    orders: Sequence[int],
    vocabulary: Broadcast,
    weighting: str,
    fields: Mapping[str, str],
) -> Column:
    """Return a struct of a bag's ``n_terms`` and its in-vocabulary ``grams``.

    `vocabulary` is a broadcast `TermTable` with idx and idf. `fields` maps each output field to
    one of term, n, idx, raw_val or val (raw_val, L2-normalised per document). When applied directly
    to `ngram_bag`, both UDFs run in the same Python call.
    """
    fields_ddl = ", ".join(
        f"{name}: {_FIELD_TYPES[source]}" for name, source in fields.items()
    )

    @arrow_udf(f"struct<n_terms: int, grams: array<struct<{fields_ddl}>>>")
    def vectorize_bags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in iter_bag_chunks(batches):
            doc_idx, features = compute_ngram_weights(
                bags, orders, vocabulary.value, weighting
            )
            selected = [features[source] for source in fields.values()]
            grams = pa.StructArray.from_arrays(selected, list(fields))
            sort_idx = doc_idx.argsort(kind="stable")
            offsets = np.searchsorted(
                doc_idx[sort_idx], np.arange(len(bags) + 1)
            ).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, grams.take(sort_idx))
            yield pa.StructArray.from_arrays(
                [bags.field("n_terms"), lists], ["n_terms", "grams"]
            )

    return vectorize_bags(bag)


def compute_ngram_weights(
    bags: pa.Array, orders: Sequence[int], term_table: TermTable, weighting: str
) -> tuple[np.ndarray, dict]:
    """Return the bag indices and named feature columns of all in-vocabulary n-grams."""
    lists = [bags.field(f"order_{order}") for order in orders]
    grams = pa.concat_arrays([arr.flatten() for arr in lists])
    encoded = grams.field("term").dictionary_encode()
    vocab, rows = (
        term_table.rows,
        term_table.find(encoded.dictionary)[encoded.indices.to_numpy()],
    )
    doc_idx = np.concatenate([arr.value_parent_indices().to_numpy() for arr in lists])[
        rows >= 0
    ]
    grams, rows = grams.filter(rows >= 0), rows[rows >= 0]

    raw = (
        np.ones(len(rows))
        if weighting == "binary"
        else grams.field("n").to_numpy().astype(float)
    )
    if weighting == "tfidf":
        raw = (
            vocab["idf"].to_numpy()[rows]
            * raw
            / bags.field("n_terms").to_numpy()[doc_idx]
        )
    norms = np.sqrt(np.bincount(doc_idx, raw * raw))[doc_idx]
    return doc_idx, {
        "term": grams.field("term"),
        "n": grams.field("n"),
        **{name: vocab[name].to_numpy()[rows] for name in vocab.column_names[1:]},
        "raw_val": raw,
        "val": np.divide(raw, norms, out=np.zeros(len(raw)), where=norms > 0),
    }


def _count_ngrams(docs: pa.ListArray, order: int) -> pa.ListArray:
    terms = docs.flatten()
    doc_idx = docs.value_parent_indices().to_numpy()
    end_doc_idx = doc_idx[order - 1 :]
    starts = np.flatnonzero(doc_idx[: len(end_doc_idx)] == end_doc_idx)
    grams = terms
    if order > 1:
        parts = (terms.take(starts + offset) for offset in range(order))
        grams = pc.binary_join_element_wise(*parts, pa.scalar(SEPARATOR, terms.type))

    group_keys = (
        doc_idx[starts] * len(grams) + grams.dictionary_encode().indices.to_numpy()
    )
    _, first_idx, counts = np.unique(group_keys, return_index=True, return_counts=True)
    n = np.zeros(len(grams), np.int32)
    n[first_idx] = counts
    unique_idx = np.flatnonzero(n)
    offsets = np.searchsorted(
        doc_idx[starts[unique_idx]], np.arange(len(docs) + 1)
    ).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [grams.take(unique_idx), n[unique_idx]], ["term", "n"]
    )
    return pa.ListArray.from_arrays(offsets, entries)
