"""Document feature matrices: TF-IDF values, n-gram counts or binary indicators."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import NamedTuple, Self

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    sqrt,
    try_divide,
)

from moodmill.frames import columns_except
from moodmill.functions.grams import lookup_ngrams
from moodmill.functions.term_table import TermTable
from moodmill.operators.joins import Extent, lookup_join, measure, group_after_shuffle
from moodmill.operators.vocabulary import IS_FIRST_ENTRY, explode_bag, fit_vocabulary
from moodmill.session import MAX_BROADCAST_BYTES
from moodmill.workspace import checkpoint

# An n-gram's value before L2 normalisation, from its count n, the document's n_terms and its idf.
_RAW_VALUE_EXPRS = {
    "tfidf": "{idf} * n / n_terms",
    "count": "double(n)",
    "binary": "1D",
}


@dataclass(frozen=True)
class FeatureSpec:
    """Specifies which n-grams become features and how they are weighted.

    `min_freq` applies to an n-gram's total occurrences, not to its document frequency.
    """

    orders: tuple[int, ...] = (1,)
    min_freq: int = 3
    weighting: str = "count"

    def __post_init__(self) -> None:
        if (
            not self.orders
            or min(self.orders) < 1
            or len(set(self.orders)) < len(self.orders)
        ):
            raise ValueError(
                f"Gram orders must be distinct and positive, not {self.orders}."
            )
        if self.weighting not in _RAW_VALUE_EXPRS:
            raise ValueError(
                f"The weighting must be one of {', '.join(_RAW_VALUE_EXPRS)}."
            )

    @classmethod
    def from_settings(cls, settings: dict) -> Self:
        return cls(
            tuple(settings["orders"]), settings["min_freq"], settings["weighting"]
        )

    def settings(self) -> dict:
        return asdict(self)

    def raw_value(self, idf_column: str = "idf") -> str:
        """Return SQL for an n-gram's value, which is null if out of vocabulary (null idf)."""
        return f"if({idf_column} IS NULL, NULL, {_RAW_VALUE_EXPRS[self.weighting].format(idf=idf_column)})"


def required_gram_orders(specs: Iterable[FeatureSpec]) -> tuple[int, ...]:
    """Return the n-gram orders that must be counted to support all the given feature specs."""
    return tuple(sorted({order for spec in specs for order in spec.orders}))


TFIDF = FeatureSpec(orders=(1,), min_freq=3, weighting="tfidf")
NGRAM = FeatureSpec(orders=(1, 2), min_freq=5, weighting="count")
# The two models included in every release.
MODEL_SPECS = {"tfidf": TFIDF, "ngram": NGRAM}
MODEL_ORDERS = required_gram_orders(MODEL_SPECS.values())


class MatrixShape(NamedTuple):
    n_rows: int
    n_features: int
    n_nonzero: int
    density_pct: float | None


@dataclass(frozen=True, eq=False)
class Featurizer:
    """Featurizes documents using a fixed vocabulary with at least the columns (term, idx, idf).

    `n_buckets` is set if the stored vocabulary is bucketed by ``term``.
    """

    spec: FeatureSpec
    vocabulary: DataFrame
    known_extent: Extent | None = field(default=None, kw_only=True)
    n_buckets: int = field(default=0, kw_only=True)

    @classmethod
    def fit(cls, docs: DataFrame, spec: FeatureSpec, *, numbered: bool = False) -> Self:
        """Fit the vocabulary and idf on documents.

        With `numbered`, used for every persisted vocabulary, ``idx`` runs from 0 in order of
        first occurrence. Otherwise it is just a unique key, which avoids sorting the terms.
        """
        vocabulary = fit_vocabulary(docs, spec.orders, spec.min_freq, numbered=numbered)
        if not numbered:
            vocabulary = checkpoint(
                vocabulary.withColumn("idx", monotonically_increasing_id())
            )
        return cls(spec, vocabulary)

    @cached_property
    def extent(self) -> Extent:
        """The size of the vocabulary, which determines whether it is broadcast."""
        return self.known_extent or measure(self.vocabulary)

    @property
    def n_features(self) -> int:
        return self.extent.n_rows

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return one row per document and in-vocabulary n-gram, with the columns of both.

        ``n`` is the count, ``raw_val`` the weighted value, and ``val`` that value L2-normalised per
        document. N-grams are shuffled only if the vocabulary is too large to broadcast.
        """
        if self.fits_in_tasks():
            passthrough = columns_except(docs, "bag")
            weighted = docs.withColumn(
                "bag", self._known_grams(term="term", n="n", val="val")
            )
            ngrams = weighted.select(
                *passthrough, "bag.n_terms", inline_outer("bag.grams")
            )
            return self._raw_values(ngrams, "inner")
        squared = expr("raw_val * raw_val")
        l2_norm = sqrt(F.sum(squared).over(Window.partitionBy("doc_id")))
        normalized = coalesce(try_divide("raw_val", l2_norm), lit(0.0))
        entries = explode_bag(docs, self.spec.orders)
        return self._raw_values(entries, "inner").withColumn("val", normalized)

    def vectors(self, docs: DataFrame, *, normalize: bool = True) -> DataFrame:
        """Return one row per document, with ``bag`` replaced by unordered (idx, val) ``cells``."""
        if self.fits_in_tasks():
            matched = self._known_grams(
                idx="idx", val="val" if normalize else "raw_val"
            )
            return docs.withColumn("cells", matched["grams"]).drop("bag")
        entries = self._raw_values(explode_bag(docs, self.spec.orders), "left")
        filtered = entries.filter(f"idx IS NOT NULL OR {IS_FIRST_ENTRY}")
        doc_vectors = group_after_shuffle(filtered, *columns_except(docs, "bag")).agg(
            expr(
                "collect_list(if(idx IS NULL, NULL, struct(idx, raw_val AS val))) AS cells"
            ),
            expr("sqrt(sum(raw_val * raw_val)) AS _length"),
        )
        if normalize:
            scaled = "struct(cell.idx AS idx, if(_length = 0, 0D, cell.val / _length) AS val)"
            doc_vectors = doc_vectors.withColumn(
                "cells", expr(f"transform(cells, cell -> {scaled})")
            )
        return doc_vectors.drop("_length")

    def fitted_shape(self, n_docs: int) -> MatrixShape:
        """Derive the matrix shape for the `n_docs` training documents from the vocabulary."""
        nonzero_expr = "if(idf = 0, 0, df)" if self.spec.weighting == "tfidf" else "df"
        totals = self.vocabulary.selectExpr(
            "count(*)", f"coalesce(sum({nonzero_expr}), 0)"
        )
        n_features, n_nonzero = totals.first()
        density = (
            100 * n_nonzero / (n_docs * n_features) if n_docs * n_features else None
        )
        return MatrixShape(n_docs, n_features, n_nonzero, density)

    def fits_in_tasks(self) -> bool:
        """Return whether the vocabulary is small enough to broadcast."""
        return self.extent.n_bytes <= MAX_BROADCAST_BYTES.of(
            self.vocabulary.sparkSession
        )

    @cached_property
    def _terms(self) -> Broadcast:
        return self._broadcast()

    @cached_property
    def numbered_terms(self) -> Broadcast:
        """A cached broadcast `TermTable` with ``idx``. Use only if `fits_in_tasks` is true."""
        return self._broadcast("bigint(idx) AS idx")

    def _broadcast(self, *extra_columns: str) -> Broadcast:
        """Broadcast only the required vocabulary columns, as every Python worker holds a copy."""
        idf_columns = ["idf"] if self.spec.weighting == "tfidf" else []
        terms = self.vocabulary.selectExpr(
            "term", *idf_columns, *extra_columns
        ).toArrow()
        return self.vocabulary.sparkSession.sparkContext.broadcast(TermTable.of(terms))

    def _known_grams(self, **fields: str) -> Column:
        terms = self.numbered_terms if "idx" in fields.values() else self._terms
        return lookup_ngrams(
            "bag", self.spec.orders, terms, self.spec.weighting, fields
        )

    def _raw_values(self, entries: DataFrame, how: str) -> DataFrame:
        join_options = {"table_bytes": self.extent.n_bytes, "n_buckets": self.n_buckets}
        joined = lookup_join(entries, self.vocabulary, ["term"], how, **join_options)
        return joined.withColumn("raw_val", expr(self.spec.raw_value()))
