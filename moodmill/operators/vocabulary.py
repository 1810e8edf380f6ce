"""N-gram statistics and vocabulary fitting over a corpus.

Counts are partially aggregated before the shuffle, so frequent words cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from moodmill.frames import reindex_to_grid, columns_except
from moodmill.functions.grams import gram_order, ngrams
from moodmill.operators.ranking import with_row_number
from moodmill.operators.sieve import drop_rare_grams

# SQL predicate that matches exactly one `explode_bag` row per document.
IS_FIRST_ENTRY = "coalesce(entry, 0) = 0"


def explode_grams(cleaned_df: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Explode ``terms`` into one row per n-gram occurrence: ``gram_order``, ``pos``, ``term``."""
    passthrough_cols = columns_except(cleaned_df, "terms")
    terms = col("terms")
    order_structs = [
        struct(lit(order).alias("gram_order"), ngrams(terms, order).alias("_grams"))
        for order in orders
    ]
    return cleaned_df.select(*passthrough_cols, inline(array(*order_structs))).select(
        *passthrough_cols, "gram_order", posexplode("_grams").alias("pos", "term")
    )


def explode_bag(docs: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Explode ``bag`` into one row per distinct n-gram: ``n_terms``, ``entry``, ``term``, ``n``.

    ``entry`` is zero-based. A document with no n-grams yields a single row with a null entry.
    """
    passthrough_cols = columns_except(docs, "bag")
    gram_cols = [f"bag.order_{order}" for order in orders]
    entries = posexplode_outer(
        concat(*gram_cols) if len(gram_cols) > 1 else gram_cols[0]
    )
    exploded = docs.select(
        *passthrough_cols, "bag.n_terms", entries.alias("entry", "_gram")
    )
    return exploded.select(*passthrough_cols, "n_terms", "entry", "_gram.*")


def compute_gram_statistics(
    docs: DataFrame, orders: Sequence[int], *group_cols: str
) -> DataFrame:
    """Compute each n-gram's total count ``cf``, document frequency ``df`` and first occurrence.

    Spark prunes any aggregates that are not used downstream.
    """
    return (
        explode_bag(docs, orders)
        .filter("n IS NOT NULL")
        .groupBy(*group_cols, "term")
        .agg(
            expr("sum(n) AS cf"),
            expr("count(*) AS df"),
            expr("min(doc_id) AS first_doc"),
            expr("min_by(entry, doc_id) AS first_entry"),
        )
    )


def with_idf(statistics: DataFrame, n_docs: Column) -> DataFrame:
    """Add ``idf`` = ln(N / (df + 1)), unclamped: it is negative for a term in every document."""
    return statistics.withColumn("idf", log(n_docs / (col("df") + 1)))


def fit_vocabulary(
    docs: DataFrame,
    orders: Sequence[int],
    min_freq: int,
    *,
    numbered: bool = False,
    sieve: bool = False,
) -> DataFrame:
    """Return (term, cf, df, idf) for n-grams that occur at least `min_freq` times in the corpus.

    `numbered` adds a zero-based ``idx``, sorted by position in `orders`, then by first occurrence.
    `sieve` makes an extra pass to filter out rare n-grams before the shuffle. It does not change
    the result, and helps when network or shuffle disk is more constrained than CPU.
    """
    candidates = drop_rare_grams(docs, orders, min_freq) if sieve else docs
    frequent_grams = compute_gram_statistics(candidates, orders).filter(
        f"cf >= {min_freq}"
    )
    terms = with_idf(frequent_grams, docs.selectExpr("count(*)").scalar())
    if numbered:
        order_position = array_position(lit(list(orders)), gram_order("term"))
        sort_cols = ["listed_at", "first_doc", "first_entry"]
        terms = with_row_number(
            terms.withColumn("listed_at", order_position), sort_cols, "idx"
        )
    return terms.drop("listed_at", "first_doc", "first_entry")


def sweep_thresholds(
    docs: DataFrame, orders: Sequence[int], thresholds: Sequence[int]
) -> DataFrame:
    """Compute feature count, matrix cell count and coverage per n-gram order and ``min_freq``."""
    freq_buckets = (
        compute_gram_statistics(docs, orders)
        .groupBy(
            gram_order("term").alias("gram_order"),
            least("cf", lit(max(thresholds))).alias("tier"),
        )
        .agg(
            count("*").alias("grams"), F.sum("df").alias("df"), F.sum("cf").alias("cf")
        )
    )
    threshold_stats = (
        freq_buckets.withColumn("min_freq", explode(lit(list(thresholds))))
        .groupBy("gram_order", "min_freq")
        .agg(
            expr("sum(if(tier >= min_freq, grams, 0)) AS n_features"),
            expr("sum(if(tier >= min_freq, df, 0)) AS n_cells"),
            expr("sum(if(tier >= min_freq, cf, 0)) / sum(cf) AS coverage"),
        )
    )
    full_grid = reindex_to_grid(threshold_stats, gram_order=orders, min_freq=thresholds)
    return full_grid.fillna(0, ["n_features", "n_cells"])


def compute_drift(
    old_vocab: DataFrame, docs: DataFrame, orders: Sequence[int], min_freq: int
) -> DataFrame:
    """Compare `old_vocab` (term, idf) with a vocabulary fitted on `docs`."""
    in_new_vocab = col("cf") >= min_freq
    in_old_vocab = col("old_idf").isNotNull()
    joined = fit_vocabulary(docs, orders, min_freq=1).join(
        old_vocab.select("term", col("idf").alias("old_idf")), "term", "full"
    )
    return (
        joined.fillna(0, "cf")
        .filter(in_old_vocab | in_new_vocab)
        .select(
            "term",
            when(~in_old_vocab, "added")
            .when(~in_new_vocab, "dropped")
            .otherwise("kept")
            .alias("status"),
            "cf",
            "old_idf",
            when(in_new_vocab, col("idf")).alias("new_idf"),
        )
    )
