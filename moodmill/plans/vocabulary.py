"""Queries that compute exact or sketch-based term and n-gram counts and build vocabularies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.frames import reindex_to_grid, union_with_key
from moodmill.functions.grams import gram_order
from moodmill.operators.features import NGRAM, TFIDF, FeatureSpec
from moodmill.operators.sketches import approx_distinct_grams, find_frequent_grams
from moodmill.operators.vocabulary import (
    compute_drift,
    fit_vocabulary,
    compute_gram_statistics,
    sweep_thresholds,
)
from moodmill.sources.tables import Tables

UP_TO_TRIPLES = (1, 2, 3)
SWEPT_THRESHOLDS = (1, 2, 3, 5, 10, 20, 50, 100)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in the phrases."""
    docs = Tables(spark, data_dir).docs("phrases", TFIDF.orders)
    return compute_gram_statistics(docs, TFIDF.orders).select("term", "cf")


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram, bigram and trigram in the reviews."""
    counts = compute_gram_statistics(
        Tables(spark, data_dir).docs("reviews", UP_TO_TRIPLES), UP_TO_TRIPLES
    )
    return counts.select(
        col("term").alias("gram"), gram_order("term").alias("gram_order"), "cf"
    )


def doc_freq_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases' TF-IDF vocabulary with each term's document frequency and IDF."""
    return _vocabulary(Tables(spark, data_dir), "phrases", TFIDF).select(
        "term", "df", "idf"
    )


def doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collection and document frequencies for long documents, where the two differ most."""
    return _vocabulary(Tables(spark, data_dir), "documents", TFIDF).select(
        "term", "cf", "df"
    )


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDF of frequent review unigrams and bigrams, for a TF-IDF model with bigrams."""
    vocabulary = _vocabulary(Tables(spark, data_dir), "reviews", NGRAM)
    return vocabulary.selectExpr("term AS gram", "df", "idf")


def tfidf_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases' TF-IDF vocabulary, indexed by first occurrence."""
    vocabulary = _vocabulary(Tables(spark, data_dir), "phrases", TFIDF, numbered=True)
    return vocabulary.select("term", "idx", "cf")


def ngram_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases' unigram and bigram vocabulary, indexed by order and first occurrence."""
    vocabulary = _vocabulary(
        Tables(spark, data_dir), "phrases", NGRAM, numbered=True, sieve=True
    )
    return vocabulary.select(
        col("term").alias("gram"), gram_order("term").alias("gram_order"), "idx", "cf"
    )


def min_freq_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage, feature count and sparse matrix entry count per frequency threshold."""
    docs = Tables(spark, data_dir).docs("phrases", NGRAM.orders)
    return sweep_thresholds(docs, NGRAM.orders, SWEPT_THRESHOLDS)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that retraining on current phrases would add, drop or keep, with their IDF."""
    tables = Tables(spark, data_dir)
    published_vocab = tables.releases.load().models["tfidf"].vocabulary
    return compute_drift(
        published_vocab,
        tables.docs("phrases", TFIDF.orders),
        TFIDF.orders,
        TFIDF.min_freq,
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct n-grams in the phrases, the reviews and their union."""
    tables = Tables(spark, data_dir)
    corpora = {name: tables.texts(name) for name in ("phrases", "reviews")}
    docs = tables.cleaner.count(union_with_key(corpora, "corpus"), UP_TO_TRIPLES)
    sizes = approx_distinct_grams(docs, UP_TO_TRIPLES, by="corpus", overall="both")
    return reindex_to_grid(
        sizes, corpus=[*corpora, "both"], gram_order=UP_TO_TRIPLES
    ).fillna(0)


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review unigrams and bigrams that make up at least 1 in 5,000 n-grams of their order."""
    docs = Tables(spark, data_dir).docs("reviews", NGRAM.orders)
    return find_frequent_grams(docs, NGRAM.orders, one_in=5000).withColumnRenamed(
        "term", "gram"
    )


def _vocabulary(
    tables: Tables, name: str, spec: FeatureSpec, **options: bool
) -> DataFrame:
    return fit_vocabulary(
        tables.docs(name, spec.orders), spec.orders, spec.min_freq, **options
    )
