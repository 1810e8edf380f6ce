"""Queries for term-level explanations of the current models' review predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.frames import union_with_key
from moodmill.functions.labels import unpack_class_columns
from moodmill.operators.explain import (
    get_top_class_terms,
    compute_contributions,
    get_top_sentiment_terms,
    get_top_words,
    with_influence,
)
from moodmill.operators.scoring import TextModel
from moodmill.sources.tables import Tables
from moodmill.workspace import checkpoint

TERMS_PER_CLASS = 50


def word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each in-vocabulary word's contribution to each class score, per review."""
    words = compute_contributions(*_load_reviews_and_model(Tables(spark, data_dir)))
    return words.select(
        col("doc_id").alias("review_id"), "term", *unpack_class_columns("scores", "s")
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each review's top contributing words and return their per-class scores."""
    words = get_top_words(*_load_reviews_and_model(Tables(spark, data_dir)))
    return words.select(
        col("doc_id").alias("review_id"),
        "term_rank",
        "term",
        *unpack_class_columns("scores", "s")
    )


def word_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top words, with scores as a percentage of its largest contribution."""
    words = with_influence(
        get_top_words(*_load_reviews_and_model(Tables(spark, data_dir)))
    )
    return words.select(
        col("doc_id").alias("review_id"),
        "term_rank",
        "term",
        *unpack_class_columns("influence", "pct")
    )


def film_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that contribute most to each film's positive or negative sentiment."""
    docs, model = _load_reviews_and_model(Tables(spark, data_dir), "film_id")
    words = get_top_sentiment_terms(
        docs.filter("film_id IS NOT NULL"), model, "film_id"
    )
    return words.selectExpr(
        "film_id", "term_rank", "term", "net", "n_docs AS n_reviews"
    )


def top_class_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top n-grams per model and class, by total contribution across all reviews."""
    tables = Tables(spark, data_dir)
    release = tables.releases.load()
    docs = checkpoint(release.docs(tables.texts("reviews")))
    models = release.models
    terms_by_model = {
        name: get_top_class_terms(docs, model, TERMS_PER_CLASS)
        for name, model in models.items()
    }
    return union_with_key(terms_by_model, "model").selectExpr(
        "model", "label", "term_rank", "term", "total_push", "n_docs AS n_reviews"
    )


def _load_reviews_and_model(
    tables: Tables, *extra_cols: str
) -> tuple[DataFrame, TextModel]:
    model = tables.releases.load().models["tfidf"]
    return tables.docs("reviews", model.spec.orders, *extra_cols), model
