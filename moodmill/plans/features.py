"""Queries for building feature matrices, in long format or as sparse row vectors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from moodmill.frames import create_small_df, repartition_if_small
from moodmill.operators.features import (
    MODEL_ORDERS,
    NGRAM,
    TFIDF,
    FeatureSpec,
    Featurizer,
)
from moodmill.operators.ranking import settled, top_k
from moodmill.operators.scoring import TOP_WORDS
from moodmill.operators.vectors import unit_length, valid_cells
from moodmill.sources.featurizers import load_featurizer, save_featurizer
from moodmill.sources.tables import Tables
from moodmill.training.text import fit_featurizers
from moodmill.workspace import checkpoint, new_folder_path


def term_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vocabulary term's count and frequency relative to all terms in the review."""
    features = _fit_transform(Tables(spark, data_dir), "reviews", TFIDF)
    return features.selectExpr(
        "doc_id AS review_id", "term", "bigint(n) AS n_occurrences", "n / n_terms AS tf"
    )


def tfidf_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the phrases as L2-normalized TF-IDF and save the fitted vocabulary and IDF."""
    features = _fit_transform(Tables(spark, data_dir), "phrases", TFIDF, store=True)
    return features.selectExpr("doc_id AS phrase_id", "term", "val")


def ngram_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the phrases as L2-normalized unigram and bigram counts and save the vocabulary."""
    features = _fit_transform(Tables(spark, data_dir), "phrases", NGRAM, store=True)
    return features.selectExpr("doc_id AS phrase_id", "term AS gram", "val")


def ngram_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the reviews as L2-normalized binary unigram and bigram features."""
    spec = replace(NGRAM, weighting="binary")
    features = _fit_transform(Tables(spark, data_dir), "reviews", spec)
    return features.selectExpr("doc_id AS review_id", "term AS gram", "val")


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reviews' raw and L2-normalized TF-IDF values using the published vocabulary."""
    tables = Tables(spark, data_dir)
    model = tables.releases.load().models["tfidf"]
    features = model.transform(tables.docs("reviews", model.spec.orders))
    return features.selectExpr("doc_id AS review_id", "term", "idx", "raw_val", "val")


def ngram_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the reviews using a unigram and bigram vocabulary fitted on the phrases."""
    tables = Tables(spark, data_dir)
    featurizer = Featurizer.fit(tables.docs("phrases", NGRAM.orders), NGRAM)
    features = featurizer.transform(tables.docs("reviews", NGRAM.orders))
    return features.selectExpr(
        "doc_id AS review_id", "term AS gram", "bigint(n) AS n_occurrences", "val"
    )


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document's word counts as 'index:count' pairs, indexed by first occurrence."""
    spec = FeatureSpec(orders=(1,), min_freq=3, weighting="count")
    docs = checkpoint(Tables(spark, data_dir).docs("documents", spec.orders))
    featurizer = Featurizer.fit(docs, spec, numbered=True)
    pairs_expr = (
        "transform(sort_array(cells), cell -> concat(cell.idx, ':', bigint(cell.val)))"
    )
    return featurizer.vectors(docs, normalize=False).selectExpr(
        "doc_id",
        f"{featurizer.n_features}L AS n_features",
        "bigint(size(cells)) AS n_nonzero",
        f"array_join({pairs_expr}, ' ') AS cells",
    )


def top_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with the highest TF-IDF values in each document."""
    features = _fit_transform(Tables(spark, data_dir), "documents", TFIDF)
    top_terms = top_k(
        features, ["doc_id"], [settled("val").desc(), "term"], TOP_WORDS, "term_rank"
    )
    return top_terms.select("doc_id", "term_rank", "term", "val")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize each row of a user-supplied sparse matrix and return it in long format."""
    rows = repartition_if_small(Tables(spark, data_dir).read("feature_rows"), "row_id")
    normalized = unit_length(rows.withColumn("cells", valid_cells("cells")))
    return normalized.select("row_id", inline_outer("cells")).filter("idx IS NOT NULL")


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and density of each model's phrase feature matrix."""
    docs = checkpoint(Tables(spark, data_dir).docs("phrases", MODEL_ORDERS))
    n_docs = docs.count()
    rows = [
        (name, *featurizer.fitted_shape(n_docs))
        for name, featurizer in fit_featurizers(docs).items()
    ]
    schema = "model string, n_rows bigint, n_features bigint, n_nonzero bigint, density_pct double"
    return create_small_df(spark, rows, schema)


def _fit_transform(
    tables: Tables, name: str, spec: FeatureSpec, *, store: bool = False
) -> DataFrame:
    """Preprocess a text table once, fit a featurizer on it and transform the same table."""
    docs = checkpoint(tables.docs(name, spec.orders))
    featurizer = Featurizer.fit(docs, spec, numbered=store)
    if store:
        featurizer_dir = new_folder_path(tables.spark, "featurizer")
        save_featurizer(featurizer_dir, tables.cleaner, featurizer)
        _, featurizer = load_featurizer(tables.spark, featurizer_dir)
    return featurizer.transform(docs)
