"""Text preprocessing queries: normalization, tokenization, stop word removal and stemming."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.frames import reindex_to_grid, repartition_if_small
from moodmill.functions.text import drop_words, normalize, tokens
from moodmill.operators.cleaning import (
    count_removed_stop_words,
    build_stem_table,
    token_rows,
)
from moodmill.operators.vocabulary import explode_grams
from moodmill.sources.tables import Tables


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review and remove all characters except a-z and whitespace."""
    reviews = repartition_if_small(Tables(spark, data_dir).read("reviews"), "review_id")
    return reviews.select("review_id", normalize("review_text").alias("normalized"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token in each phrase, with its position."""
    return token_rows(Tables(spark, data_dir).texts("phrases")).toDF(
        "phrase_id", "pos", "token"
    )


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop word, excluding protected words, with the number of tokens it removes."""
    tables = Tables(spark, data_dir)
    removal_counts = count_removed_stop_words(tables.texts("phrases"), tables.cleaner)
    return reindex_to_grid(removal_counts, word=tables.cleaner.stop_words).fillna(0)


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each review's unstemmed tokens and count kept and dropped tokens."""
    tables = Tables(spark, data_dir)
    return (
        repartition_if_small(tables.read("reviews"), "review_id")
        .withColumn("words", tokens("review_text"))
        .withColumn("kept", drop_words("words", tables.cleaner.stop_words))
        .selectExpr(
            "review_id",
            "array_join(kept, ' ') AS tokens",
            "bigint(size(kept)) AS n_kept",
            "bigint(size(words) - size(kept)) AS n_dropped",
        )
    )


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token in the phrases and reviews with its stem and occurrence count."""
    tables = Tables(spark, data_dir)
    return build_stem_table(tables.texts("phrases").union(tables.texts("reviews")))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phrase's terms after all four preprocessing steps."""
    tables = Tables(spark, data_dir)
    return tables.cleaner.clean(tables.texts("phrases")).selectExpr(
        "doc_id AS phrase_id",
        "array_join(terms, ' ') AS terms",
        "bigint(size(terms)) AS n_terms",
    )


def ngram_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigrams and trigrams in each phrase, with their positions."""
    tables = Tables(spark, data_dir)
    ngrams = explode_grams(tables.cleaner.clean(tables.texts("phrases")), orders=(1, 3))
    return ngrams.toDF("phrase_id", "gram_order", "pos", "gram")
