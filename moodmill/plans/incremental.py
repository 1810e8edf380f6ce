"""Queries that update stored results incrementally, through streaming or batch merges.

Each streaming query reads its table's files as they are discovered, runs until all available
input is processed, and returns the stored results.
"""

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions import utc
from moodmill.jobs.gram_counts import NgramCounts
from moodmill.jobs.review_scores import ReviewScores
from moodmill.sources.tables import Tables, select_texts
from moodmill.streaming.monitors import AccuracyStream, VocabularyStream
from moodmill.streaming.online import OnlineTraining
from moodmill.streaming.requests import (
    HourlySentiment,
    ScoringStream,
    SwappingScoringStream,
    summarize_responses,
)
from moodmill.training.text import list_term_weights
from moodmill.workspace import new_folder_path

EDIT_BATCHES = 3


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request once with both current models, including the top contributing words."""
    tables = Tables(spark, data_dir)
    job = ScoringStream(
        spark, new_folder_path(spark, "answers"), tables.releases.load()
    )
    return job.catch_up(tables.stream("predict_requests")).answers().drop("words")


def stream_score_release_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request once with the release that was active when it was received."""
    tables = Tables(spark, data_dir)
    job = SwappingScoringStream(
        spark, new_folder_path(spark, "answers"), tables.releases
    )
    return summarize_responses(
        job.catch_up(tables.stream("predict_requests")).answers()
    )


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid requests and predicted classes per hour, handling late and duplicate data."""
    tables = Tables(spark, data_dir)
    job = HourlySentiment(
        spark, new_folder_path(spark, "hours"), tables.releases.load()
    )
    return job.catch_up(tables.stream("predict_requests")).read()


def stream_vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TF-IDF vocabulary from all reviews streamed so far."""
    tables = Tables(spark, data_dir)
    job = VocabularyStream(spark, new_folder_path(spark, "vocabulary"), tables.cleaner)
    return job.catch_up(select_texts(tables.stream("reviews"), "reviews")).vocabulary()


def stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current models' accuracy on streamed phrases, grouped by rating date."""
    tables = Tables(spark, data_dir)
    job = AccuracyStream(
        spark, new_folder_path(spark, "accuracy"), tables.releases.load()
    )
    ratings = select_texts(tables.stream("phrases"), "phrases", "sentiment", "added_at")
    return job.catch_up(ratings).read()


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the current TF-IDF model once per week of streamed ratings and return its weights."""
    tables = Tables(spark, data_dir)
    job = OnlineTraining(
        spark, new_folder_path(spark, "online"), tables.releases.load()
    )
    job.work_off(tables.texts("phrases", "sentiment", "added_at")).close_week()
    return list_term_weights(job.model())


def merge_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly n-gram counts, recording when each n-gram reached the vocabulary threshold."""
    tables = Tables(spark, data_dir)
    texts = tables.texts("phrases", "added_at").withColumn(
        "week", utc.week_start("added_at")
    )
    counts = NgramCounts(spark, new_folder_path(spark, "gram-counts"), tables.cleaner)
    counts.add_delivery("phrases", texts)
    return counts.vocabulary().withColumnRenamed("term", "gram")


def upsert_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all reviews into a table, then merge in the full change feed of review edits."""
    tables = Tables(spark, data_dir)
    scores = ReviewScores(
        spark, new_folder_path(spark, "review-scores"), tables.releases.load()
    )
    scores.load_reviews(tables.read("reviews"))
    scores.merge_backlog(tables.read("review_edits"), EDIT_BATCHES)
    return scores.read()
