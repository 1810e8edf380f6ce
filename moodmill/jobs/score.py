"""Batch scoring: both models' predictions for a table of texts, with word-level explanations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moodmill.frames import columns_except
from moodmill.operators.scoring import class_and_probabilities
from moodmill.sources.releases import Release
from moodmill.workspace import write_table

# Explanations list single words, so they use the unigram-only model.
EXPLAINED_MODEL = "tfidf"


def verdicts(release: Release, texts: DataFrame) -> DataFrame:
    """Replace ``text`` with per-model predictions and probabilities, and top contributing words.

    ``top_words`` lists those words, ``top_score`` is the first word's largest absolute score, and
    ``words`` contains each listed word with its per-class scores.
    """
    prediction_cols = (
        column for name in release.models for column in class_and_probabilities(name)
    )
    return release.score(texts, explain=EXPLAINED_MODEL).select(
        *columns_except(texts, "text"),
        *prediction_cols,
        expr("array_join(words.term, ' ') AS top_words"),
        expr("get(words, 0).strength AS top_score"),
        "words",
    )


def score_table(release: Release, texts: DataFrame, folder: str) -> DataFrame:
    """Score (doc_id, text) with `verdicts`, write to a new Parquet folder and return the table."""
    return write_table(verdicts(release, texts), folder)
