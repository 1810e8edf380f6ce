"""Queries that score texts with the published models and report on unlabeled texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from moodmill.frames import create_small_df
from moodmill.functions import utc
from moodmill.functions.labels import (
    NEGATIVE,
    POSITIVE,
    class_column_names,
    class_name,
    unpack_class_columns,
)
from moodmill.jobs.score import score_table
from moodmill.jobs.sentences import score_sentences, summarize_sentence_scores
from moodmill.operators.features import MODEL_ORDERS, MODEL_SPECS
from moodmill.operators.metrics import compute_model_agreement
from moodmill.operators.scoring import PREDICTION_FIELDS, score
from moodmill.operators.sketches import confidence_quantiles
from moodmill.sources.releases import predictions_by_release
from moodmill.sources.tables import Tables
from moodmill.workspace import new_folder_path

CONFIDENCE_PERCENTILES = (5, 25, 50, 75, 95)
_COVERAGE_SCHEMA = (
    "release_id bigint, posted_on date, n_reviews bigint, n_terms bigint, n_unknown bigint,"
    " unknown_share double, n_bias_only bigint"
)
_SHIFT_SCHEMA = (
    "review_id bigint, model string, old_pred int, new_pred int,"
    " old_confidence double, new_confidence double"
)


def score_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review with both current models and write the scores and top contributing terms."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder_path(spark, "scores")
    scores = score_table(tables.releases.load(), tables.texts("reviews"), output_dir)
    return scores.withColumnRenamed("doc_id", "review_id").drop("words")


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sentence scores and summarize them by review.

    The summary contains the class counts and the most negative and most positive sentences.
    """
    tables = Tables(spark, data_dir)
    release = tables.releases.load()
    reviews = tables.texts("reviews")
    scored = score_sentences(release, reviews, new_folder_path(spark, "sentences"))
    return summarize_sentence_scores(scored, reviews, release.models).withColumnRenamed(
        "doc_id", "review_id"
    )


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phrase's predicted class and class probabilities for both current models."""
    predictions = _current_predictions(Tables(spark, data_dir), "phrases")
    return predictions.select(
        col("doc_id").alias("phrase_id"),
        "model",
        "pred",
        *unpack_class_columns("proba", "p"),
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's predicted class ID, class name and confidence for both current models."""
    return _current_predictions(Tables(spark, data_dir), "reviews").select(
        col("doc_id").alias("review_id"),
        "model",
        "pred",
        class_name("pred").alias("pred_name"),
        "confidence",
    )


def class_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's logits (pre-softmax class scores) for both current models."""
    predictions = _current_predictions(
        Tables(spark, data_dir), "reviews", ["n_known", "logits"]
    )
    return predictions.select(
        col("doc_id").alias("review_id"),
        "model",
        "n_known",
        *unpack_class_columns("logits", "z"),
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current models' agreement matrix on the reviews, with mean probability gaps."""
    tables = Tables(spark, data_dir)
    scored = tables.releases.load().score(tables.texts("reviews"))
    return compute_model_agreement(scored, "tfidf", "ngram").withColumnRenamed(
        "n_docs", "n_reviews"
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence percentiles on the reviews by current model and predicted class."""
    predictions = _current_predictions(Tables(spark, data_dir), "reviews")
    quantiles = confidence_quantiles(predictions, CONFIDENCE_PERCENTILES)
    return quantiles.selectExpr(
        "model", "pred", "pct", "n_docs AS n_reviews", "confidence"
    )


def film_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return n-gram prediction counts and mean and running net sentiment per film and week."""
    tables = Tables(spark, data_dir)
    reviews = tables.texts("reviews", "film_id", "posted_at")
    count_cols = class_column_names("n")
    weekly_totals = (
        tables.releases.load()
        .only("ngram")
        .predictions(reviews.dropna(subset=["film_id", "posted_at"]))
        .groupBy("film_id", utc.week_start("posted_at").alias("week_start"))
        .agg(
            *(
                expr(f"count_if(pred = {label}) AS {name}")
                for label, name in enumerate(count_cols)
            ),
            expr(f"sum(proba[{POSITIVE}] - proba[{NEGATIVE}]) AS net"),
            count("*").alias("n"),
        )
    )
    # The window runs over weekly aggregates, so films with many reviews do not cause skew.
    cumulative_window = Window.partitionBy("film_id").orderBy("week_start")
    return weekly_totals.select(
        "film_id",
        "week_start",
        *count_cols,
        expr("net / n AS mean_net"),
        (
            F.sum("net").over(cumulative_window) / F.sum("n").over(cumulative_window)
        ).alias("running_net"),
    )


def release_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose predicted class changed between the previous and current releases."""
    tables = Tables(spark, data_dir)
    releases = tables.releases.load_all()[-2:]
    if len(releases) < 2:
        return create_small_df(spark, [], _SHIFT_SCHEMA)
    models = {
        f"{prefix}_{name}": model
        for prefix, release in zip(("old", "new"), releases, strict=True)
        for name, model in release.models.items()
    }
    comparisons = ", ".join(
        f"""struct('{name}' AS model, old_{name}.pred AS old_pred, new_{name}.pred AS new_pred,
                   old_{name}.confidence AS old_confidence,
                   new_{name}.confidence AS new_confidence)"""
        for name in MODEL_SPECS
    )
    scored = score(tables.docs("reviews", MODEL_ORDERS), models)
    prediction_pairs = scored.selectExpr(
        "doc_id AS review_id", f"inline(array({comparisons}))"
    )
    return prediction_pairs.filter("old_pred != new_pred")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF model's out-of-vocabulary rate on the reviews per release and day."""
    tables = Tables(spark, data_dir)
    releases = [release.only("tfidf") for release in tables.releases.load_all()]
    if not releases:
        return create_small_df(spark, [], _COVERAGE_SCHEMA)
    reviews = tables.texts("reviews", "posted_at")
    return (
        predictions_by_release(reviews, releases, ["n_known", "n_matched"])
        .groupBy("release_id", utc.day("posted_at").alias("posted_on"))
        .agg(
            expr("count(*) AS n_reviews"),
            expr("sum(n_terms) AS n_terms"),
            expr("sum(n_terms - n_matched) AS n_unknown"),
            expr("try_divide(sum(n_terms - n_matched), sum(n_terms)) AS unknown_share"),
            expr("count_if(n_known = 0) AS n_bias_only"),
        )
    )


def _current_predictions(
    tables: Tables, name: str, fields: Sequence[str] = PREDICTION_FIELDS
) -> DataFrame:
    return tables.releases.load().predictions(tables.texts(name), fields)
