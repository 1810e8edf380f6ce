"""Queries for evaluating the published models on the labeled phrases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, expr

from moodmill.frames import (
    reindex_to_grid,
    create_small_df,
    repartition_if_small,
    union_with_key,
)
from moodmill.functions.text import contains_any_word
from moodmill.operators import metrics
from moodmill.operators.curves import curve_areas
from moodmill.operators.features import MODEL_SPECS
from moodmill.operators.sampling import with_stratified_split
from moodmill.sources.releases import predictions_by_release
from moodmill.sources.tables import Tables
from moodmill.training.fitting import TEXT_PENALTY

ERRORS_PER_CLASS = 100
# A phrase counts as negated if it contains any of these words.
NEGATIONS = ("not", "no", "nor", "never", "nothing", "nobody", "nowhere", "neither")
# Inclusive lower bound on the term count of each phrase-length bucket.
LENGTH_BANDS = (0, 1, 3, 10, 30)


def release_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per release and model, alongside the majority-class baseline."""
    tables = Tables(spark, data_dir)
    releases = tables.releases.load_all()
    if not releases:
        return create_small_df(
            spark, [], f"release_id bigint, model string, {metrics.ACCURACY_SCHEMA}"
        )
    predictions = predictions_by_release(tables.rated_texts(), releases, ["pred"])
    accuracy_df = metrics.accuracy(predictions, "release_id", "model")
    release_ids = [release.release_id for release in releases]
    full_grid = reindex_to_grid(accuracy_df, release_id=release_ids, model=MODEL_SPECS)
    return full_grid.fillna(0, ["n_rows", "n_correct"])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current models' accuracy per split, as the baseline for retraining."""
    tables = Tables(spark, data_dir)
    predictions = tables.releases.load().predictions(
        with_stratified_split(tables.rated_texts())
    )
    return metrics.accuracy(predictions, "model", "split")


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's training objective: weighted cross-entropy plus L2 penalty."""
    tables = Tables(spark, data_dir)
    release = tables.releases.load()
    penalties = {
        name: metrics.compute_l2_penalty(model.vocabulary, TEXT_PENALTY)
        for name, model in release.models.items()
    }
    cross_entropies = metrics.weighted_cross_entropy(
        release.predictions(tables.rated_texts())
    )
    loss_terms = (
        union_with_key(penalties, "model")
        .join(cross_entropies, "model", "left")
        .fillna(0, "n_rows")
    )
    return loss_terms.selectExpr(
        "model", "n_rows", "cross_entropy", "l2_term", "cross_entropy + l2_term AS loss"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's confusion matrix, with recall and precision."""
    return metrics.compute_confusion_matrix(
        _rated_predictions(Tables(spark, data_dir)), MODEL_SPECS
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confidence with accuracy per bin, and report accuracy per confidence threshold."""
    return metrics.compute_calibration(_rated_predictions(Tables(spark, data_dir)))


def roc_pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC and average precision for each current model and class."""
    return curve_areas(_rated_predictions(Tables(spark, data_dir)), MODEL_SPECS)


def accuracy_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean loss per film to show where the current models perform poorly."""
    predictions = _rated_predictions(Tables(spark, data_dir), "film_id", "sentence_id")
    return predictions.groupBy("film_id", "model").agg(
        count("*").alias("n_rows"),
        count_distinct("sentence_id").alias("n_sentences"),
        avg(metrics.is_correct().cast("int")).alias("accuracy"),
        avg(metrics.log_loss()).alias("mean_loss"),
    )


def negation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phrases classified correctly by both, one or neither model, by negation and length."""
    tables = Tables(spark, data_dir)
    has_negation = contains_any_word("text", NEGATIONS)
    texts = repartition_if_small(tables.rated_texts(), "doc_id").withColumn(
        "negated", has_negation
    )
    when_clauses = " ".join(
        f"WHEN n_terms >= {min_terms} THEN {min_terms}"
        for min_terms in reversed(LENGTH_BANDS)
    )
    return (
        tables.releases.load()
        .score(texts)
        .groupBy("negated", expr(f"CASE {when_clauses} END AS min_terms"))
        .agg(
            expr("count_if(tfidf.pred = label AND ngram.pred = label) AS n_both"),
            expr(
                "count_if(tfidf.pred = label AND ngram.pred != label) AS n_tfidf_only"
            ),
            expr(
                "count_if(tfidf.pred != label AND ngram.pred = label) AS n_ngram_only"
            ),
            expr("count_if(tfidf.pred != label AND ngram.pred != label) AS n_neither"),
        )
    )


def costliest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the misclassified phrases with the highest loss for each model and class."""
    errors = metrics.get_worst_errors(
        _rated_predictions(Tables(spark, data_dir)), ERRORS_PER_CLASS
    )
    return errors.selectExpr(
        "model", "label", "error_rank", "doc_id AS phrase_id", "pred", "p_label"
    )


def _rated_predictions(tables: Tables, *extra_cols: str) -> DataFrame:
    return tables.releases.load().predictions(tables.rated_texts(*extra_cols))
