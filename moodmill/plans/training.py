"""Training queries, from a single gradient step to the end-to-end ingest-to-release pipeline."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.frames import create_small_df, union_with_key
from moodmill.functions.labels import N_RATINGS, unpack_class_columns
from moodmill.jobs.admission import SingleRunTrainer
from moodmill.jobs.gated_training import GatedTraining
from moodmill.jobs.matrix import classify_dense, count_rows, fit_sparse
from moodmill.jobs.resumable import ResumableTraining
from moodmill.jobs.train import LOSS_SCHEMA, train_from_lines
from moodmill.jobs.training_queue import TrainingQueue, TrainRequest, iter_requests
from moodmill.operators.features import MODEL_ORDERS, NGRAM
from moodmill.operators.sampling import BATCH_SIZE, train_rows, with_stratified_split
from moodmill.operators.scoring import predictions
from moodmill.sources.ledger import Entry
from moodmill.sources.releases import ReleaseStore
from moodmill.sources.tables import Tables
from moodmill.training.descent import Descent
from moodmill.training.fitting import MATRIX_PENALTY, Recipe
from moodmill.training.text import (
    TrainingResult,
    fine_tune,
    fit_featurizers,
    train_models,
    list_term_weights,
)
from moodmill.workspace import compact_checkpoint, new_folder_path, write_table

EMBEDDING_WIDTH = 64
REQUESTS_AT_ONCE = 8
# Each update runs a Spark job, so the batch size scales with the data to cap the batch count.
BATCHES_PER_EPOCH = 8
_RUN_RESULTS = ("tfidf_features", "ngram_features", "tfidf_accuracy", "ngram_accuracy")


def train_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files, train and publish both models, and compare their accuracy."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder_path(spark, "training")
    reports = train_from_lines(
        tables.read("phrase_lines"), output_dir, tables.cleaner
    ).reports()
    metrics = reports["accuracies"].join(
        reports["shapes"].select("model", "n_features"), "model"
    )
    return metrics.selectExpr(
        "model",
        "split",
        "n_rows",
        "n_features",
        "majority_share",
        "round(accuracy, 4) AS accuracy",
    )


def run_train_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued training requests and return the result of each."""
    tables = Tables(spark, data_dir)
    queue = TrainingQueue(spark, new_folder_path(spark, "queue"))
    requests = iter_requests(tables.read("train_requests"))
    corpus = tables.texts("phrases", "sentiment")
    queue.work_through(requests, corpus, tables.cleaner, REQUESTS_AT_ONCE)
    return queue.runs().select(
        *TrainRequest._fields, "status", "n_train", "n_test", *_RUN_RESULTS
    )


def training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued training requests and return their progress reports."""
    tables = Tables(spark, data_dir)
    queue = TrainingQueue(spark, new_folder_path(spark, "queue"), watched=True)
    requests = iter_requests(tables.read("train_requests"))
    corpus = tables.texts("phrases", "sentiment")
    queue.work_through(requests, corpus, tables.cleaner, REQUESTS_AT_ONCE)
    return queue.progress.reports()


def admit_train_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit timestamped training requests to a single-run trainer.

    Return each request's outcome and the number of prediction requests its models served.
    """
    tables = Tables(spark, data_dir)
    trainer = SingleRunTrainer(spark, new_folder_path(spark, "trainer"))
    requests = tables.read("timed_train_requests")
    corpus = tables.texts("phrases", "sentiment")
    trainer.serve(requests, corpus, tables.cleaner, REQUESTS_AT_ONCE)
    return trainer.runs_with_traffic(tables.read("predict_requests")).select(
        "run_id",
        "status",
        "blocked_by",
        "ended_at",
        "n_train",
        *_RUN_RESULTS,
        "n_served",
    )


def train_publish_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labeled phrases, publish a release, and reload it to score the reviews."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder_path(spark, "training")
    result = _train_on_all(tables, Recipe(), numbered=True)
    ReleaseStore(spark, f"{output_dir}/releases").publish(tables.cleaner, result.models)

    release = ReleaseStore(spark, f"{output_dir}/releases").load()
    scores = release.predictions(
        tables.texts("reviews"), ["n_known", "pred", "proba"]
    ).select(
        col("doc_id").alias("review_id"),
        "model",
        "n_known",
        "pred",
        *unpack_class_columns("proba", "p"),
    )
    return write_table(scores, f"{output_dir}/scores")


def model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the labeled phrases, publish them, and return the stored weights."""
    tables = Tables(spark, data_dir)
    store = ReleaseStore(spark, new_folder_path(spark, "releases"))
    store.publish(tables.cleaner, _train_on_all(tables, Recipe(), numbered=True).models)
    models = store.load().models
    return union_with_key(
        {name: list_term_weights(models[name], "idx", "idf") for name in models},
        "model",
    )


def gated_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both models and publish them unless either regresses on the latest labeled data."""
    tables = Tables(spark, data_dir)
    trainer = GatedTraining(spark, new_folder_path(spark, "gate"), tables.releases)
    decision = trainer.retrain(
        tables.texts("phrases", "sentiment", "added_at"), tables.cleaner
    )
    return decision.drop("old_release_id", "new_release_id")


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' loss and learning rate per epoch with default gradient descent settings."""
    result = _train_on_all(Tables(spark, data_dir), Recipe(Descent()))
    return create_small_df(spark, result.loss_rows(), LOSS_SCHEMA)


def resumable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the TF-IDF model halfway, resume from the checkpoint, and return the final weights."""
    tables = Tables(spark, data_dir)
    checkpoint_dir = new_folder_path(spark, "resumable")
    initial_run = ResumableTraining(spark, checkpoint_dir)
    initial_run.prepare(tables.rated_texts(), tables.cleaner)
    initial_run.run(stop_after=Descent.epochs // 2)

    resumed_run = ResumableTraining(spark, checkpoint_dir)
    resumed_run.run()
    return list_term_weights(resumed_run.result().models["tfidf"])


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current TF-IDF model's weights after one gradient step on all labeled phrases."""
    tables = Tables(spark, data_dir)
    model = tables.releases.load().models["tfidf"]
    docs = tables.cleaner.count(tables.rated_texts(), model.spec.orders)
    return list_term_weights(fine_tune(model, docs, Recipe(Descent(epochs=1))))


def five_class_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an n-gram model on the five raw ratings and score every phrase with a valid rating."""
    tables = Tables(spark, data_dir)
    phrases = tables.texts("phrases", "sentiment AS label")
    labeled_phrases = phrases.filter(col("label").between(0, N_RATINGS - 1))
    docs = compact_checkpoint(
        tables.cleaner.count(with_stratified_split(labeled_phrases), NGRAM.orders)
    )
    featurizers = fit_featurizers(docs, {"ngram": NGRAM})
    result = train_models(featurizers, train_rows(docs), n_classes=N_RATINGS)
    return predictions(docs, result.models).selectExpr(
        "doc_id AS phrase_id", "label AS sentiment", "split", "pred", "confidence"
    )


def softmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights that minimize loss on a user-supplied sparse matrix; idx -1 is the bias."""
    features = _feature_rows(Tables(spark, data_dir))
    return _weights_by_column(fit_sparse(features, new_folder_path(spark, "model")))


def minibatch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights after five epochs of shuffled mini-batches on a user-supplied sparse matrix."""
    features = _feature_rows(Tables(spark, data_dir))
    batch_size = max(
        BATCH_SIZE, math.ceil(count_rows(features).used / BATCHES_PER_EPOCH)
    )
    recipe = Recipe(Descent(epochs=5, rate=0.1, batch_size=batch_size), MATRIX_PENALTY)
    return _weights_by_column(
        fit_sparse(features, new_folder_path(spark, "model"), recipe)
    )


def dense_softmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the labeled embeddings and return a prediction for each embedding."""
    embeddings = (
        Tables(spark, data_dir).read("embeddings").toDF("doc_id", "vector", "label")
    )
    return classify_dense(embeddings, EMBEDDING_WIDTH).withColumnRenamed(
        "doc_id", "vec_id"
    )


def _train_on_all(
    tables: Tables, recipe: Recipe, *, numbered: bool = False
) -> TrainingResult[str]:
    docs = compact_checkpoint(tables.cleaner.count(tables.rated_texts(), MODEL_ORDERS))
    return train_models(fit_featurizers(docs, numbered=numbered), docs, recipe)


def _feature_rows(tables: Tables) -> DataFrame:
    return tables.read("feature_rows").toDF("doc_id", "label", "cells")


def _weights_by_column(model: Entry) -> DataFrame:
    return model.table("weights").select(
        col("idx").cast("int"), *unpack_class_columns("weights", "w")
    )
