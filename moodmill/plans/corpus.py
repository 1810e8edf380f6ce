"""Queries for ingesting the labeled corpus and sampling training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.frames import create_small_df, repartition_if_small
from moodmill.functions.labels import CLASS_NAMES, LABELS, class_name, rating_to_label
from moodmill.jobs.ingest import Corpus
from moodmill.jobs.training_queue import DEFAULT_SAMPLES
from moodmill.operators.metrics import balanced_weights, class_sizes
from moodmill.operators.ranking import with_row_number
from moodmill.operators.sampling import (
    BATCH_SIZE,
    head,
    holdout_quotas,
    with_batches,
    with_stratified_split,
)
from moodmill.sources.tables import Tables
from moodmill.sources.tsv import read_tsv
from moodmill.workspace import new_folder_path


def ingest_phrase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw phrase files, quarantine invalid records and return each record's status."""
    corpus = Corpus(spark, new_folder_path(spark, "corpus"))
    corpus.ingest(Tables(spark, data_dir).read("phrase_lines"))
    return corpus.records()


def phrase_tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the phrases as TSV files and read them back losslessly."""
    export_dir = new_folder_path(spark, "export")
    Tables(spark, data_dir).export_phrases(export_dir)
    phrases = read_tsv(
        spark, export_dir, "PhraseId bigint, Phrase string, Sentiment int"
    )
    return phrases.toDF("phrase_id", "phrase", "sentiment")


def label_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each phrase's five-point rating to one of three named classes."""
    phrases = Tables(spark, data_dir).read("phrases")
    labels = phrases.select(
        "phrase_id", rating_to_label(col("sentiment")).alias("label")
    )
    return labels.withColumn("label_name", class_name("label"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of labeled phrases in each class."""
    class_counts = class_sizes(Tables(spark, data_dir).rated_texts())
    percentages = [
        100 * count / sum(class_counts) if any(class_counts) else None
        for count in class_counts
    ]
    schema = "label int, label_name string, n_rows bigint, pct double"
    return create_small_df(
        spark, zip(LABELS, CLASS_NAMES, class_counts, percentages), schema
    )


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default training sample: the first `DEFAULT_SAMPLES` phrases, numbered from 1."""
    sample = head(
        Tables(spark, data_dir).texts("phrases", "sentiment"), DEFAULT_SAMPLES
    )
    return with_row_number(sample, ["doc_id"], "rank").selectExpr(
        "doc_id AS phrase_id", "rank + 1 AS row_no", "text AS phrase", "sentiment"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the labeled phrases, exactly stratified by class."""
    split_df = with_stratified_split(Tables(spark, data_dir).rated_texts())
    return split_df.selectExpr("doc_id AS phrase_id", "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights from the number of training rows per class."""
    class_counts = class_sizes(Tables(spark, data_dir).rated_texts())
    holdout_counts = holdout_quotas(dict(enumerate(class_counts)))
    train_counts = [
        count - holdout_counts[label] for label, count in enumerate(class_counts)
    ]
    rows = zip(LABELS, train_counts, balanced_weights(train_counts))
    return create_small_df(spark, rows, "label int, n_train bigint, weight double")


def minibatch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every labeled phrase a shuffled position and mini-batch in each of three epochs."""
    doc_ids = repartition_if_small(
        Tables(spark, data_dir).rated_texts().select("doc_id"), "doc_id"
    )
    batches = with_batches(doc_ids, epochs=(1, 2, 3), batch_size=BATCH_SIZE)
    return batches.selectExpr("epoch", "doc_id AS phrase_id", "pos", "batch_no")
