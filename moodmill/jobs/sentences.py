"""Sentence-level scoring of long texts, since the models are trained on single sentences."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from moodmill.frames import repartition_if_small, union_all
from moodmill.functions.labels import class_column_names
from moodmill.functions.text import is_one_of, sentences, tokens
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.ranking import settled
from moodmill.operators.scoring import class_and_probabilities, unpivot_scores
from moodmill.sources.releases import Release
from moodmill.workspace import write_table

_KEY = ["doc_id", "sentence_no"]


def split_sentences(texts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return (doc_id, sentence_no, text) for each sentence with at least one non-stop word.

    Sentences are numbered from 1 per document. Filtering and numbering happen within the
    document's row, so neither requires a shuffle.
    """

    def has_terms(sentence: Column) -> Column:
        return exists(
            tokens(sentence), lambda token: ~is_one_of(token, cleaner.stop_words)
        )

    exploded_sentences = posexplode(F.filter(sentences("text"), has_terms))
    sentences_df = repartition_if_small(texts, "doc_id").select(
        "doc_id", exploded_sentences
    )
    return sentences_df.selectExpr("doc_id", "pos + 1L AS sentence_no", "col AS text")


def score_sentences(release: Release, texts: DataFrame, folder: str) -> DataFrame:
    """Write `split_sentences` rows with per-model predictions and probabilities to a new folder."""
    sentences_df = split_sentences(texts, release.cleaner)
    if release.fits_in_tasks():
        scored_df = release.score(sentences_df.withColumn("sentence", col("text")))
    else:
        # Join the text back afterwards: the scoring join would shuffle it once per n-gram.
        scored_df = release.score(sentences_df).join(
            sentences_df.withColumnRenamed("text", "sentence"), _KEY
        )
    prediction_cols = (
        column for name in release.models for column in class_and_probabilities(name)
    )
    return write_table(scored_df.select(*_KEY, "sentence", *prediction_cols), folder)


def summarize_sentence_scores(
    scored_df: DataFrame, texts: DataFrame, models: Iterable[str]
) -> DataFrame:
    """Count sentences by class and find the most negative and positive, per document and model.

    `scored_df` is the output of `score_sentences`. Ties go to the earlier sentence. Documents
    without sentences have counts of 0 and nulls in the remaining columns.
    """

    def top_sentence_columns(prefix: str, proba_col: str) -> list[Column]:
        sort_key = when(
            isnotnull("sentence_no"), struct(-settled(proba_col), "sentence_no")
        )
        top = min_by(struct("sentence_no", col(proba_col).alias("p")), sort_key)
        return [top.sentence_no.alias(f"{prefix}_sentence"), top.p.alias(f"{prefix}_p")]

    def summarize_model(model: str) -> Column:
        count_cols = enumerate(class_column_names("n"))
        return struct(
            count("sentence_no").alias("n_sentences"),
            *(
                count_if(col(f"{model}_pred") == label).alias(name)
                for label, name in count_cols
            ),
            *top_sentence_columns("worst", f"{model}_p_negative"),
            *top_sentence_columns("best", f"{model}_p_positive"),
        ).alias(model)

    model_id_cols = {name: [lit(name).alias("model")] for name in models}
    grouped_by_doc = union_all([scored_df, texts.select("doc_id")]).groupBy("doc_id")
    return unpivot_scores(
        grouped_by_doc.agg(*map(summarize_model, model_id_cols)), model_id_cols
    )
