"""Term contributions to a model's predictions: per document, per group and across a corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, lit, posexplode

from moodmill.frames import columns_except
from moodmill.functions.labels import NEGATIVE, POSITIVE
from moodmill.functions.sums import class_sums
from moodmill.operators.ranking import settled, top_k
from moodmill.operators.scoring import TOP_WORDS, TextModel

# Minimum strength that counts as 100% influence, so that negligible scores stay small.
MIN_FULL_INFLUENCE = 0.001


def compute_contributions(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return per-class contribution ``scores`` for each document and in-vocabulary ``term``.

    A score is the weight times the raw feature value. There is no length normalisation and no
    bias, so the scores rank the words but do not add up to the logits.
    """
    scores = ", ".join(
        f"weights[{label}] * raw_val" for label in range(len(model.bias))
    )
    passthrough = columns_except(docs, "bag")
    return model.transform(docs).select(
        *passthrough, "term", expr(f"array({scores}) AS scores")
    )


def get_top_words(
    docs: DataFrame, model: TextModel, count: int = TOP_WORDS
) -> DataFrame:
    """Return each document's top contributions by ``strength``, the maximum absolute score."""
    strength = expr("greatest(array_max(scores), -array_min(scores))")
    contributions = compute_contributions(docs, model).withColumn("strength", strength)
    return top_k(
        contributions, ["doc_id"], [desc("strength"), "term"], count, "term_rank"
    )


def with_influence(top_words: DataFrame) -> DataFrame:
    """Add ``influence``: `get_top_words` scores as a percentage of the document's max strength."""
    max_strength = F.max("strength").over(Window.partitionBy("doc_id"))
    return (
        top_words.withColumn("_full", greatest(max_strength, lit(MIN_FULL_INFLUENCE)))
        .withColumn(
            "influence", expr("transform(scores, score -> 100 * (score / _full))")
        )
        .drop("_full")
    )


def get_top_sentiment_terms(
    docs: DataFrame, model: TextModel, group_column: str, count: int = TOP_WORDS
) -> DataFrame:
    """Return each group's top terms by absolute ``net``: summed positive minus negative scores."""
    totals = (
        compute_contributions(docs, model)
        .groupBy(group_column, "term")
        .agg(
            expr(f"sum(scores[{POSITIVE}] - scores[{NEGATIVE}]) AS net"),
            F.count("*").alias("n_docs"),
        )
    )
    return top_k(
        totals,
        [group_column],
        [settled(F.abs("net")).desc(), "term"],
        count,
        "term_rank",
    )


def get_top_class_terms(docs: DataFrame, model: TextModel, count: int) -> DataFrame:
    """Return the top terms per ``label`` by ``total_push``, their summed logit contribution."""
    contribution_sums = class_sums("val * weights", len(model.bias))
    totals = (
        model.transform(docs)
        .groupBy("term")
        .agg(expr(f"{contribution_sums} AS pushes"), F.count("*").alias("n_docs"))
        .select("term", posexplode("pushes").alias("label", "total_push"), "n_docs")
    )
    sort_keys = [settled("total_push").desc(), "term"]
    return top_k(totals, ["label"], sort_keys, count, "term_rank", salt_by="term")
