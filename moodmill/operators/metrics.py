"""Class weights and classification metrics.

`predictions` is a DataFrame with ``model``, ``label`` and the columns of `scoring.predictions`.
Each metric aggregates it first, so the window functions here only run over a few rows.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from moodmill.frames import reindex_to_grid
from moodmill.functions.labels import LABELS, N_CLASSES
from moodmill.operators.ranking import settled, top_k

# Added to a probability before taking its logarithm, to cap the loss of a single row.
PROBABILITY_FLOOR = 1e-15
ACCURACY_SCHEMA = (
    "n_rows bigint, n_correct bigint, accuracy double, majority_share double"
)


def class_sizes(df: DataFrame, n_classes: int = N_CLASSES) -> list[int]:
    """Return the row count for each ``label`` from 0 to `n_classes` - 1."""
    count_exprs = (f"count_if(label = {label})" for label in range(n_classes))
    return list(df.selectExpr(*count_exprs).first())


def balanced_weights(sizes: Sequence[int]) -> np.ndarray:
    """Return class weights n / (K * size), which equalize class totals. Empty classes get 0."""
    total = sum(sizes)
    return np.array([total / (len(sizes) * size) if size else 0.0 for size in sizes])


def is_correct() -> Column:
    return col("pred") == col("label")


def label_probability() -> Column:
    return expr("proba[label]")


def log_loss() -> Column:
    return -log(label_probability() + PROBABILITY_FLOOR)


def count_correct(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``n_rows`` and ``n_correct`` per group. Both are additive across batches."""
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), count_if(is_correct()).alias("n_correct")
    )


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return counts, ``accuracy`` and the majority-class baseline ``majority_share`` per group."""
    return (
        count_correct(predictions, *group_cols, "label")
        .groupBy(*group_cols)
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_correct) AS n_correct"),
            expr("sum(n_correct) / sum(n_rows) AS accuracy"),
            expr("max(n_rows) / sum(n_rows) AS majority_share"),
        )
    )


def compute_confusion_matrix(
    predictions: DataFrame, models: Iterable[str]
) -> DataFrame:
    """Count rows per (model, label, pred). On the diagonal, the shares are recall and precision."""
    counts = predictions.groupBy("model", "label", "pred").agg(
        F.count("*").alias("n_rows")
    )
    share_cols = {
        f"share_of_{axis}": try_divide(
            "n_rows", F.sum("n_rows").over(Window.partitionBy("model", axis))
        )
        for axis in ("label", "pred")
    }
    return (
        reindex_to_grid(counts, model=models, label=LABELS, pred=LABELS)
        .fillna(0)
        .withColumns(share_cols)
    )


def count_class_outcomes(predictions: DataFrame, models: Iterable[str]) -> DataFrame:
    """Count actual positives, predicted positives and true positives per model and label."""
    counts = predictions.groupBy("model", col("label").alias("truth"), "pred").count()
    outcomes = (
        counts.withColumn("label", explode(lit(list(LABELS))))
        .groupBy("model", "label")
        .agg(
            expr("sum(if(truth = label, count, 0)) AS n_rows"),
            expr("sum(if(pred = label, count, 0)) AS n_predicted"),
            expr("sum(if(truth = label AND pred = label, count, 0)) AS n_correct"),
        )
    )
    return reindex_to_grid(outcomes, model=models, label=LABELS).fillna(0)


def compute_calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute accuracy per confidence bin, and cumulative accuracy from the highest bin down."""
    bin_no = least(floor(n_bins * col("confidence")), lit(n_bins - 1)).cast("int")
    bins = predictions.groupBy("model", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_rows"),
        avg("confidence").alias("mean_confidence"),
        count_if(is_correct()).alias("n_correct"),
    )
    cumulative_window = Window.partitionBy("model").orderBy(desc("bin_no"))
    accuracy_cols = {
        "accuracy": col("n_correct") / col("n_rows"),
        "accuracy_from_bin": F.sum("n_correct").over(cumulative_window)
        / F.sum("n_rows").over(cumulative_window),
    }
    return bins.withColumns(accuracy_cols).drop("n_correct")


def weighted_cross_entropy(
    predictions: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return ``n_rows`` and the mean log loss weighted by `balanced_weights`, per model.

    This equals the sum of the per-class means divided by K, which avoids a join with the weights.
    """
    class_losses = predictions.groupBy("model", "label").agg(
        F.count("*").alias("n_rows"), avg(log_loss()).alias("mean_loss")
    )
    return class_losses.groupBy("model").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("mean_loss") / n_classes).alias("cross_entropy"),
    )


def compute_l2_penalty(vocabulary: DataFrame, penalty: float) -> DataFrame:
    """Return one row with ``l2_term``: half the penalty times the sum of squared ``weights``."""
    squared_norm = expr(
        "aggregate(weights, 0D, (total, weight) -> total + weight * weight)"
    )
    return vocabulary.select(
        (penalty / 2 * zeroifnull(F.sum(squared_norm))).alias("l2_term")
    )


def get_worst_errors(predictions: DataFrame, count: int) -> DataFrame:
    """Return the `count` errors with the lowest true-label probability per model and label."""
    errors = predictions.filter(~is_correct()).select(
        "model", "label", "doc_id", "pred", label_probability().alias("p_label")
    )
    order_by = [settled("p_label"), "doc_id"]
    return top_k(
        errors, ["model", "label"], order_by, count, "error_rank", salt_by="doc_id"
    )


def compute_model_agreement(scored: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Cross-tabulate two models from `scoring.score`, with their mean total variation distance."""
    l1_distance = " + ".join(
        f"abs({model_a}.proba[{label}] - {model_b}.proba[{label}])" for label in LABELS
    )
    pred_cols = {f"{model}_pred": col(f"{model}.pred") for model in (model_a, model_b)}
    counts = (
        scored.withColumns(pred_cols)
        .groupBy(*pred_cols)
        .agg(
            F.count("*").alias("n_docs"), expr(f"avg(({l1_distance}) / 2) AS mean_gap")
        )
    )
    return reindex_to_grid(counts, **dict.fromkeys(pred_cols, LABELS)).fillna(
        0, "n_docs"
    )
