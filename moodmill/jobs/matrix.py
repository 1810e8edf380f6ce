"""Training on precomputed sparse or dense feature vectors instead of text."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from moodmill.frames import create_small_df, repartition_if_small
from moodmill.functions.labels import N_CLASSES
from moodmill.operators.joins import lookup_join, measure
from moodmill.operators.ranking import with_row_number
from moodmill.operators.vector_scoring import score_vectors
from moodmill.operators.vectors import dense_cells, is_valid_vector, valid_cells
from moodmill.sources.ledger import Entry, Ledger
from moodmill.training.fitting import MATRIX_PENALTY, Recipe, TrainingTask, fit_model
from moodmill.training.lbfgs import Lbfgs
from moodmill.training.problem import EPOCH_SCHEMA, Fit

log = logging.getLogger(__name__)

# Use a tight tolerance: unscaled dense vectors amplify small weight errors in the logits.
_DENSE_RECIPE = Recipe(Lbfgs(tolerance=1e-9), MATRIX_PENALTY)


class RowCounts(NamedTuple):
    used: int
    unlabelled: int
    out_of_range: int


def count_rows(df: DataFrame, n_classes: int = N_CLASSES) -> RowCounts:
    """Count the rows used for training and those excluded for null or out-of-range labels."""
    in_range = col("label").between(0, n_classes - 1)
    conditions = (in_range, col("label").isNull(), ~in_range)
    return RowCounts(*df.select(*map(count_if, conditions)).first())


def fit_sparse(
    df: DataFrame,
    folder: str,
    recipe: Recipe = Recipe(penalty=MATRIX_PENALTY),
    n_classes: int = N_CLASSES,
) -> Entry:
    """Fit a model on (doc_id, label, cells) without transforming features, skipping invalid cells.

    The result is committed as the folder's next ledger entry, with the tables ``weights`` and
    ``losses`` and the `RowCounts` as its note.
    """
    spark = df.sparkSession
    counts = count_rows(df, n_classes)
    log.info(
        "Training on %d rows; left out %d without a class and %d out of range", *counts
    )
    train_df = repartition_if_small(df, "doc_id").withColumn(
        "cells", valid_cells("cells")
    )
    fit = fit_model(TrainingTask(train_df, recipe, on_epoch=_log_epoch), n_classes)
    losses = create_small_df(spark, fit.history, EPOCH_SCHEMA)
    ledger = Ledger(spark, folder)
    tables = {"weights": fit.weights.frame(), "losses": losses}
    return ledger.commit(ledger.next_number(), tables, counts._asdict())


def classify_dense(
    df: DataFrame, n_features: int, recipe: Recipe = _DENSE_RECIPE
) -> DataFrame:
    """Fit a model on (doc_id, label, vector) and score the same rows. Labels can be any integers.

    Only labelled vectors with exactly `n_features` finite values are used. Each output row has
    ``pred``, its ``confidence``, and ``p_label``, the predicted probability of the true label.
    """
    valid_df = df.filter(
        col("label").isNotNull() & is_valid_vector("vector", n_features)
    )
    classes = with_row_number(
        valid_df.select("label").distinct(), ["label"], "class_no"
    )
    n_classes, n_bytes = measure(classes)
    matrix = lookup_join(
        repartition_if_small(valid_df, "doc_id"),
        classes,
        ["label"],
        table_bytes=n_bytes,
    ).select(
        "doc_id",
        col("label").alias("given"),
        col("class_no").cast("int").alias("label"),
        dense_cells("vector").alias("cells"),
    )
    weights = fit_model(
        TrainingTask(matrix, recipe, on_epoch=_log_epoch), max(n_classes, 1)
    ).weights
    scored_df = score_vectors(matrix, weights.frame(), weights.bias()).selectExpr(
        "doc_id",
        "given",
        "bigint(pred) AS class_no",
        "confidence",
        "proba[label] AS p_label",
    )
    decoded_df = lookup_join(
        scored_df, classes, ["class_no"], "left", table_bytes=n_bytes
    )
    return decoded_df.selectExpr(
        "doc_id", "given AS label", "label AS pred", "confidence", "p_label"
    )


def _log_epoch(fit: Fit) -> None:
    epoch, loss, lr = fit.history[-1]
    log.info(
        "Epoch %d: loss %.6f%s",
        epoch,
        loss,
        "" if lr is None else f", next rate {lr:.5f}",
    )
