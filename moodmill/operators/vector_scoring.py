"""Applying a softmax model with any number of classes to a caller's own vectors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, expr, inline_outer, zip_with

from moodmill.frames import array_literal, collect_if_small, columns_except
from moodmill.functions.sparse import (
    SparseRows,
    matrix_to_lists,
    lists_to_matrix,
    row_slices,
)
from moodmill.operators.joins import lookup_join
from moodmill.session import MAX_BROADCAST_WEIGHTS


def score_vectors(
    rows: DataFrame, weights: DataFrame, bias: Sequence[float]
) -> DataFrame:
    """Score sparse vectors as they are, against a table of (idx, weights).

    ``cells`` is replaced by ``logits``, ``proba``, ``pred`` and ``confidence``.
    """
    fetched = collect_if_small(
        weights, MAX_BROADCAST_WEIGHTS.of(rows.sparkSession) // len(bias)
    )
    scored = (
        _score_by_join(rows, weights, bias)
        if fetched is None
        else _score_by_matmul(rows, fetched, bias)
    )
    return scored.selectExpr(
        *columns_except(rows, "cells"),
        "logits",
        "proba",
        "int(array_position(proba, array_max(proba)) - 1) AS pred",
        "array_max(proba) AS confidence",
    )


def _score_by_matmul(
    rows: DataFrame, weights: pa.Table, bias: Sequence[float]
) -> DataFrame:
    """One matrix product per batch of rows. Unknown columns meet a last row of zeros."""
    matrix = np.vstack(
        [lists_to_matrix(weights["weights"], len(bias)), np.zeros(len(bias))]
    )
    shared = rows.sparkSession.sparkContext.broadcast(
        (weights["idx"].to_numpy(), matrix.T.copy())
    )

    @arrow_udf("struct<logits: array<double>, proba: array<double>>")
    def softmax(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        idx = pd.Index(shared.value[0])
        by_class = shared.value[1]
        parts = (
            each[part] for each in batches for part in row_slices(len(each), len(bias))
        )
        for vectors in parts:
            lengths = vectors.value_lengths().fill_null(0).to_numpy()
            cells = vectors.flatten()
            columns = idx.get_indexer(cells.field("idx").to_numpy()) % (len(idx) + 1)
            sparse = SparseRows(
                lengths, columns, cells.field("val").to_numpy(), len(idx) + 1
            )
            logits = sparse.row_sums(by_class).T + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            results = [
                matrix_to_lists(logits),
                matrix_to_lists(odds / odds.sum(axis=1, keepdims=True)),
            ]
            yield pa.StructArray.from_arrays(results, ["logits", "proba"])

    return rows.withColumn("cells", softmax("cells")).select("*", "cells.*")


def _score_by_join(
    rows: DataFrame, weights: DataFrame, bias: Sequence[float]
) -> DataFrame:
    carried = columns_except(rows, "cells")
    cells = lookup_join(
        rows.select(*carried, inline_outer("cells")), weights, ["idx"], "left"
    )
    pushes = expr("collect_list(transform(weights, weight -> weight * val))")
    logits = aggregate(
        pushes,
        array_literal(bias, "double"),
        lambda a, b: zip_with(a, b, lambda x, y: x + y),
    )
    return (
        cells.groupBy(*carried)
        .agg(logits.alias("logits"))
        # Behind a generator, a value is computed once per row and not once per class.
        .withColumn("_peak", expr("explode(array(array_max(logits)))"))
        .withColumn("_odds", expr("transform(logits, logit -> exp(logit - _peak))"))
        .withColumn(
            "_total", expr("explode(array(aggregate(_odds, 0D, (a, b) -> a + b)))")
        )
        .withColumn("proba", expr("transform(_odds, odds -> odds / _total)"))
    )
