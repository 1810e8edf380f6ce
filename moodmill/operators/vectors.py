"""Conversion of user-supplied feature vectors to the trainer's sparse format.

The format is a ``cells`` column of type array<struct<idx, val>>. Cells may be in any order, and
values with a duplicate ``idx`` are summed. All operations are row-wise and need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    expr,
    forall,
    sort_array,
    struct,
    transform,
)


def valid_cells(cells: Column | str) -> Column:
    """Keep cells with a non-negative index and non-null value. Null input gives an empty array."""
    filtered = F.filter(
        cells, lambda cell: (cell["idx"] >= 0) & cell["val"].isNotNull()
    )
    return coalesce(filtered, array())


def dense_cells(values: Column | str) -> Column:
    """Convert a dense numeric array to cells indexed by position."""
    return transform(
        values,
        lambda value, idx: struct(idx.alias("idx"), value.cast("double").alias("val")),
    )


def is_valid_vector(values: Column | str, n_features: int) -> Column:
    """Check that an array has exactly `n_features` values, all of them finite."""
    # Spark sorts NaN above infinity, so this one comparison rules out both.
    all_finite = forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (array_size(values) == n_features) & all_finite


def sum_duplicate_cells(df: DataFrame) -> DataFrame:
    """Sort each row's cells by ``idx`` and merge duplicate indices by summing their values."""
    run_starts = """filter(sequence(0, size(cells)),
                       i -> i = 0 OR NOT get(cells, i).idx <=> cells[i - 1].idx)"""
    run_cells = "slice(cells, _starts[k] + 1, stop - _starts[k])"
    merged = f"""transform(slice(_starts, 2, size(_starts)), (stop, k) -> struct(
                     cells[stop - 1].idx AS idx,
                     aggregate({run_cells}, 0D, (total, cell) -> total + cell.val) AS val))"""
    return (
        df.withColumn("cells", sort_array("cells"))
        .withColumn("_starts", expr(run_starts))
        .withColumn("cells", expr(merged))
        .drop("_starts")
    )


def unit_length(df: DataFrame) -> DataFrame:
    """L2-normalize each row's vector; an all-zero vector stays zero.

    Values are first divided by the maximum absolute value to avoid overflow or underflow.
    """
    max_abs = "nullif(array_max(transform(cells, cell -> abs(cell.val))), 0D)"
    norm = (
        "sqrt(aggregate(cells, 0D, (total, cell) -> total + pow(cell.val / _peak, 2)))"
    )
    normalized_cell = (
        "struct(cell.idx AS idx, coalesce(cell.val / _peak / _length, 0D) AS val)"
    )
    return (
        sum_duplicate_cells(df)
        .withColumn("_peak", expr(max_abs))
        .withColumn("_length", expr(norm))
        .withColumn("cells", expr(f"transform(cells, cell -> {normalized_cell})"))
        .drop("_peak", "_length")
    )
