"""One-vs-rest ROC and precision-recall curves, computed for all thresholds at once.

Predictions are first aggregated to counts per score. Cumulative sums are then computed within score
bands and across bands, so both windows stay small regardless of corpus size.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    posexplode_outer,
    shiftright,
)

from moodmill.frames import reindex_to_grid
from moodmill.functions.labels import LABELS
from moodmill.operators.ranking import settled
from moodmill.workspace import checkpoint

_CURVE = ["model", "label"]
# A score is a probability scaled by 1e9, so a curve has at most 15,259 bands of 65,536 scores.
_BAND_BITS = 16


def cutoff_counts(predictions: DataFrame) -> DataFrame:
    """Return the ROC and precision-recall curve points for each ``model`` and ``label``.

    ``score`` is the label's probability scaled by 1e9. ``n_label`` and ``n_other`` count the rows
    with and without the label at that score, and ``tp`` and ``fp`` count those at or above it.
    """
    scores = predictions.select(
        "model",
        col("label").alias("truth"),
        posexplode_outer("proba").alias("label", "p"),
    )
    counts = scores.groupBy(*_CURVE, settled("p").cast("bigint").alias("score")).agg(
        expr("count_if(truth = label) n_label"),
        expr("count_if(truth != label) n_other"),
    )
    # Only the counts are shuffled. The band and the totals would double the size of each row.
    band = shiftright("score", _BAND_BITS)
    banded = counts.repartition(band, *_CURVE).withColumn("band", band)
    totals = {"tp": "n_label", "fp": "n_other"}
    score_window = Window.partitionBy("band", *_CURVE).orderBy(desc("score"))
    running_totals = checkpoint(
        banded.withColumns(
            {
                f"{name}_within": F.sum(n).over(score_window)
                for name, n in totals.items()
            }
        )
    )
    # Each band is now in a single partition, so only one row per band is shuffled.
    band_window = Window.partitionBy(_CURVE).orderBy(desc("band"))
    band_offsets = running_totals.groupBy(*_CURVE, "band").agg(
        *(
            (F.sum(F.sum(n)).over(band_window) - F.sum(n)).alias(name)
            for name, n in totals.items()
        )
    )
    cumulative_counts = [
        (col(name) + col(f"{name}_within")).alias(name) for name in totals
    ]
    points = running_totals.join(broadcast(band_offsets), [*_CURVE, "band"])
    return points.select(*counts.columns, *cumulative_counts)


def curve_areas(predictions: DataFrame, models: Iterable[str]) -> DataFrame:
    """Return class counts, ``roc_auc`` and ``average_precision`` per model and label.

    ROC AUC is the fraction of positive-negative pairs in which the positive row scores higher, with
    ties counting half. Average precision is the mean precision at the score of each positive row.
    Either is null if its denominator is zero.
    """
    areas = (
        cutoff_counts(predictions)
        .groupBy(_CURVE)
        .agg(
            expr("sum(n_label) AS n_label"),
            expr("sum(n_other) AS n_other"),
            expr("sum(n_other * (tp - n_label / 2)) AS n_wins"),
            expr("sum(n_label * (tp / (tp + fp))) AS precisions"),
        )
        .selectExpr(
            *(*_CURVE, "n_label", "n_other"),
            "try_divide(n_wins, double(n_label) * n_other) AS roc_auc",
            "try_divide(precisions, n_label) AS average_precision",
        )
    )
    return reindex_to_grid(areas, model=models, label=LABELS).fillna(
        0, ["n_label", "n_other"]
    )
