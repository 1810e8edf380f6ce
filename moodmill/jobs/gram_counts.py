"""A persisted n-gram vocabulary, updated incrementally by week without reprocessing old text."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from moodmill.frames import collect_bounded
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.features import NGRAM, FeatureSpec
from moodmill.operators.vocabulary import compute_gram_statistics
from moodmill.sources.ledger import SNAPSHOT_INTERVAL, Ledger, MergedTable
from moodmill.workspace import Scratch

_SCHEMA = "term string, cf bigint, batch_no bigint, week date"


def _aggregate_counts(rows: DataFrame, min_freq: int) -> DataFrame:
    """Sum each n-gram's counts across batches, keeping the ``week`` it first reached `min_freq`.

    An n-gram has at most one row per batch, so window size is bounded by the number of batches.
    """
    running_total = F.sum("cf").over(Window.partitionBy("term").orderBy("batch_no"))
    return (
        rows.withColumn("reached_in", when(running_total >= min_freq, col("batch_no")))
        .groupBy("term")
        .agg(
            F.sum("cf").alias("cf"),
            F.max("batch_no").alias("batch_no"),
            min_by("week", "reached_in").alias("week"),
        )
    )


class NgramCounts:
    """Cumulative n-gram counts, stored in a folder.

    Rare n-grams are retained because they may reach the minimum frequency later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaner: Cleaner,
        spec: FeatureSpec = NGRAM,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.cleaner = cleaner
        self.spec = spec
        merge_fn = partial(_aggregate_counts, min_freq=spec.min_freq)
        self._table = MergedTable(
            Ledger(spark, folder), _SCHEMA, merge_fn, snapshot_every
        )

    def add_delivery(self, delivery_id: str, texts: DataFrame) -> None:
        """Merge (doc_id, text, week) as one batch per week, in ascending order with nulls last.

        Idempotent per `delivery_id`: a replay adds only the batches that an interrupted run did
        not commit. Rows in a new delivery are always counted, including late-arriving ones.
        """
        notes = (entry.note for entry in self._table.ledger.entries())
        merged_weeks = {
            note["week"] for note in notes if note["delivery"] == delivery_id
        }
        weeks = [
            row["week"]
            for row in collect_bounded(texts.select("week").distinct(), "weeks")
        ]
        pending_weeks = [week for week in weeks if str(week) not in merged_weeks]
        if not pending_weeks:
            return
        pending_weeks.sort(key=lambda week: week or date.max)
        is_pending = col("week").isin([week for week in pending_weeks if week])
        if None in pending_weeks:
            is_pending |= col("week").isNull()
        docs = self.cleaner.count(texts.filter(is_pending), self.spec.orders)
        counts = compute_gram_statistics(docs, self.spec.orders, "week").select(
            "week", "term", "cf"
        )
        with Scratch(texts.sparkSession, "weeks") as scratch:
            # Count in a single pass and partition by week so each batch reads only its own files.
            weekly_counts = scratch.table(counts, partition_by=["week"])
            for batch_no, week in enumerate(
                pending_weeks, start=self._table.ledger.next_number()
            ):
                batch = weekly_counts.filter(col("week").eqNullSafe(lit(week)))
                note = {"delivery": delivery_id, "week": str(week)}
                self._table.merge(
                    batch_no, batch.withColumn("batch_no", lit(batch_no)), note
                )

    def vocabulary(self) -> DataFrame:
        """Return (term, cf, entered_week) for n-grams that meet the minimum frequency."""
        frequent_terms = self._table.read().filter(col("cf") >= self.spec.min_freq)
        return frequent_terms.selectExpr("term", "cf", "week AS entered_week")
