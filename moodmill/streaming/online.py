"""Online training: one gradient step for each week of newly rated texts."""

from functools import cached_property
from itertools import takewhile
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, unix_date

from moodmill.functions import utc
from moodmill.operators.features import Featurizer
from moodmill.operators.metrics import PROBABILITY_FLOOR, balanced_weights
from moodmill.operators.scoring import TextModel
from moodmill.sources import files
from moodmill.sources.ledger import Entry, Ledger
from moodmill.sources.releases import Release
from moodmill.sources.tables import to_labelled_rows, read_rate_limited_stream
from moodmill.streaming.base import StreamJob
from moodmill.training.blocks import Blocks, LossRequest
from moodmill.training.descent import Descent, descend
from moodmill.training.fitting import TEXT_PENALTY
from moodmill.training.text import split_model, with_weights
from moodmill.training.weights import load_weight_table

_RATING_SCHEMA = "doc_id bigint, text string, sentiment int, added_at timestamp"
# A week is identified by the number of days from 1970-01-01 to its Monday.
_INBOX_SCHEMA = "doc_id bigint, label int, week int, text string"
_DAYS_PER_WEEK = 7
_MIN_WEEK = -(2**31)
# Ledger entry of the initial model, before any update. It also stores the frozen vocabulary.
_INITIAL = 0


class OnlineTraining(StreamJob):
    """Incrementally trains a published model on a stream of (doc_id, text, sentiment, added_at).

    Weeks must arrive in order, but micro-batch boundaries may fall anywhere. Rows are buffered in
    the inbox table until a later week arrives or `close_week` is called. Late rows for a closed
    week are not dropped: they are reassigned to the open week, and their count is recorded in the
    batch's commit metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        release: Release,
        model: str = "tfidf",
        rate: float = Descent.rate,
        penalty: float = TEXT_PENALTY,
    ):
        super().__init__(spark, base_dir)
        self.cleaner = release.cleaner
        self.rate = rate
        self.penalty = penalty
        self._published = release.models[model]
        self._n_classes = len(self._published.bias)
        self._models = Ledger(spark, f"{base_dir}/models")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_labelled_rows(_with_week(stream_df)).select(
            "doc_id", "label", "week", "text"
        )

    def work_off(self, backlog_df: DataFrame) -> Self:
        """Backfill from an unordered ratings table, oldest week first, in bounded micro-batches.

        The table is staged once, partitioned by week, and each partition is then moved to the
        stream's source directory. After an interruption, the same call resumes with the remaining
        weeks.
        """
        ratings_df = _with_week(backlog_df).filter("sentiment IS NOT NULL")
        staging = Ledger(self.spark, f"{self.folder}/backlog")
        staging_dir = (
            staging.commit(1, {"weeks": ratings_df}, partition_by="week").path
            + "/weeks"
        )
        partitions = files.names_in(self.spark, staging_dir, "week=*")
        source_dir = f"{self.folder}/feed"
        stream_df = read_rate_limited_stream(
            self.spark, f"{files.escape_glob(source_dir)}/*", _RATING_SCHEMA
        )
        query = self.start(stream_df, every="50 milliseconds")
        try:
            query.processAllAvailable()
            for week in sorted(int(name.removeprefix("week=")) for name in partitions):
                files.move(
                    self.spark, f"{staging_dir}/week={week}", f"{source_dir}/{week}"
                )
                # A directory listing taken just before the move may still report no new data.
                while self._last_week() < week:
                    query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
        return self

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        open_week = max(self._last_week(), self._saved().note["week"] + _DAYS_PER_WEEK)
        max_week, n_late = batch_df.select(
            F.max("week"), count_if(col("week") < open_week)
        ).first()
        if max_week is not None:
            inbox_df = batch_df.withColumn("week", greatest("week", lit(open_week)))
            metadata = {"last_week": max(max_week, open_week), "n_late": n_late}
            entry = self.ledger.commit(batch_id, {"inbox": inbox_df}, metadata)
            self._apply_through(entry.note["last_week"] - _DAYS_PER_WEEK)

    def close_week(self) -> None:
        """Mark the latest week complete and train on it. Call only while the stream is stopped."""
        self._apply_through(self._last_week())

    def model(self) -> TextModel:
        """Return the model as of the last committed update."""
        weights = load_weight_table(self._saved().table("weights"), self._n_classes)
        return with_weights(self._featurizer, weights)

    def _last_week(self) -> int:
        latest_entry = self.ledger.latest()
        return latest_entry.note["last_week"] if latest_entry else _MIN_WEEK

    def _apply_through(self, last_week: int) -> None:
        """Apply weekly updates through `last_week`, skipping committed weeks for idempotency."""
        model_entry = self._saved()
        applied_week = model_entry.note["week"]
        if last_week <= applied_week:
            return
        entries = self.ledger.newest_first()
        pending_entries = takewhile(
            lambda entry: entry.note["last_week"] > applied_week, entries
        )
        inbox_df = self.ledger.read("inbox", _INBOX_SCHEMA, list(pending_entries))
        texts_df = inbox_df.filter(f"week > {applied_week} AND week <= {last_week}")
        term_counts_df = self.cleaner.count(texts_df, self._published.spec.orders)
        features_df = self._featurizer.vectors(
            term_counts_df.withColumnRenamed("week", "part")
        )
        weights = load_weight_table(model_entry.table("weights"), self._n_classes)
        with Blocks(features_df, self._n_classes) as blocks:
            for version, week in enumerate(blocks.parts, start=model_entry.number + 1):
                class_weights = balanced_weights(blocks.class_sizes(week))
                request = LossRequest(
                    blocks, week, weights, class_weights, PROBABILITY_FLOOR
                )
                [(loss, gradient)] = blocks.answer([request])
                weights = descend(weights, gradient, self.rate, self.penalty)
                metadata = {"week": week, "cross_entropy": loss}
                self._models.commit(version, {"weights": weights.frame()}, metadata)

    def _saved(self) -> Entry:
        if latest_entry := self._models.latest():
            return latest_entry
        featurizer, weights = split_model(self._published)
        tables = {"vocabulary": featurizer.vocabulary, "weights": weights}
        return self._models.commit(_INITIAL, tables, {"week": _MIN_WEEK})

    @cached_property
    def _featurizer(self) -> Featurizer:
        return Featurizer(
            self._published.spec, self._models.get(_INITIAL).table("vocabulary")
        )


def _with_week(ratings_df: DataFrame) -> DataFrame:
    week = unix_date(utc.week_start("added_at"))
    return ratings_df.filter("added_at IS NOT NULL").withColumn("week", week)
