"""Incremental aggregations over text streams: vocabulary with IDF, and daily accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodmill.frames import union_all
from moodmill.functions import utc
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.features import TFIDF, FeatureSpec
from moodmill.operators.metrics import count_correct
from moodmill.operators.vocabulary import compute_gram_statistics, with_idf
from moodmill.sources.ledger import MergedTable
from moodmill.sources.releases import Release
from moodmill.sources.tables import to_labelled_rows
from moodmill.streaming.base import StreamJob


class VocabularyStream(StreamJob):
    """Tracks term and document counts over a stream of (doc_id, text). Each text is read once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaner: Cleaner,
        spec: FeatureSpec = TFIDF,
    ):
        super().__init__(spark, folder)
        self.cleaner = cleaner
        self.spec = spec
        # The null-term row holds the document count, so it commits atomically with the term counts.
        schema = "term string, cf bigint, df bigint"
        self._counts = MergedTable.of_sums(self.ledger, schema, ["term"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        docs = self.cleaner.count(batch_df, self.spec.orders)
        term_stats = compute_gram_statistics(docs, self.spec.orders).select(
            "term", "cf", "df"
        )
        self._counts.merge(
            batch_id, union_all([term_stats, batch_df.selectExpr("count(*) AS df")])
        )

    def vocabulary(self) -> DataFrame:
        """Return (term, cf, df, idf), equivalent to a batch fit on all texts processed so far."""
        doc_counts = self._counts.stored_rows().filter("term IS NULL")
        frequent_terms = self._counts.read().filter(col("cf") >= self.spec.min_freq)
        return with_idf(frequent_terms, doc_counts.select(F.sum("df")).scalar())


class AccuracyStream(StreamJob):
    """Tracks a release's daily accuracy over a stream of (doc_id, text, sentiment, added_at)."""

    def __init__(self, spark: SparkSession, folder: str, release: Release):
        super().__init__(spark, folder)
        self.release = release
        schema = "model string, added_on date, n_rows bigint, n_correct bigint"
        # The table is small, so write a full snapshot on every batch.
        self._days = MergedTable.of_sums(
            self.ledger, schema, ["model", "added_on"], snapshot_every=1
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        added_on = utc.day("added_at").alias("added_on")
        return to_labelled_rows(stream_df).select("doc_id", "text", "label", added_on)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = self.release.predictions(batch_df, ["pred"])
        self._days.merge(batch_id, count_correct(predictions, "model", "added_on"))

    def read(self) -> DataFrame:
        """Return the rated text count, correct prediction count and accuracy per model and day."""
        return self._days.read().withColumn(
            "accuracy", col("n_correct") / col("n_rows")
        )
