"""A persisted score table, updated incrementally as reviews are edited, added and withdrawn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from moodmill.frames import columns_except, union_all
from moodmill.operators.joins import lookup_join
from moodmill.operators.scoring import class_and_confidence
from moodmill.sources.buckets import BucketSpec
from moodmill.sources.ledger import SNAPSHOT_INTERVAL, Entry, Ledger
from moodmill.sources.releases import Release
from moodmill.workspace import checkpoint

_SCHEMA = (
    "review_id bigint, edit_id bigint, edited_at timestamp, withdrawn boolean,"
    " tfidf_pred int, tfidf_confidence double, ngram_pred int, ngram_confidence double"
)
# Later versions sort higher.
_VERSION = "struct(edited_at, edit_id)"
_ROWS_PER_BUCKET = 4_000_000


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version of each review.

    Partial aggregation reduces heavily edited reviews before the shuffle.
    """
    value_cols = ", ".join(columns_except(df, "review_id"))
    latest = df.groupBy("review_id").agg(
        expr(f"max_by(struct({value_cols}), {_VERSION}) AS row")
    )
    return latest.select("review_id", "row.*")


class ReviewScores:
    """A merge-on-read score table, stored in a folder as three layers in increasing precedence:

    1. the scores of the original reviews, written once;
    2. a snapshot of each review's latest edit, as of the last compaction;
    3. subsequent edit batches, which are compacted into the snapshot every `fold_every` batches.

    The first two layers are bucketed identically by ``review_id``, so a read shuffles only the
    third. All edits, including withdrawals, retain their versions, so the result is unaffected by
    batching, ordering or duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        release: Release,
        fold_every: int = SNAPSHOT_INTERVAL,
    ):
        self.release = release
        self._fold_every = fold_every
        self._originals = Ledger(spark, f"{folder}/originals")
        self._folds = Ledger(spark, f"{folder}/folds")
        self._batches = Ledger(spark, f"{folder}/edits")

    def load_reviews(self, reviews: DataFrame) -> None:
        """Initialise the table by scoring (review_id, review_text), unless already loaded."""
        if self._originals.latest():
            return
        originals = reviews.selectExpr(
            "review_id",
            "bigint(NULL) AS edit_id",
            "timestamp(NULL) AS edited_at",
            "false AS withdrawn",
            "review_text",
        )
        buckets = BucketSpec("review_id", self._n_buckets(reviews), "review_id")
        self._originals.commit(1, {"rows": self._scored(originals)}, buckets=buckets)

    def merge_edits(self, batch_no: int, edits: DataFrame) -> None:
        """Upsert a batch of (edit_id, review_id, edited_at, withdrawn, review_text).

        Only reviews with a newer version in the batch are rescored. Replaying a committed batch
        is idempotent. Batches are numbered from 1, and new ones must arrive in ascending order.
        """
        if not self._batches.get(batch_no):
            if (latest := self._batches.latest()) and batch_no < latest.number:
                raise ValueError(
                    f"Batch {batch_no} comes too late: {latest.number} is merged."
                )
            self._batches.commit(batch_no, {"rows": self._scored(self._changes(edits))})
        if len(pending_batches := self._unfolded()) >= self._fold_every:
            compacted_df = _merge_layers(self._edit_layers())
            buckets = BucketSpec(
                "review_id", self._n_buckets(compacted_df), "edited_at"
            )
            self._folds.commit(
                pending_batches[-1].number, {"rows": compacted_df}, buckets=buckets
            )

    def merge_backlog(self, edits: DataFrame, n_batches: int) -> None:
        """Merge a backlog of edits as up to `n_batches` new batches of equal ``edit_id`` ranges."""
        min_id, max_id = edits.select(F.min("edit_id"), F.max("edit_id")).first()
        if min_id is None:
            return
        range_size = (max_id - min_id) // n_batches + 1
        start_ids = range(min_id, max_id + 1, range_size)
        for batch_no, start_id in enumerate(
            start_ids, start=self._batches.next_number()
        ):
            in_range = col("edit_id").between(
                start_id, min(start_id + range_size - 1, max_id)
            )
            self.merge_edits(batch_no, edits.filter(in_range))

    def read(self) -> DataFrame:
        """Return each review's latest ``edit_id`` and scores, excluding withdrawn reviews."""
        current_df = _merge_layers(
            [*_latest_rows(self._originals), *self._edit_layers()]
        )
        return current_df.filter("NOT withdrawn").drop("edited_at", "withdrawn")

    def rivals_of(self, edits: DataFrame) -> DataFrame:
        """Return stored edits that could supersede `edits`: those no older than the earliest one.

        Snapshots are sorted by time, so the scan skips older data regardless of how the review
        IDs are distributed.
        """
        [earliest] = edits.select(unix_micros(F.min("edited_at"))).first()
        stored_edits = union_all([*_latest_rows(self._folds), self._recent_edits()])
        return stored_edits.filter(
            col("edited_at") >= timestamp_micros(lit(earliest).cast("long"))
        )

    def _changes(self, edits: DataFrame) -> DataFrame:
        """Return each review's latest incoming edit if it is newer than all its stored edits.

        Any edit supersedes the original review, so originals are not read.
        """
        latest_edits = checkpoint(get_latest_versions(edits))
        edited_ids = latest_edits.select("review_id")
        stored_edits = lookup_join(
            self.rivals_of(latest_edits), edited_ids, ["review_id"], salt_by="edit_id"
        )
        stored_versions = stored_edits.groupBy("review_id").agg(
            expr(f"max({_VERSION}) AS stored")
        )
        joined_df = latest_edits.join(stored_versions, "review_id", "left")
        return joined_df.filter(f"stored IS NULL OR {_VERSION} > stored").drop("stored")

    def _edit_layers(self) -> list[DataFrame]:
        # List batches before the snapshot: a concurrent compaction may repeat edits but loses none.
        recent_edits = get_latest_versions(self._recent_edits())
        if bucketed_entry := self._originals.latest() or self._folds.latest():
            # Otherwise Spark would shuffle the bucketed data to match the aggregate's partitioning.
            recent_edits = recent_edits.repartition(
                bucketed_entry.buckets.count, "review_id"
            )
        return [*_latest_rows(self._folds), recent_edits]

    def _recent_edits(self) -> DataFrame:
        return self._batches.read("rows", _SCHEMA, self._unfolded())

    def _unfolded(self) -> list[Entry]:
        snapshot, batches = self._folds.latest(), []
        for batch in self._batches.newest_first():
            if snapshot and batch.number <= snapshot.number:
                break
            batches.insert(0, batch)
        return batches

    def _n_buckets(self, df: DataFrame) -> int:
        if bucketed_entry := self._originals.latest() or self._folds.latest():
            return bucketed_entry.buckets.count
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return max(df.count() // _ROWS_PER_BUCKET, n_cores)

    def _scored(self, versions: DataFrame) -> DataFrame:
        texts = versions.withColumnsRenamed(
            {"review_id": "doc_id", "review_text": "text"}
        )
        return self.release.score(texts).select(
            col("doc_id").alias("review_id"),
            "edit_id",
            "edited_at",
            "withdrawn",
            *class_and_confidence("tfidf"),
            *class_and_confidence("ngram"),
        )


def _latest_rows(ledger: Ledger) -> list[DataFrame]:
    latest = ledger.latest()
    return [latest.table("rows")] if latest else []


def _merge_layers(layers: list[DataFrame]) -> DataFrame:
    """Merge layers by ``review_id``, with later layers taking precedence."""
    filtered_layers = []
    for layer in layers:
        filtered_layers = [
            *(df.join(layer, "review_id", "anti") for df in filtered_layers),
            layer,
        ]
    return union_all(filtered_layers)
