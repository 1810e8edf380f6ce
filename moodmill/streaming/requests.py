"""Streaming jobs over scoring requests: (request_id, sent_at, received_at, body)."""

from abc import abstractmethod
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, when
from pyspark.sql.streaming import DataStreamWriter

from moodmill.errors import TooLargeError
from moodmill.frames import columns_except, create_small_df, union_all
from moodmill.functions import utc
from moodmill.functions.labels import class_column_names
from moodmill.functions.parsing import request_text
from moodmill.functions.products import TOP_WORDS_TYPE
from moodmill.jobs.score import verdicts
from moodmill.operators.features import MODEL_SPECS
from moodmill.sources import files
from moodmill.sources.ledger import MergedTable
from moodmill.sources.releases import Release, ReleaseCatalog
from moodmill.streaming.base import StreamJob

# State partitions are sized for the full request history; a batch usually needs far fewer tasks.
_REQUESTS_PER_TASK = 200_000
# Number of releases whose broadcasts stay cached for late-arriving requests.
_MAX_CACHED_RELEASES = 4
# The directory where Spark's Parquet sink logs the files of all committed batches.
_SINK_METADATA_DIR = "_spark_metadata"
_PREDICTION_SCHEMA = (
    "request_id bigint, status string,"
    " tfidf_pred int, tfidf_p_negative double, tfidf_p_neutral double, tfidf_p_positive double,"
    " ngram_pred int, ngram_p_negative double, ngram_p_neutral double, ngram_p_positive double,"
    f" top_words string, words {TOP_WORDS_TYPE}"
)
_HOURLY_SCHEMA = (
    "hour_start timestamp, n_invalid bigint, n_negative bigint, n_neutral bigint,"
    " n_positive bigint, total_confidence double"
)


class RequestJob(StreamJob):
    """Base job that deduplicates requests and parses their ``text`` (null for an invalid body).

    Duplicates can arrive arbitrarily late, so there is no watermark; the state store keeps one id
    per request.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        locally_deduped_df = stream_df.mapInArrow(
            _deduplicate_within_batches, stream_df.schema
        )
        deduped_df = locally_deduped_df.dropDuplicates(["request_id"])
        return deduped_df.withColumn("text", request_text(col("body")))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so deduplication runs once and in full, whatever is read downstream.
        try:
            if n_requests := batch_df.persist().count():
                n_cores = self.spark.sparkContext.defaultParallelism
                self.handle(
                    batch_df.coalesce(max(n_cores, n_requests // _REQUESTS_PER_TASK)),
                    batch_id,
                )
        finally:
            batch_df.unpersist()

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of requests already deduplicated across all batches."""


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by ``request_id`` within each Arrow batch.

    Streaming deduplication shuffles every row, so without this step a retry storm for one request
    would skew a single task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


class ResponseJob(RequestJob):
    """Base job that appends one response per request to a Parquet table at <folder>/answers.

    The table has one partition per ``status``, regardless of the number of batches. The 'invalid'
    partition is the quarantine: only its rows retain their ``body``.
    """

    answer_schema = _PREDICTION_SCHEMA

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._table = f"{base_dir}/answers"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = super().prepare(stream_df)
        return requests_df.selectExpr(
            "request_id AS doc_id",
            "IF(text IS NULL, 'invalid', 'ok') AS status",
            "received_at",
            "IF(text IS NULL, body, NULL) AS body",
            "text",
        )

    @abstractmethod
    def answered(self, requests_df: DataFrame) -> DataFrame:
        """Replace the ``text`` column of prepared requests with the response columns."""

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the batch's files, then move them into the table. A replay moves any remaining."""
        responses_df = self.answered(batch_df).withColumnRenamed("doc_id", "request_id")
        entry = self.ledger.commit(
            batch_id, {"answers": responses_df}, partition_by="status"
        )
        for partition in files.names_in(
            self.spark, f"{entry.path}/answers", "status=*"
        ):
            staging_dir = f"{entry.path}/answers/{partition}"
            for name in files.names_in(self.spark, staging_dir, "part-*"):
                files.move(
                    self.spark,
                    f"{staging_dir}/{name}",
                    f"{self._table}/{partition}/{name}",
                )

    def answers(self) -> DataFrame:
        """Return one row per request. The `score.verdicts` columns are null unless it is 'ok'."""
        return self._stored().drop("received_at", "body")

    def quarantine(self) -> DataFrame:
        """Return the invalid requests with their raw bodies."""
        invalid_df = self._stored().filter("status = 'invalid'")
        return invalid_df.select("request_id", "received_at", "body")

    def _stored(self) -> DataFrame:
        schema = f"{self.answer_schema}, received_at timestamp, body string"
        empty_df = create_small_df(self.spark, [], schema)
        if not files.exists(self.spark, self._table):
            return empty_df
        stored_df = self.spark.read.schema(schema).parquet(
            files.escape_glob(self._table)
        )
        return stored_df.select(empty_df.columns)


class ScoringStream(ResponseJob):
    """Scores requests with one pinned release, marking each as 'ok' or 'invalid'.

    If the models can be broadcast, the job is a single streaming query into Spark's native Parquet
    sink. Larger models are joined to each micro-batch. An existing output directory cannot switch
    between the two modes.
    """

    def __init__(self, spark: SparkSession, base_dir: str, release: Release):
        super().__init__(spark, base_dir)
        self.release = release

    def sink(self, prepared_df: DataFrame) -> DataStreamWriter:
        if self.release.fits_in_tasks() and self.ledger.latest() is None:
            requests_df = prepared_df.coalesce(
                self.spark.sparkContext.defaultParallelism
            )
            responses_df = self.answered(requests_df).withColumnRenamed(
                "doc_id", "request_id"
            )
            writer = responses_df.writeStream.format("parquet").partitionBy("status")
            return writer.option("path", self._table)
        if files.exists(self.spark, f"{self._table}/{_SINK_METADATA_DIR}"):
            raise TooLargeError(
                f"Only models that can be broadcast can go on in {self.folder}."
            )
        return super().sink(prepared_df)

    def answered(self, requests_df: DataFrame) -> DataFrame:
        scored_df = verdicts(self.release, requests_df)
        is_valid = col("status") == "ok"
        score_columns = columns_except(scored_df, *requests_df.columns)
        return scored_df.withColumns(
            {name: when(is_valid, col(name)) for name in score_columns}
        )


class SwappingScoringStream(ResponseJob):
    """Scores each request with the ``release_id`` that was active when it was received.

    Valid requests received before the first release get the status 'not_trained'. The catalog is
    read for every batch, so new releases are picked up without a restart.
    """

    answer_schema = f"{_PREDICTION_SCHEMA}, release_id bigint"

    def __init__(self, spark: SparkSession, base_dir: str, catalog: ReleaseCatalog):
        super().__init__(spark, base_dir)
        self.catalog = catalog
        self._load = lru_cache(_MAX_CACHED_RELEASES)(catalog.load)

    def answered(self, requests_df: DataFrame) -> DataFrame:
        status = expr("IF(status = 'ok' AND release_id IS NULL, 'not_trained', status)")
        versioned_df = requests_df.withColumn(
            "release_id", _active_release_id(self.catalog.published())
        )
        routed_df = versioned_df.withColumn("status", status)
        scorable_df = routed_df.filter("status = 'ok'")
        response_dfs = [routed_df.filter("status != 'ok'").drop("text")]
        for (release_id,) in scorable_df.select("release_id").distinct().collect():
            texts_df = scorable_df.filter(f"release_id = {release_id}")
            response_dfs.append(verdicts(self._load(release_id), texts_df))
        return union_all(response_dfs)


def summarize_responses(responses_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each model's predicted class and confidence from `SwappingScoringStream` responses."""
    model_columns = []
    for model in MODEL_SPECS:
        confidence = greatest(*class_column_names(f"{model}_p"))
        model_columns += [f"{model}_pred", confidence.alias(f"{model}_confidence")]
    return responses_df.select(
        "request_id", "release_id", "status", *model_columns, *extra_columns
    )


def _active_release_id(publish_times: Mapping[int, datetime]) -> Column:
    """Return the highest release id published as of ``received_at``, or null if there is none."""
    candidate_exprs = [
        f"if(received_at >= TIMESTAMP '{published_at.isoformat()}', {release_id}L, NULL)"
        for release_id, published_at in publish_times.items()
    ]
    return expr(f"array_max(array({', '.join(['bigint(NULL)', *candidate_exprs])}))")


class HourlySentiment(RequestJob):
    """Counts one model's predictions per UTC hour of ``sent_at``. Late data is never dropped."""

    def __init__(
        self, spark: SparkSession, base_dir: str, release: Release, model: str = "tfidf"
    ):
        super().__init__(spark, base_dir)
        self.release = release.only(model)
        # The table is small, so every batch writes a full snapshot.
        self._table = MergedTable.of_sums(
            self.ledger, _HOURLY_SCHEMA, ["hour_start"], snapshot_every=1
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        texts_df = batch_df.select(
            col("request_id").alias("doc_id"),
            utc.hour_start(coalesce("sent_at", "received_at")).alias("hour_start"),
            col("text").isNotNull().alias("valid"),
            "text",
        )
        agg_exprs = [
            "count_if(NOT valid) AS n_invalid",
            *(
                f"count_if(valid AND pred = {label}) AS {name}"
                for label, name in enumerate(class_column_names("n"))
            ),
            "sum(if(valid, confidence, 0D)) AS total_confidence",
        ]
        hourly_df = (
            self.release.predictions(texts_df)
            .groupBy("hour_start")
            .agg(*map(expr, agg_exprs))
        )
        self._table.merge(batch_id, hourly_df)

    def read(self) -> DataFrame:
        """Return hourly invalid request counts, per-class prediction counts and mean confidence."""
        mean = expr(
            f"try_divide(total_confidence, {' + '.join(class_column_names('n'))})"
        )
        return (
            self._table.read()
            .withColumn("mean_confidence", mean)
            .drop("total_confidence")
        )
