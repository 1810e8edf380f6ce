"""Base class for streaming jobs: query startup and idempotent handling of replayed batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodmill.sources.ledger import Ledger

# State that a watermark cannot evict grows without bound, so store it on disk, not on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that processes micro-batches with the same operators as batch jobs.

    If a query stops before checkpointing a batch as complete, Spark replays it with the same ID.
    Output is committed to `ledger` under that batch ID, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.ledger = Ledger(spark, f"{folder}/batches")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, which may be empty or a replay."""

    def sink(self, prepared_df: DataFrame) -> DataStreamWriter:
        """Build a writer that calls `process`. Override for jobs that don't need `foreachBatch`."""
        return prepared_df.writeStream.foreachBatch(self.process)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        It stops once caught up, unless `every` sets a trigger interval such as '10 seconds'.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(self.prepare(stream_df)).trigger(**trigger)
        with _temporary_conf_defaults(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available unprocessed data, then stop."""
        self.start(stream_df).awaitTermination()
        return self


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
