"""Concurrent model serving and retraining in one Spark application."""

from collections.abc import Iterable
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from moodmill.errors import TrainingError
from moodmill.jobs.training_queue import TrainingQueue, TrainRequest
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.joins import lookup_join
from moodmill.streaming.requests import SwappingScoringStream


class Service:
    """Context manager that serves a stream of scoring requests; `train` may run concurrently.

    Serving and training share only the release directory. The old models keep serving until a run
    has published both new ones. Requests received before the first release get 'not_trained'.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        calls: DataFrame,
        every: str = "1 second",
    ):
        self.queue = TrainingQueue(spark, base_dir)
        self.scoring = SwappingScoringStream(
            spark, f"{base_dir}/serving", self.queue.releases
        )
        self._calls = calls
        self._every = every
        self._training = Lock()

    def __enter__(self) -> Self:
        self._query = self.scoring.start(self._calls, self._every)
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        """Drain pending requests unless the block raised, then stop the query."""
        try:
            if exc_type is None:
                self.wait_until_answered()
        finally:
            self._query.stop()

    def wait_until_answered(self) -> None:
        """Block until all requests received so far have been processed."""
        self._query.processAllAvailable()

    def train(
        self, requests: Iterable[TrainRequest], ratings_df: DataFrame, cleaner: Cleaner
    ) -> None:
        """Process training requests. Raise `TrainingError` if a run is already in progress."""
        if not self._training.acquire(blocking=False):
            raise TrainingError("A training run is already in progress.")
        try:
            self.queue.work_through(requests, ratings_df, cleaner)
        finally:
            self._training.release()

    def answers(self) -> DataFrame:
        """Return all responses so far, each with the ``run_id`` that trained its release."""
        runs_df = (
            self.queue.runs()
            .filter("release_id IS NOT NULL")
            .select("release_id", "run_id")
        )
        responses_df = self.scoring.answers()
        return lookup_join(
            responses_df, runs_df, ["release_id"], "left", salt_by="request_id"
        ).select(*responses_df.columns, "run_id")
