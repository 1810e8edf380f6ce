"""A queue that processes training requests and records the outcome of each run."""

import logging
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from moodmill.errors import MoodmillError
from moodmill.frames import map_concurrently_ordered, create_small_df
from moodmill.jobs.progress import ProgressTracker
from moodmill.jobs.train import Monitor, TrainingOptions, TrainingRun, train
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.sampling import TEST, TRAIN
from moodmill.sources.ledger import Ledger
from moodmill.sources.releases import ReleaseStore
from moodmill.training.descent import Descent, ParallelDescent
from moodmill.training.fitting import Recipe

log = logging.getLogger(__name__)

# Default number of rows to train on, taken from the start of the corpus.
DEFAULT_SAMPLES = 30_000
# Exceptions that fail a single run without stopping the queue.
_RUN_FAILURES = (MoodmillError, ValueError, PySparkException, Py4JJavaError)

RUN_SCHEMA = (
    "run_id bigint, n_samples bigint, epochs int, lr double, status string,"
    " n_train bigint, n_test bigint, tfidf_features bigint, ngram_features bigint,"
    " tfidf_accuracy double, ngram_accuracy double,"
    " tfidf_train_accuracy double, ngram_train_accuracy double,"
    " tfidf_losses array<double>, ngram_losses array<double>, release_id bigint, error string,"
    " submitted_at timestamp, ended_at timestamp, blocked_by bigint"
)


class TrainRequest(NamedTuple):
    run_id: int
    n_samples: int = DEFAULT_SAMPLES
    epochs: int = Descent.epochs
    lr: float = Descent.rate


def with_defaults(row: Row) -> TrainRequest:
    """Build a `TrainRequest` from a row, replacing nulls with defaults."""
    non_null_fields = (name for name in TrainRequest._fields if row[name] is not None)
    return TrainRequest(**{name: row[name] for name in non_null_fields})


def find_invalid_params(request: TrainRequest) -> list[str]:
    """Return the names of non-positive parameters, which cause the request to be rejected."""
    return [
        name for name in ("n_samples", "epochs", "lr") if not getattr(request, name) > 0
    ]


def iter_requests(requests: DataFrame) -> Iterator[TrainRequest]:
    """Iterate over (run_id, n_samples, epochs, lr) rows as requests, ordered by ``run_id``."""
    sorted_requests = requests.select(*TrainRequest._fields).orderBy("run_id")
    return map(with_defaults, sorted_requests.toLocalIterator())


class TrainingQueue:
    """Runs training requests, storing the run table and published `releases` in a folder.

    A run's final status is 'done', 'rejected' (invalid parameters) or 'error'. If `watched` is
    set, each run also reports every step to `progress` and trains its models sequentially.
    """

    def __init__(self, spark: SparkSession, folder: str, *, watched: bool = False):
        self.spark = spark
        self.releases = ReleaseStore(spark, f"{folder}/releases")
        self.progress = ProgressTracker(spark, f"{folder}/progress")
        self._runs = Ledger(spark, f"{folder}/runs")
        self._watched = watched

    def work_through(
        self,
        requests: Iterable[TrainRequest],
        rated_texts: DataFrame,
        cleaner: Cleaner,
        at_once: int = 1,
    ) -> None:
        """Train on a (doc_id, text, sentiment) corpus for each request with no recorded outcome.

        Runs on small samples leave most of a cluster idle, so up to `at_once` requests are trained
        concurrently. Each is published and recorded as soon as it and all earlier requests finish.
        """
        self._record_published()
        pending = (
            request for request in requests if self._runs.get(request.run_id) is None
        )

        def run_request(
            request: TrainRequest,
        ) -> tuple[TrainRequest, TrainingRun | dict]:
            return request, self._attempt(request, rated_texts, cleaner)

        for request, result in map_concurrently_ordered(
            self.spark, run_request, pending, at_once
        ):
            outcome = (
                self._publish(request, result)
                if isinstance(result, TrainingRun)
                else result
            )
            self._record(request._asdict() | outcome)

    def runs(self) -> DataFrame:
        """Return the run table, with schema `RUN_SCHEMA`."""
        return self._runs.read("run", RUN_SCHEMA)

    def _attempt(
        self, request: TrainRequest, rated_texts: DataFrame, cleaner: Cleaner
    ) -> TrainingRun | dict:
        """Train and return the run, or a status and error message if it is rejected or fails."""
        if invalid_params := find_invalid_params(request):
            return {
                "status": "rejected",
                "error": f"Not positive: {', '.join(invalid_params)}.",
            }
        run_id, epochs = request.run_id, request.epochs
        monitor = self.progress.start(run_id, epochs) if self._watched else Monitor()
        try:
            recipe = Recipe(ParallelDescent(epochs, request.lr))
            options = TrainingOptions(recipe, limit=request.n_samples, min_class_size=2)
            return train(rated_texts, cleaner, options, monitor)
        except _RUN_FAILURES as error:
            return {"status": "error", "error": str(error)}

    def _publish(self, request: TrainRequest, run: TrainingRun) -> dict:
        outcome = request._asdict() | _results(run)
        try:
            return outcome | {"release_id": run.publish(self.releases, origin=outcome)}
        except _RUN_FAILURES as error:
            return {"status": "error", "error": str(error)}

    def _record_published(self) -> None:
        """Backfill records from release metadata for runs interrupted after publishing."""
        for release_id, origin in self.releases.origins().items():
            if "run_id" in origin and self._runs.get(origin["run_id"]) is None:
                self._record(origin | {"release_id": release_id})

    def _record(self, outcome: dict) -> None:
        log.info(
            "Run %d: %s. %s",
            outcome["run_id"],
            outcome["status"],
            outcome.get("error", ""),
        )
        self.progress.finish(outcome)
        row = [outcome.get(name) for name in StructType.fromDDL(RUN_SCHEMA).names]
        self._runs.commit(
            outcome["run_id"], {"run": create_small_df(self.spark, [row], RUN_SCHEMA)}
        )


def _results(run: TrainingRun) -> dict:
    results = {"status": "done"}
    for model in run.models:
        train_metrics = run.accuracies[model, TRAIN]
        test_metrics = run.accuracies[model, TEST]
        results |= {
            "n_train": train_metrics.n_rows,
            "n_test": test_metrics.n_rows,
            f"{model}_features": run.shapes[model].n_features,
            f"{model}_accuracy": test_metrics.accuracy,
            f"{model}_train_accuracy": train_metrics.accuracy,
            f"{model}_losses": [
                loss for name, _, loss, _ in run.losses if name == model
            ],
        }
    return results
