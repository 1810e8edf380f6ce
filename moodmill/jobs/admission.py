"""Admission control for a single trainer, and attribution of scoring requests to training runs.

Timestamps are microseconds on the service's clock, so they are independent of time zones.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, get, size, unix_micros

from moodmill.frames import array_literal, collect_bounded
from moodmill.jobs.training_queue import (
    TrainingQueue,
    TrainRequest,
    find_invalid_params,
    with_defaults,
)
from moodmill.operators.cleaning import Cleaner

_MICROS_PER_SECOND = 1_000_000


class Call(NamedTuple):
    """A timestamped `TrainRequest`. `ended_at` is set only if the call starts a run."""

    run_id: int
    n_samples: int
    epochs: int
    lr: float
    submitted_at: int
    ended_at: int | None = None
    blocked_by: int | None = None


def admit(calls: DataFrame) -> Iterator[Call]:
    """Yield an admission decision for each call, in submission order.

    `calls` has the columns (run_id, submitted_at, run_seconds, n_samples, epochs, lr).

    A run occupies the trainer until its end time (exclusive), even if it fails. Calls submitted
    in that interval are blocked regardless of their parameters. A call rejected for invalid
    parameters does not occupy the trainer. Each decision therefore depends only on earlier
    decisions and never waits for training.
    """
    sorted_calls = calls.withColumn("at", unix_micros("submitted_at")).orderBy(
        "at", "run_id"
    )
    last_admitted = None
    for row in sorted_calls.select(
        *TrainRequest._fields, "at", "run_seconds"
    ).toLocalIterator():
        call = Call(*with_defaults(row), row.at)
        if last_admitted and row.at < last_admitted.ended_at:
            call = call._replace(blocked_by=last_admitted.run_id)
        elif not find_invalid_params(call):
            duration = max(row.run_seconds, 0) * _MICROS_PER_SECOND
            call = last_admitted = call._replace(ended_at=row.at + duration)
        yield call


class SingleRunTrainer(TrainingQueue):
    """A trainer that records calls submitted during a run as 'busy' instead of queuing them."""

    def serve(
        self,
        calls: DataFrame,
        rated_texts: DataFrame,
        cleaner: Cleaner,
        at_once: int = 1,
    ) -> None:
        """Process calls that have no recorded outcome. Releases are numbered by run end time."""

        def iter_unblocked_calls() -> Iterator[Call]:
            for call in admit(calls):
                if call.blocked_by is None:
                    yield call
                else:
                    error = f"Run {call.blocked_by} is in progress."
                    self._record(call._asdict() | {"status": "busy", "error": error})

        self.work_through(iter_unblocked_calls(), rated_texts, cleaner, at_once)

    def runs_with_traffic(self, requests: DataFrame) -> DataFrame:
        """Return the run table with ``n_served``, the number of scoring requests per run.

        `requests` has the columns (request_id, received_at). Each request is counted once, for
        the latest successful run that had ended when the request was received.
        """
        runs = self.runs()
        done_runs = runs.filter("status = 'done'").orderBy("submitted_at", "run_id")
        run_ends = collect_bounded(
            done_runs.select("run_id", unix_micros("ended_at").alias("end")), "runs"
        )
        end_times = array_literal([row["end"] for row in run_ends], "bigint")
        n_ended = size(
            F.filter(end_times, lambda end: end <= unix_micros("received_at"))
        )
        serving_run_id = get(
            array_literal([row["run_id"] for row in run_ends], "bigint"), n_ended - 1
        )
        request_counts = requests.groupBy(serving_run_id.alias("run_id")).agg(
            count_distinct("request_id").alias("n_served")
        )
        return runs.join(broadcast(request_counts), "run_id", "left").fillna(
            0, "n_served"
        )
