"""Progress tracking for training runs, with reports persisted during training.

Each report is a small JSON file, so writing one needs no Spark job and any process can read it.
"""

import json
import uuid
from collections.abc import Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moodmill.frames import create_small_df
from moodmill.jobs.train import Monitor
from moodmill.operators.features import MODEL_SPECS
from moodmill.sources import files
from moodmill.training.problem import Epoch

REPORT_SCHEMA = "run_id bigint, report_no int, stage string, progress int, epoch int, lr double, loss double"
# Percent complete after each stage, in order. A training stage is split evenly across its epochs.
_PERCENT_AFTER = {
    "started": 0,
    "labels": 5,
    "tfidf_features": 15,
    "ngram_features": 25,
    "tfidf_training": 60,
    "ngram_training": 95,
    "done": 100,
}
_PERCENT_BEFORE = dict(
    zip(list(_PERCENT_AFTER)[1:], _PERCENT_AFTER.values(), strict=False)
)
_FINAL_STAGES = ("done", "error")
_MAX_LOG_LINES = 30


class Status(NamedTuple):
    """The status of a run: 'idle' (no run), 'training', 'done' or 'error'.

    Loss curves are updated during training. Per-model accuracies are set once the run is done.
    """

    status: str = "idle"
    run_id: int | None = None
    progress: int = 0
    log: Sequence[str] = ()
    losses: dict[str, list[float]] | None = None
    train_accuracy: dict[str, float] | None = None
    test_accuracy: dict[str, float] | None = None
    error: str | None = None


class ProgressTracker:
    """Stores progress reports in one subfolder per run attempt. Assumes a single writer process.

    Retrying an interrupted run starts a new sequence of reports. Only the latest attempt is read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._numbering = Lock()

    def start(self, run_id: int, n_epochs: int) -> Monitor:
        """Report that a run has started and return its training monitor."""
        with self._numbering:
            attempt_no = len(files.names_in(self.spark, self.folder, "*_run_*")) + 1
            attempt = _Attempt(
                self.spark, f"{self.folder}/{attempt_no:08}_run_{run_id}"
            )
            attempt.add("started", 0, [f"Run {run_id} has started."])
        return _Reporter(attempt, n_epochs)

    def finish(self, outcome: dict) -> None:
        """Write a started run's final report from its run table row, unless it already has one."""
        attempt = self._latest(outcome["run_id"])
        reports = attempt.reports() if attempt else []
        if not reports or reports[-1]["stage"] in _FINAL_STAGES:
            return
        if outcome["status"] != "done":
            error = outcome["error"]
            attempt.add(
                "error", reports[-1]["progress"], [f"Failed: {error}"], error=error
            )
            return
        train_acc = {name: outcome[f"{name}_train_accuracy"] for name in MODEL_SPECS}
        test_acc = {name: outcome[f"{name}_accuracy"] for name in MODEL_SPECS}
        log = [
            f"{name} model, accuracy: {train_acc[name]:.4f} train, {test_acc[name]:.4f} test"
            for name in MODEL_SPECS
        ]
        attempt.add("done", 100, log, train_accuracy=train_acc, test_accuracy=test_acc)

    def reports(self) -> DataFrame:
        """Return the reports from each run's latest attempt, with schema `REPORT_SCHEMA`."""
        folders = [
            files.escape_glob(attempt.folder) for attempt in self._attempts().values()
        ]
        if not folders:
            return create_small_df(self.spark, [], REPORT_SCHEMA)
        return self.spark.read.schema(REPORT_SCHEMA).json(folders)

    def status(self, run_id: int | None = None) -> Status:
        """Return the status of a run, defaulting to the most recently started one."""
        attempt = self._latest(run_id)
        if attempt is None or not (reports := attempt.reports()):
            return Status()
        last_report = reports[-1]
        return Status(
            (
                last_report["stage"]
                if last_report["stage"] in _FINAL_STAGES
                else "training"
            ),
            attempt.run_id,
            last_report["progress"],
            [line for report in reports for line in report["log"]][-_MAX_LOG_LINES:],
            {
                name: [
                    report["loss"]
                    for report in reports
                    if report["stage"] == f"{name}_training"
                ]
                for name in MODEL_SPECS
            },
            *map(last_report.get, ("train_accuracy", "test_accuracy", "error")),
        )

    def _attempts(self) -> dict[int, "_Attempt"]:
        names = files.names_in(self.spark, self.folder, "*_run_*")
        attempts = (_Attempt(self.spark, f"{self.folder}/{name}") for name in names)
        return {attempt.run_id: attempt for attempt in attempts}

    def _latest(self, run_id: int | None) -> "_Attempt | None":
        if run_id is not None:
            return self._attempts().get(run_id)
        return max(
            self._attempts().values(), key=lambda attempt: attempt.folder, default=None
        )


class _Attempt(NamedTuple):
    spark: SparkSession
    folder: str

    @property
    def run_id(self) -> int:
        return int(self.folder.rpartition("_")[2])

    def add(self, stage: str, progress: int, log: Sequence[str], **details) -> None:
        report_no = len(self._names()) + 1
        header = {
            "run_id": self.run_id,
            "report_no": report_no,
            "stage": stage,
            "progress": progress,
        }
        # Write to a hidden temp file and rename it so readers never see a partial report.
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
        files.write_text(
            self.spark, temp_path, json.dumps(header | {"log": log} | details)
        )
        files.move(self.spark, temp_path, f"{self.folder}/report_{report_no:08}.json")

    def reports(self) -> list[dict]:
        paths = (f"{self.folder}/{name}" for name in self._names())
        return [json.loads(files.read_text(self.spark, path)) for path in paths]

    def _names(self) -> list[str]:
        return files.names_in(self.spark, self.folder, "report_*")


class _Reporter(Monitor):
    in_turn = True

    def __init__(self, attempt: _Attempt, n_epochs: int):
        self._attempt, self._n_epochs = attempt, n_epochs

    def report(
        self, stage: str, lines: Sequence[str], epoch: Epoch | None = None
    ) -> None:
        super().report(stage, lines, epoch)
        start_percent = _PERCENT_BEFORE[stage]
        end_percent = _PERCENT_AFTER[stage]
        if epoch is None:
            self._attempt.add(stage, end_percent, lines)
        else:
            progress = (
                start_percent
                + (end_percent - start_percent) * epoch.epoch // self._n_epochs
            )
            self._attempt.add(stage, progress, lines, **epoch._asdict())
