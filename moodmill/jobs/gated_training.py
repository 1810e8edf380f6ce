"""Retraining that promotes new models only if they are at least as accurate as the current ones."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moodmill.frames import create_small_df
from moodmill.jobs.train import TrainingOptions, train
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.sampling import TEST, TRAIN, held_out_rows
from moodmill.sources.ledger import Ledger
from moodmill.sources.releases import Release, ReleaseCatalog, ReleaseStore
from moodmill.training.trials import measure_accuracy

log = logging.getLogger(__name__)

DECISION_SCHEMA = (
    "model string, n_train bigint, n_test bigint, n_features bigint,"
    " old_accuracy double, new_accuracy double,"
    " promoted boolean, old_release_id bigint, new_release_id bigint"
)
_TIME_SPLIT_OPTIONS = TrainingOptions(strict_holdout=True, split_by_time="added_at")


class _ModelComparison(NamedTuple):
    model: str
    n_train: int
    n_test: int
    n_features: int
    old_accuracy: float
    new_accuracy: float


class GatedTraining:
    """Stores promoted `releases` and a log of every promotion decision in a folder.

    The release from `predecessor` stays active until a release is published to this folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        predecessor: ReleaseCatalog | None = None,
    ):
        self.releases = ReleaseStore(spark, f"{folder}/releases")
        self._predecessor = predecessor or self.releases
        self._decisions = Ledger(spark, f"{folder}/decisions")

    def in_service(self) -> Release:
        return (
            self.releases if self.releases.published() else self._predecessor
        ).load()

    def retrain(self, rated_texts: DataFrame, cleaner: Cleaner) -> DataFrame:
        """Train on (doc_id, text, sentiment, added_at), holding out the newest 20% for evaluation.

        Holdout rows are not used to fit vocabularies or weights. Both models are published
        together, unless either has lower holdout accuracy than the active model of the same name.
        Returns the persisted decision, with one `DECISION_SCHEMA` row per model.
        """
        baseline = self.in_service()
        run = train(rated_texts, cleaner, _TIME_SPLIT_OPTIONS)
        baseline_accuracies = measure_accuracy(
            baseline.docs(held_out_rows(run.texts)), baseline.models
        )
        comparisons = [
            _ModelComparison(
                name,
                run.accuracies[name, TRAIN].n_rows,
                run.accuracies[name, TEST].n_rows,
                run.shapes[name].n_features,
                baseline_accuracies[name, TEST].accuracy,
                run.accuracies[name, TEST].accuracy,
            )
            for name in run.models
        ]
        promoted = all(
            result.new_accuracy >= result.old_accuracy for result in comparisons
        )
        new_release_id = (
            run.publish(self.releases, after=baseline.release_id) if promoted else None
        )
        log.info(
            "Release %d is in service",
            new_release_id if promoted else baseline.release_id,
        )
        rows = (
            (*result, promoted, baseline.release_id, new_release_id)
            for result in comparisons
        )
        tables = {
            "decision": create_small_df(rated_texts.sparkSession, rows, DECISION_SCHEMA)
        }
        return self._decisions.commit(self._decisions.next_number(), tables).table(
            "decision"
        )

    def decisions(self) -> DataFrame:
        """Return all recorded promotion decisions."""
        return self._decisions.read("decision", DECISION_SCHEMA)
