"""Model releases: models deployed together, with the cleaner settings used to train them."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodmill.errors import NoReleaseError
from moodmill.frames import union_all
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.features import FeatureSpec, required_gram_orders
from moodmill.operators.scoring import (
    PREDICTION_FIELDS,
    TextModel,
    can_broadcast,
    unpivot_scores,
    predictions,
    score,
)
from moodmill.sources.buckets import BucketSpec
from moodmill.sources.ledger import Entry, Ledger

T = TypeVar("T")

# Target maximum size of a release bucket, which is also the input of one join task.
_BUCKET_BYTES = 128 << 20


@dataclass(frozen=True)
class Release:
    """The cleaner and models needed to score a DataFrame of ``doc_id`` and raw ``text``."""

    release_id: int
    cleaner: Cleaner
    models: dict[str, TextModel]

    def only(self, name: str) -> "Release":
        """Return a copy of the release containing only the named model."""
        return Release(self.release_id, self.cleaner, {name: self.models[name]})

    def fits_in_tasks(self) -> bool:
        """Return whether the models can be broadcast, so texts are scored without a shuffle."""
        return can_broadcast(self.models.values())

    def docs(self, texts: DataFrame) -> DataFrame:
        """Clean the texts and count the n-grams that the models require."""
        return self.cleaner.count(
            texts, required_gram_orders(model.spec for model in self.models.values())
        )

    def score(self, texts: DataFrame, *, explain: str | None = None) -> DataFrame:
        """Score the texts, returning one row per text. See `scoring.score`."""
        return score(self.docs(texts), self.models, explain=explain)

    def predictions(
        self, texts: DataFrame, fields: Sequence[str] = PREDICTION_FIELDS
    ) -> DataFrame:
        """Return one prediction row per text and model. See `scoring.predictions`."""
        return predictions(self.docs(texts), self.models, fields)


def predictions_by_release(
    texts: DataFrame,
    releases: Sequence[Release],
    fields: Sequence[str] = PREDICTION_FIELDS,
) -> DataFrame:
    """Return one prediction row per text, ``release_id`` and ``model``.

    Releases with the same cleaner settings are scored in a single pass.
    """
    models_by_cleaner = defaultdict(dict)
    id_cols_by_cleaner = defaultdict(dict)
    for release in releases:
        for name, model in release.models.items():
            key = f"{name} of {release.release_id}"
            release_id_col = lit(release.release_id).cast("bigint").alias("release_id")
            models_by_cleaner[release.cleaner][key] = model
            id_cols_by_cleaner[release.cleaner][key] = [
                release_id_col,
                lit(name).alias("model"),
            ]
    scored_dfs = []
    for cleaner, models in models_by_cleaner.items():
        docs = cleaner.count(
            texts, required_gram_orders(model.spec for model in models.values())
        )
        scored_dfs.append(
            unpivot_scores(score(docs, models, fields), id_cols_by_cleaner[cleaner])
        )
    return union_all(scored_dfs)


class ReleaseCatalog(ABC):
    """Interface for listing and loading releases. The highest ID is the current release."""

    @abstractmethod
    def published(self) -> dict[int, datetime]:
        """Return the publish time of every currently available release, keyed by ID."""

    @abstractmethod
    def load(self, release_id: int | None = None) -> Release:
        """Load a release, by default the current one. Raises `NoReleaseError` if not found."""

    @staticmethod
    def _choose(available: Mapping[int, T], release_id: int | None, location: str) -> T:
        if not available:
            raise NoReleaseError(
                f"No model has been trained yet: {location} holds no release."
            )
        release_id = max(available) if release_id is None else release_id
        if release_id not in available:
            raise NoReleaseError(f"{location} holds no release {release_id}.")
        return available[release_id]


class ReleaseStore(ReleaseCatalog):
    """A directory that training jobs publish to, with one immutable subdirectory per release."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = Ledger(spark, folder)

    def publish(
        self,
        cleaner: Cleaner,
        models: Mapping[str, TextModel],
        reports: Mapping[str, DataFrame] | None = None,
        origin: dict | None = None,
        after: int = 0,
    ) -> int:
        """Publish the models as the next release and return its ID, always greater than `after`.

        The commit is atomic. `reports` and `origin` are stored alongside the models.
        Models too large to broadcast are bucketed by term to avoid shuffling them during scoring.
        """
        metadata = {
            "cleaning": cleaner.settings(),
            "models": {
                name: {"features": model.spec.settings(), "bias": model.bias}
                for name, model in models.items()
            },
            "origin": origin or {},
        }
        tables = {f"{name}_terms": model.vocabulary for name, model in models.items()}
        release_id = max(self.ledger.next_number(), after + 1)
        tables = tables | (reports or {})
        buckets = self._buckets_for(models.values())
        return self.ledger.commit(release_id, tables, metadata, buckets=buckets).number

    def published(self) -> dict[int, datetime]:
        return {entry.number: entry.committed_at for entry in self.ledger.entries()}

    def origins(self) -> dict[int, dict]:
        """Return the provenance metadata published with each release, keyed by ID."""
        return {entry.number: entry.note["origin"] for entry in self.ledger.entries()}

    def load(self, release_id: int | None = None) -> Release:
        entry = self._entry(release_id)
        models = {
            name: TextModel(
                FeatureSpec.from_settings(model_metadata["features"]),
                entry.table(f"{name}_terms"),
                tuple(model_metadata["bias"]),
                n_buckets=entry.buckets.count if entry.buckets else 0,
            )
            for name, model_metadata in entry.note["models"].items()
        }
        return Release(
            entry.number, Cleaner.from_settings(entry.note["cleaning"]), models
        )

    def reports(self, release_id: int | None = None) -> dict[str, DataFrame]:
        """Return the report tables published with a release."""
        entry = self._entry(release_id)
        report_names = [
            name for name in entry.table_names if not name.endswith("_terms")
        ]
        return {name: entry.table(name) for name in report_names}

    def _buckets_for(self, models: Collection[TextModel]) -> BucketSpec | None:
        if not models or can_broadcast(models):
            return None
        n_partitions = int(self.ledger.spark.conf.get("spark.sql.shuffle.partitions"))
        n_bytes = sum(model.extent.n_bytes for model in models)
        return BucketSpec(
            "term", max(n_partitions, n_bytes // _BUCKET_BYTES + 1), "term"
        )

    def _entry(self, release_id: int | None) -> Entry:
        entries = {entry.number: entry for entry in self.ledger.entries()}
        return self._choose(entries, release_id, self.ledger.root)
