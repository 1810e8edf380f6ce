"""Persist a fitted vocabulary without a model, so later jobs featurize texts consistently."""

from pyspark.sql import SparkSession

from moodmill.errors import MoodmillError
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.features import FeatureSpec, Featurizer
from moodmill.sources.ledger import Ledger


def save_featurizer(folder: str, cleaner: Cleaner, featurizer: Featurizer) -> None:
    """Save a featurizer and the cleaner settings used to fit it as a new version in `folder`."""
    ledger = Ledger(featurizer.vocabulary.sparkSession, folder)
    metadata = {"cleaning": cleaner.settings(), "features": featurizer.spec.settings()}
    ledger.commit(ledger.next_number(), {"vocabulary": featurizer.vocabulary}, metadata)


def load_featurizer(spark: SparkSession, folder: str) -> tuple[Cleaner, Featurizer]:
    """Load the latest cleaner and featurizer committed to `folder` by `save_featurizer`."""
    entry = Ledger(spark, folder).latest()
    if entry is None:
        raise MoodmillError(f"{folder} holds no fitted vocabulary.")
    spec = FeatureSpec.from_settings(entry.note["features"])
    cleaner = Cleaner.from_settings(entry.note["cleaning"])
    return cleaner, Featurizer(spec, entry.table("vocabulary"))
