"""Sentiment classification on Spark: cleaning, features, training, scoring and explanations."""

import sys

from pyspark import cloudpickle

from moodmill.errors import MoodmillError, NoReleaseError, TrainingError
from moodmill.jobs.score import score_table, verdicts
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.features import NGRAM, TFIDF, FeatureSpec, Featurizer
from moodmill.session import build_session
from moodmill.sources.releases import Release, ReleaseStore
from moodmill.sources.tables import Tables
from moodmill.training.descent import Descent, ParallelDescent
from moodmill.training.fitting import Recipe
from moodmill.training.lbfgs import Lbfgs

__all__ = [
    "NGRAM",
    "TFIDF",
    "Cleaner",
    "Descent",
    "FeatureSpec",
    "Featurizer",
    "Lbfgs",
    "MoodmillError",
    "NoReleaseError",
    "ParallelDescent",
    "Recipe",
    "Release",
    "ReleaseStore",
    "Tables",
    "TrainingError",
    "build_session",
    "score_table",
    "verdicts",
]

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
