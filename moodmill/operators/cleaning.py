"""Text cleaning: the single code path from raw text to the terms that all features use."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from moodmill.frames import repartition_if_small
from moodmill.functions.grams import ngram_bag
from moodmill.functions.text import (
    drop_words,
    is_one_of,
    stem_word,
    stemmed_terms,
    tokens,
)

# Negations and intensifiers. They flip or scale sentiment, so they must not be used as stop words.
PROTECTED_WORDS = tuple("""not no nor never nothing nobody nowhere neither
    very too so more most less least quite rather really truly just only""".split())


@dataclass(frozen=True)
class Cleaner:
    """Normalises and tokenises text, removes stop words and stems the remaining tokens."""

    stop_words: frozenset[str] = frozenset()
    stem: bool = True

    @classmethod
    def from_stop_list(
        cls, words: Iterable[str], protected: Iterable[str] = PROTECTED_WORDS
    ) -> Self:
        """Create a cleaner that removes `words` by exact match, except the `protected` ones."""
        return cls(frozenset(words) - frozenset(protected))

    @classmethod
    def english(cls) -> Self:
        """Create a cleaner from Spark's English stop words, also keeping the negation 'cannot'."""
        words = StopWordsRemover.loadDefaultStopWords("english")
        return cls.from_stop_list(words, (*PROTECTED_WORDS, "cannot"))

    @classmethod
    def from_settings(cls, settings: dict) -> Self:
        return cls(frozenset(settings["stop_words"]), settings["stem"])

    def settings(self) -> dict:
        """Return the settings to save with a model so that inference cleans text as in training."""
        return {"stop_words": sorted(self.stop_words), "stem": self.stem}

    def terms(self, text: Column | str) -> Column:
        """Return the terms of a text in order, including duplicates. Null text yields no terms."""
        if self.stem:
            return stemmed_terms(text, self.stop_words)
        return drop_words(tokens(text), self.stop_words)

    def clean(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``terms``."""
        return (
            repartition_if_small(texts, "doc_id")
            .withColumn("terms", self.terms("text"))
            .drop("text")
        )

    def count(self, texts: DataFrame, orders: Sequence[int]) -> DataFrame:
        """Replace the ``text`` column with ``bag``, its n-gram counts for the given orders."""
        bag = ngram_bag(self.terms("text"), orders)
        return repartition_if_small(texts, "doc_id").withColumn("bag", bag).drop("text")


def token_rows(texts: DataFrame) -> DataFrame:
    """Return one row (doc_id, pos, token) per token, before stop word removal and stemming."""
    exploded = posexplode(tokens("text")).alias("pos", "token")
    return repartition_if_small(texts, "doc_id").select("doc_id", exploded)


def build_stem_table(texts: DataFrame) -> DataFrame:
    """Return each distinct token with its stem and count, aggregating first to stem it once."""
    counts = token_rows(texts).groupBy("token").agg(F.count("*").alias("n_occurrences"))
    return counts.select("token", stem_word("token").alias("stem"), "n_occurrences")


def count_removed_stop_words(texts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return (word, n_removed) for each stop word that occurs in the texts."""
    removed = token_rows(texts).filter(is_one_of(col("token"), cleaner.stop_words))
    return removed.groupBy(col("token").alias("word")).agg(
        F.count("*").alias("n_removed")
    )
