"""Fit featurizers and train text classification models on documents."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Generic, NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from moodmill.frames import run_concurrently, create_small_df, union_all
from moodmill.functions.labels import N_CLASSES, unpack_class_columns
from moodmill.operators.features import MODEL_SPECS, FeatureSpec, Featurizer
from moodmill.operators.ranking import with_row_number
from moodmill.operators.scoring import TextModel
from moodmill.training.fitting import Recipe, TrainingTask, fit_model, fit_models
from moodmill.training.kernels import BIAS
from moodmill.training.problem import Epoch, Fit
from moodmill.training.weights import ArrayWeights, Weights
from moodmill.workspace import Scratch

K = TypeVar("K")

# Sentinel for the bias when weights are listed by term. Text cleaning can never produce it.
BIAS_TERM = "<bias>"


class Candidate(NamedTuple):
    """A model to train on `docs`, a DataFrame of (doc_id, label, bag)."""

    featurizer: Featurizer
    docs: DataFrame
    recipe: Recipe = Recipe()
    on_epoch: Callable[[Fit], None] = lambda fit: None


@dataclass(frozen=True)
class TrainingResult(Generic[K]):
    """Trained models and their loss histories, indexed by candidate key."""

    models: dict[K, TextModel]
    histories: dict[K, tuple[Epoch, ...]]

    def __or__(self, other: "Trained[K]") -> "Trained[K]":
        return TrainingResult(
            self.models | other.models, self.histories | other.histories
        )

    def loss_rows(self) -> list[tuple]:
        """Flatten all loss histories into (key, epoch, loss, lr) rows."""
        return [
            (key, *epoch)
            for key, history in self.histories.items()
            for epoch in history
        ]


def fit_featurizers(
    docs: DataFrame,
    specs: Mapping[str, FeatureSpec] = MODEL_SPECS,
    *,
    numbered: bool = False,
) -> dict[str, Featurizer]:
    """Fit a featurizer per spec. Specs with the same n-gram orders and `min_freq` share a fit."""
    unique_specs = {(spec.orders, spec.min_freq): spec for spec in specs.values()}
    fitted = run_concurrently(
        docs.sparkSession,
        lambda spec: Featurizer.fit(docs, spec, numbered=numbered),
        unique_specs,
    )
    return {
        name: replace(fitted[spec.orders, spec.min_freq], spec=spec)
        for name, spec in specs.items()
    }


def train_candidates(
    candidates: Mapping[K, Candidate], n_classes: int = N_CLASSES
) -> TrainingResult[K]:
    """Train all candidates in lockstep. Those differing only in recipe share a feature matrix."""
    sources = {
        (candidate.featurizer, candidate.docs): candidate
        for candidate in candidates.values()
    }
    spark = next(iter(candidates.values())).docs.sparkSession
    matrices = run_concurrently(
        spark,
        lambda candidate: _build_feature_matrix(candidate.featurizer, candidate.docs),
        sources,
    )
    with Scratch(spark, "matrices") as scratch:
        # Each join shuffles every n-gram, so materialize it once and free its files before the next.
        for source, candidate in sources.items():
            if not candidate.featurizer.fits_in_tasks():
                matrices[source] = scratch.table(matrices[source])
        tasks = {
            key: TrainingTask(
                matrices[candidate.featurizer, candidate.docs],
                candidate.recipe,
                on_epoch=candidate.on_epoch,
            )
            for key, candidate in candidates.items()
        }
        fits = fit_models(tasks, n_classes)
    return TrainingResult(
        {
            key: with_weights(candidates[key].featurizer, fit.weights)
            for key, fit in fits.items()
        },
        {key: fit.history for key, fit in fits.items()},
    )


def train_models(
    featurizers: Mapping[str, Featurizer],
    docs: DataFrame,
    recipe: Recipe = Recipe(),
    n_classes: int = N_CLASSES,
) -> TrainingResult[str]:
    """Train one model per feature set, all on the same documents with the same recipe."""
    candidates = {
        name: Candidate(featurizer, docs, recipe)
        for name, featurizer in featurizers.items()
    }
    return train_candidates(candidates, n_classes)


def fine_tune(model: TextModel, docs: DataFrame, recipe: Recipe) -> TextModel:
    """Fine-tune an existing model on labelled documents, keeping the vocabulary and IDF frozen."""
    featurizer, initial_weights_df = split_model(model)
    fit = fit_model(
        TrainingTask(
            _build_feature_matrix(featurizer, docs), recipe, initial_weights_df
        ),
        len(model.bias),
    )
    return with_weights(featurizer, fit.weights)


def split_model(model: TextModel) -> tuple[Featurizer, DataFrame]:
    """Split a model into its featurizer and an (idx, weights) DataFrame to warm-start training."""
    vocabulary_df = model.vocabulary.withColumnRenamed("idx", "given_idx")
    terms_df = with_row_number(vocabulary_df, ["given_idx", "term"], "idx").drop(
        "given_idx"
    )
    weights_df = terms_df.select("idx", "weights")
    bias_df = create_small_df(
        terms_df.sparkSession, [(BIAS, model.bias)], weights_df.schema.toDDL()
    )
    return Featurizer(model.spec, terms_df.drop("weights")), weights_df.union(bias_df)


def with_weights(featurizer: Featurizer, weights: Weights) -> TextModel:
    """Build a model, reversing `split_model`. Terms unseen in training get zero weights."""
    bias = weights.bias()
    terms_df = featurizer.vocabulary.drop("weights")
    weights_expr = f"coalesce(weights, array_repeat(0D, {len(bias)})) AS weights"
    # Use a sort-merge join: a broadcast join would refetch all weights whenever the model is read.
    joined_df = terms_df.join(weights.frame().hint("merge"), "idx", "left")
    vocabulary_df = joined_df.selectExpr(*terms_df.columns, weights_expr)
    extent = featurizer.extent.with_array(len(bias))
    terms_loader = (
        partial(_build_term_table, featurizer, weights)
        if isinstance(weights, ArrayWeights)
        else None
    )
    return TextModel(
        featurizer.spec,
        vocabulary_df,
        bias,
        known_extent=extent,
        known_terms=terms_loader,
    )


def _build_term_table(featurizer: Featurizer, weights: ArrayWeights) -> pa.Table:
    """Build a model's term table from the vocabulary and weights already in memory."""
    terms = featurizer.numbered_terms.value.rows
    values = weights.rows(terms["idx"].to_numpy())
    for label, column in enumerate(values.T):
        terms = terms.append_column(f"w_{label}", [column])
    return terms.drop_columns("idx")


def list_term_weights(model: TextModel, *extra_cols: str) -> DataFrame:
    """Return a three-class model as (term, w_negative, w_neutral, w_positive), including the bias.

    Vocabulary columns named in `extra_cols` follow ``term`` and are null in the bias row.
    """
    spark = model.vocabulary.sparkSession
    bias_df = create_small_df(
        spark, [(BIAS_TERM, model.bias)], "term string, weights array<double>"
    )
    weights_df = union_all(
        [model.vocabulary.select("term", *extra_cols, "weights"), bias_df]
    )
    return weights_df.select("term", *extra_cols, *unpack_class_columns("weights", "w"))


def _build_feature_matrix(featurizer: Featurizer, docs: DataFrame) -> DataFrame:
    return featurizer.vectors(docs.select("doc_id", "label", "bag"))
