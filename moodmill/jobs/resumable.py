"""Gradient descent with a checkpoint after every epoch, so an interrupted run can resume."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from moodmill.errors import TrainingError
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.features import MODEL_SPECS, FeatureSpec, Featurizer
from moodmill.sources.ledger import Ledger
from moodmill.sources.releases import Release, ReleaseStore
from moodmill.training.descent import Descent
from moodmill.training.fitting import Recipe, TrainingTask, fit_model
from moodmill.training.problem import Epoch, Fit
from moodmill.training.text import with_weights
from moodmill.workspace import checkpoint

# The ledger entry before the first epoch, which holds the settings and the feature matrix.
_SETUP = 0


class ResumableTraining:
    """Stores one model's full training state in a folder, so `run` needs no other input."""

    def __init__(self, spark: SparkSession, folder: str):
        self._epochs = Ledger(spark, f"{folder}/epochs")
        self._result = ReleaseStore(spark, f"{folder}/releases")

    def prepare(
        self,
        texts: DataFrame,
        cleaner: Cleaner,
        model_name: str = "tfidf",
        recipe: Recipe = Recipe(Descent()),
    ) -> None:
        """Featurise (doc_id, text, label) and store the run's settings, unless already prepared."""
        if not isinstance(recipe.solver, Descent):
            raise ValueError("Only gradient descent can be resumed epoch by epoch.")
        if self._epochs.get(_SETUP) is not None:
            return
        spec = MODEL_SPECS[model_name]
        docs = checkpoint(
            cleaner.count(texts.select("doc_id", "text", "label"), spec.orders)
        )
        featurizer = Featurizer.fit(docs, spec, numbered=True)
        settings = {
            "model": model_name,
            "cleaning": cleaner.settings(),
            "features": featurizer.spec.settings(),
            "recipe": asdict(recipe),
        }
        tables = {
            "vocabulary": featurizer.vocabulary,
            "matrix": featurizer.vectors(docs),
        }
        self._epochs.commit(_SETUP, tables, settings)

    def history(self) -> tuple[Epoch, ...]:
        """Return the loss history of all committed epochs."""
        latest = self._epochs.latest()
        return (
            tuple(Epoch(**record) for record in latest.note.get("history", ()))
            if latest
            else ()
        )

    def run(self, stop_after: int | None = None) -> None:
        """Resume training from the latest checkpoint, stopping after epoch `stop_after` if given.

        The model is published once all planned epochs are complete.
        """
        setup = self._epochs.get(_SETUP)
        if setup is None:
            raise TrainingError(
                f"No training has been prepared in {self._epochs.root}."
            )
        if self._result.published():
            return
        saved_solver = Descent(**setup.note["recipe"]["solver"])
        solver = replace(
            saved_solver,
            epochs=min(saved_solver.epochs, stop_after or saved_solver.epochs),
        )
        recipe = Recipe(**setup.note["recipe"] | {"solver": solver})
        history = self.history()
        initial_weights = self._epochs.latest().table("weights") if history else None
        fit = fit_model(
            TrainingTask(
                setup.table("matrix"),
                recipe,
                initial_weights,
                history,
                on_epoch=self._save,
            )
        )
        if len(fit.history) == saved_solver.epochs:
            spec = FeatureSpec.from_settings(setup.note["features"])
            model = with_weights(
                Featurizer(spec, setup.table("vocabulary")), fit.weights
            )
            cleaner = Cleaner.from_settings(setup.note["cleaning"])
            self._result.publish(cleaner, {setup.note["model"]: model})

    def result(self) -> Release:
        """Load the trained model with its vocabulary and IDF weights."""
        return self._result.load()

    def _save(self, fit: Fit) -> None:
        note = {"history": [epoch._asdict() for epoch in fit.history]}
        self._epochs.commit(
            fit.history[-1].epoch, {"weights": fit.weights.frame()}, note
        )
