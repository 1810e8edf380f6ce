"""Input and output types for solvers.

The loss is the mean class-weighted cross-entropy plus penalty / 2 times the sum of the squared
feature weights; biases are not regularized.

A solver runs as a generator. It yields a `LossRequest` whenever it needs a pass over the data and
receives a `LossEvaluation`, which lets `fitting.fit_models` share one pass across many models.
"""

import math
from collections.abc import Callable, Generator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame

from moodmill.errors import TrainingError
from moodmill.training.blocks import Blocks, LossRequest
from moodmill.training.weights import LossEvaluation, MeasuredEvaluation, Weights

Result = TypeVar("Result")
Run = Generator[LossRequest, LossEvaluation | MeasuredEvaluation, Result]

EPOCH_SCHEMA = "epoch int, loss double, lr double"


class Epoch(NamedTuple):
    """One entry in the loss history. `lr` is the next epoch's learning rate, if applicable."""

    epoch: int
    loss: float
    lr: float | None = None


@dataclass(frozen=True, eq=False)
class Fit:
    """Model weights and their training loss history."""

    weights: Weights
    history: tuple[Epoch, ...] = ()

    def after(self, weights: Weights, loss: float, lr: float | None = None) -> "Fit":
        """Return a new `Fit` with the given weights and one epoch appended to the history."""
        if not math.isfinite(loss):
            raise TrainingError(
                "The loss is not finite: the rate or a feature is too large."
            )
        return Fit(weights, (*self.history, Epoch(len(self.history) + 1, loss, lr)))


@dataclass(frozen=True, eq=False)
class Problem:
    """One model's objective. `rows` is the (doc_id, label, cells) data for `part` of `blocks`."""

    rows: DataFrame
    blocks: Blocks
    part: int
    class_weights: np.ndarray
    penalty: float
    on_epoch: Callable[[Fit], None]

    def penalty_gradient(self, weights: Weights) -> Weights:
        return weights.map(partial(np.multiply, self.penalty), np.zeros_like)

    def penalty_value(self, weights: Weights) -> float:
        return (
            float(weights.dots([weights], [self.penalty_gradient(weights)])[0, 0]) / 2
        )
