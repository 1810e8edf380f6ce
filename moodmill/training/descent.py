"""Gradient descent on a fixed schedule of epochs and learning rates."""

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql.functions import col, expr

from moodmill.operators.metrics import PROBABILITY_FLOOR
from moodmill.operators.sampling import BATCH_SIZE, SEED, with_batches
from moodmill.training.blocks import Blocks, LossRequest
from moodmill.training.kernels import LocalEpoch, curvature_bounds
from moodmill.training.problem import Fit, Problem, Run
from moodmill.training.weights import Weights
from moodmill.workspace import checkpoint

# A small matrix is shuffled for several epochs at once, up to this many rows in total.
_ROWS_PER_SHUFFLE = 2_000_000
# Maximum number of mini-batches cached at a time.
_BATCHES_AT_ONCE = 10_000
# Maximum factor by which momentum amplifies an update over the epochs.
_MAX_REPEATS = 3
# Avoids 0/0 in the step multiplier of an unregularized weight whose feature values are all zero.
_MIN_PULL = 1e-12


def descend(
    weights: Weights, gradient: Weights, rate: float, penalty: float
) -> Weights:
    """Take one gradient descent step, then apply weight decay to all feature weights."""
    return _apply_weight_decay(
        weights.plus((-rate, gradient)), 1 - rate * penalty
    ).settled()


@dataclass(frozen=True)
class Descent:
    """Gradient descent whose learning rate is multiplied by `decay` after each epoch.

    Every update is a Spark job, so an epoch is one full-batch update unless `batch_size` enables
    shuffled mini-batches. The epoch loss combines each batch's cross-entropy before its update
    with the L2 penalty after the last update.
    """

    epochs: int = 20
    rate: float = 0.3
    decay: float = 0.98
    batch_size: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.epochs < 1 or not 0 < self.rate < math.inf:
            raise ValueError(
                "The number of epochs and the learning rate must be positive."
            )
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError(f"The batch size must be positive, not {self.batch_size}.")

    def n_passes(self, n_rows: int) -> int:
        """Estimate the number of gradient evaluations in a full run."""
        return self.epochs * self._n_batches(n_rows)

    def run(self, problem: Problem, fit: Fit) -> Run[Fit]:
        """Resume training from `fit` until its history has `epochs` entries."""
        n_rows = sum(problem.blocks.class_sizes(problem.part))
        n_batches = self._n_batches(n_rows)
        epochs = range(len(fit.history) + 1, self.epochs + 1)
        with closing(self._batches(problem, epochs, n_batches)) as batches:
            for _ in epochs:
                rate = fit.history[-1].lr if fit.history else self.rate
                weights, loss = fit.weights, 0.0
                for blocks, part in islice(batches, n_batches):
                    request = LossRequest(
                        blocks, part, weights, problem.class_weights, PROBABILITY_FLOOR
                    )
                    batch_loss, gradient = yield request
                    loss += batch_loss * sum(blocks.class_sizes(part)) / n_rows
                    weights = descend(weights, gradient, rate, problem.penalty)
                fit = fit.after(
                    weights, loss + problem.penalty_value(weights), rate * self.decay
                )
                problem.on_epoch(fit)
        return fit

    def _n_batches(self, n_rows: int) -> int:
        return math.ceil(n_rows / (self.batch_size or n_rows or 1))

    def _batches(
        self, problem: Problem, epochs: range, n_batches: int
    ) -> Iterator[tuple[Blocks, int]]:
        """Yield a (blocks, part) pair for each batch of each epoch, in order."""
        if n_batches == 1:
            yield from ((problem.blocks, problem.part) for _ in epochs)
            return
        train_df = checkpoint(problem.rows)
        for epoch_range in _runs(
            epochs, max(_ROWS_PER_SHUFFLE // (n_batches * self.batch_size), 1)
        ):
            shuffled_df = with_batches(
                train_df, epoch_range, self.batch_size, self.seed
            )
            shuffled_df = shuffled_df.withColumn(
                "part", expr(f"epoch * {n_batches}L + batch_no")
            )
            chunks = _runs(
                range(epoch_range.start * n_batches, epoch_range.stop * n_batches),
                _BATCHES_AT_ONCE,
            )
            if len(chunks) > 1:
                shuffled_df = checkpoint(shuffled_df)
            for parts in chunks:
                chunk_df = shuffled_df.filter(col("part").between(parts[0], parts[-1]))
                with Blocks(chunk_df, problem.blocks.n_classes) as blocks:
                    yield from ((blocks, part) for part in parts)


@dataclass(frozen=True)
class ParallelDescent(Descent):
    """Mini-batch SGD with model averaging, which runs each epoch as a single Spark job.

    Rows are hash-partitioned by id into blocks of one to two times `block_rows`. Each block trains
    on its own shuffled mini-batches, starting from the shared weights, and the results are
    averaged. With a single block this is plain mini-batch SGD.

    Averaging makes no more progress than one block does, and scales the update of a term that
    occurs in only one of B blocks by 1/B. Two corrections compensate. Block momentum (Chen and Huo,
    2016) carries over part of the previous epoch's update, recovering the progress of up to three
    blocks. Beyond that, each weight's update is scaled to match processing the blocks sequentially:
    updates are summed for a rare term, and averaged for a weight that converges within every block.
    """

    batch_size: int = BATCH_SIZE
    block_rows: int = 8192

    def n_passes(self, n_rows: int) -> int:
        return self.epochs

    def run(self, problem: Problem, fit: Fit) -> Run[Fit]:
        """Resume from `fit`, with momentum reset, until its history has `epochs` entries."""
        blocks, part = problem.blocks, problem.part
        n_blocks = max(sum(blocks.class_sizes(part)) // self.block_rows, 1)
        n_steps = math.ceil(blocks.most_rows(part) / self.batch_size)
        momentum_gain = min(n_blocks, _MAX_REPEATS)
        momentum = 1 - 1 / momentum_gain
        prev_weights = fit.weights
        curvatures = None
        if n_blocks > momentum_gain:
            _, curvatures = yield LossRequest(
                blocks,
                part,
                fit.weights,
                problem.class_weights,
                statistic=curvature_bounds,
            )
        for epoch in range(len(fit.history) + 1, self.epochs + 1):
            rate = fit.history[-1].lr if fit.history else self.rate
            lookahead = fit.weights.plus(
                (momentum, fit.weights), (-momentum, prev_weights)
            )
            local_epoch = LocalEpoch(n_steps, rate, problem.penalty, (self.seed, epoch))
            loss, mean_update = yield LossRequest(
                blocks,
                part,
                lookahead,
                problem.class_weights,
                PROBABILITY_FLOOR,
                sweep=local_epoch,
            )
            decayed = _apply_weight_decay(
                lookahead, np.float_power(1 - rate * problem.penalty, n_steps)
            )
            updated = decayed.plus((1.0, mean_update))
            if curvatures is not None:
                multipliers = _step_multipliers(
                    curvatures, local_epoch, n_blocks / momentum_gain
                )
                updated = lookahead.plus(
                    (1.0, updated.plus((-1.0, lookahead)).times(multipliers))
                )
            prev_weights = fit.weights
            weights = updated.settled()
            fit = fit.after(
                weights, loss + problem.penalty_value(weights), rate * self.decay
            )
            problem.on_epoch(fit)
        return fit


def _step_multipliers(
    curvatures: Weights, sweep: LocalEpoch, n_blocks: float
) -> Weights:
    """Return per-weight factors that scale one block's update to `n_blocks` sequential updates.

    Each block covers the same fraction of the remaining distance to the weight's optimum, so this
    is a geometric sum. Overestimated curvatures can make it too small, but never too large.
    """

    def compute_multiplier(curvature: np.ndarray) -> np.ndarray:
        convergence_rate = np.maximum(sweep.n_steps * sweep.rate * curvature, _MIN_PULL)
        return np.expm1(-n_blocks * convergence_rate) / np.expm1(-convergence_rate)

    return curvatures.map(
        lambda curvature: compute_multiplier(curvature + sweep.penalty),
        compute_multiplier,
    )


def _apply_weight_decay(weights: Weights, factor: float) -> Weights:
    return weights.map(lambda weight: weight * factor, lambda bias: bias)


def _runs(numbers: range, chunk_size: int) -> list[range]:
    return [
        numbers[start : start + chunk_size]
        for start in range(0, len(numbers), chunk_size)
    ]
