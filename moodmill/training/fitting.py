"""Fit softmax regression models to sparse matrices, sharing each data pass across models."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import cache, partial
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame

from moodmill.frames import union_with_key
from moodmill.functions.labels import N_CLASSES
from moodmill.operators.metrics import balanced_weights
from moodmill.operators.sampling import SEED
from moodmill.training.blocks import Blocks
from moodmill.training.descent import Descent, ParallelDescent
from moodmill.training.lbfgs import Lbfgs
from moodmill.training.problem import Epoch, Fit, Problem, Run
from moodmill.training.weights import load_weights

K = TypeVar("K")

# L2 penalties for the sentiment models and for user-supplied matrices, respectively.
TEXT_PENALTY = 0.0005
MATRIX_PENALTY = 0.001


@dataclass(frozen=True)
class Recipe:
    """The solver and hyperparameters used to train a model.

    `balanced` weights each class by its inverse frequency. Weights are initialized to zero, or to
    seeded Gaussian noise with standard deviation `noise`; the loss is convex, so the minimum is
    the same either way.
    """

    solver: Descent | Lbfgs = Lbfgs()
    penalty: float = TEXT_PENALTY
    balanced: bool = True
    noise: float = 0.0


@dataclass(frozen=True, eq=False)
class TrainingTask:
    """One model to fit to `rows` of (doc_id, label, cells).

    To warm-start from an earlier run, pass its `history` and its weights as a `start` table
    (idx, weights) covering the bias and every feature in `rows`. `on_epoch` is called with the
    result of each epoch.
    """

    rows: DataFrame
    recipe: Recipe = Recipe()
    start: DataFrame | None = None
    history: tuple[Epoch, ...] = ()
    on_epoch: Callable[[Fit], None] = field(default=lambda fit: None)


def fit_model(task: TrainingTask, n_classes: int = N_CLASSES) -> Fit:
    """Fit a single model. Rows with a label outside 0 to `n_classes` - 1 are filtered out."""
    return fit_models({0: task}, n_classes)[0]


def fit_models(
    tasks: Mapping[K, TrainingTask], n_classes: int = N_CLASSES
) -> dict[K, Fit]:
    """Fit independent models in lockstep. Tasks with the same `rows` object share a cached copy."""
    matrices = list(dict.fromkeys(task.rows for task in tasks.values()))
    part_by_key = {key: matrices.index(task.rows) for key, task in tasks.items()}
    label_filter = f"label BETWEEN 0 AND {n_classes - 1}"
    part_dfs = [
        df.filter(label_filter).select("doc_id", "label", "cells") for df in matrices
    ]
    solvers = (task.recipe.solver for task in tasks.values())
    block_rows = {
        solver.block_rows for solver in solvers if isinstance(solver, ParallelDescent)
    }
    if len(block_rows) > 1:
        raise ValueError("Models that are trained together must agree on block_rows.")
    combined_df = union_with_key(dict(enumerate(part_dfs)), "part")
    with Blocks(combined_df, n_classes, *block_rows) as blocks, ExitStack() as stack:
        get_initial_weights = cache(partial(_init_weights, blocks))
        weight_dfs = [
            (
                get_initial_weights(part_by_key[key], task.recipe.noise)
                if task.start is None
                else task.start
            )
            for key, task in tasks.items()
        ]
        n_passes = max(
            task.recipe.solver.n_passes(sum(blocks.class_sizes(part_by_key[key])))
            for key, task in tasks.items()
        )
        initial_weights = load_weights(weight_dfs, n_classes, n_passes)
        runs = {}
        for (key, task), weights in zip(tasks.items(), initial_weights, strict=True):
            problem = _build_problem(
                task, part_dfs[part_by_key[key]], blocks, part_by_key[key]
            )
            run = task.recipe.solver.run(problem, Fit(weights, task.history))
            runs[key] = stack.enter_context(closing(run))
        return _run_in_lockstep(runs)


def _build_problem(
    task: TrainingTask, train_df: DataFrame, blocks: Blocks, part: int
) -> Problem:
    sizes = blocks.class_sizes(part)
    class_weights = (
        balanced_weights(sizes) if task.recipe.balanced else np.ones(len(sizes))
    )
    return Problem(
        train_df, blocks, part, class_weights, task.recipe.penalty, task.on_epoch
    )


def _init_weights(blocks: Blocks, part: int, noise: float) -> DataFrame:
    if not noise:
        return blocks.zeros(part)
    # Apply the Box-Muller transform to two hashes so the noise is independent of partitioning.
    radius, angle = (
        f"((xxhash64({SEED}, idx, label, {draw}) >>> 11) + 1) / {2**53}D"
        for draw in (0, 1)
    )
    normal_expr = f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})"
    weights_expr = (
        f"transform(weights, (zero, label) -> {noise}D * {normal_expr}) AS weights"
    )
    return blocks.zeros(part).selectExpr("idx", weights_expr)


def _run_in_lockstep(runs: Mapping[K, Run[Fit]]) -> dict[K, Fit]:
    """Advance all solvers together, batching loss requests for the same blocks into one pass."""
    fits = {}
    results = dict.fromkeys(runs)
    while results:
        requests_by_blocks = defaultdict(dict)
        for key, result in results.items():
            try:
                request = runs[key].send(result)
            except StopIteration as stop:
                fits[key] = stop.value
            else:
                requests_by_blocks[request.blocks][key] = request
        results = {}
        for blocks, requests in requests_by_blocks.items():
            results.update(
                zip(requests, blocks.answer(list(requests.values())), strict=True)
            )
    return {key: fits[key] for key in runs}
