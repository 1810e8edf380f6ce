"""L-BFGS solver for minimizing the training loss (Nocedal, 1980).

MLlib's logistic regression reaches the same minimum, but trains one model at a time and requires
it to fit in one process. It also scales features by standard deviation alone, which works poorly
for rare words under regularization. Each pass scans the full corpus, so passes dominate the cost.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from moodmill.errors import TrainingError
from moodmill.training import kernels
from moodmill.training.blocks import LossRequest
from moodmill.training.problem import Fit, Problem, Run
from moodmill.training.weights import Weights

# Armijo condition: the fraction of the predicted decrease a step must achieve to be accepted.
_SUFFICIENT_DECREASE = 1e-4
# Keeps the scale of an unregularized feature finite when all its values are zero.
_MIN_CURVATURE = 1e-12
# Estimate used for planning, since the actual number of passes is not known in advance.
_TYPICAL_PASSES = 20


@dataclass(frozen=True)
class Lbfgs:
    """Minimizes the loss to within roughly `tolerance`, typically in about 12 passes for text."""

    tolerance: float = 1e-7
    memory: int = 16
    max_passes: int = 1000

    def n_passes(self, n_rows: int) -> int:
        """Estimate the number of gradient evaluations in a full run."""
        return min(self.max_passes, _TYPICAL_PASSES)

    def run(self, problem: Problem, fit: Fit) -> Run[Fit]:
        """Resume training from `fit`, appending a history entry for each accepted step."""
        scale = yield from _scale(problem, fit.weights)
        evaluate = partial(
            self._visit, problem, scale, scale.map(np.reciprocal, np.reciprocal)
        )
        point = yield from evaluate(fit.weights, None)
        direction, slope, gap = point.direction()
        step_size = 1.0
        for _ in range(self.max_passes):
            if gap <= self.tolerance:
                return fit
            trial = yield from evaluate(
                point.weights.plus((step_size, direction.times(scale))), point
            )
            if trial.loss <= point.loss + _SUFFICIENT_DECREASE * step_size * slope:
                fit = fit.after(trial.weights, trial.loss)
                point = trial
                problem.on_epoch(fit)
                direction, slope, gap = point.direction()
                step_size = 1.0
            else:
                step_size *= _backtracking_factor(
                    promised=step_size * slope, achieved=trial.loss - point.loss
                )
        raise TrainingError(f"L-BFGS did not converge in {self.max_passes} passes.")

    def _visit(
        self,
        problem: Problem,
        scale: Weights,
        inverse_scale: Weights,
        weights: Weights,
        previous: "_Point | None",
    ) -> Run["_Point"]:
        """Compute the solver state after a step from `previous` to `weights`, in a single pass.

        Most steps are accepted, so the next step's dot products are requested along with the loss.
        """
        recent = slice(1, max(2 * self.memory - 1, 1))
        history = previous.basis[recent] if previous else []

        def build_new_vectors(weights: Weights, gradient: Weights) -> list[Weights]:
            gradient = gradient.plus((1.0, problem.penalty_gradient(weights))).times(
                scale
            )
            if previous is None:
                return [gradient]
            # Subtract materialized weights so the step does not retain earlier steps' lineage.
            step = weights.plus((-1.0, previous.weights)).times(inverse_scale)
            return [gradient, step, gradient.plus((-1.0, previous.basis[0]))]

        def build_factors(
            weights: Weights, gradient: Weights
        ) -> tuple[list[Weights], list[Weights]]:
            new_vectors = build_new_vectors(weights, gradient)
            return [*new_vectors, weights], [
                *new_vectors,
                *history,
                problem.penalty_gradient(weights),
            ]

        evaluation = yield LossRequest(
            problem.blocks,
            problem.part,
            weights,
            problem.class_weights,
            factors=build_factors,
        )
        gram = evaluation.dots[:-1, :-1]
        penalty = float(evaluation.dots[-1, -1]) / 2
        if previous:
            gram = np.block(
                [[gram], [gram[:, len(gram) :].T, previous.gram[recent, recent]]]
            )
        basis = [*build_new_vectors(evaluation.weights, evaluation.gradient), *history]
        return _Point(evaluation.weights, evaluation.loss + penalty, basis, gram)


def _scale(problem: Problem, weights: Weights) -> Run[Weights]:
    """Compute the diagonal preconditioner, 1 / sqrt(curvature), at uniform class probabilities.

    The solver optimizes weights divided by this, so rare and frequent words have comparable scales.
    """
    _, squares = yield LossRequest(
        problem.blocks,
        problem.part,
        weights,
        problem.class_weights,
        statistic=kernels.squares,
    )
    n_classes = problem.blocks.n_classes
    penalty = problem.penalty
    return squares.map(
        lambda square: (square / n_classes + penalty + _MIN_CURVATURE) ** -0.5,
        lambda square: (square / n_classes + _MIN_CURVATURE) ** -0.5,
    )


def _scale_weights(weights: Weights, factor: float) -> Weights:
    return weights.map(lambda weight: weight * factor, lambda bias: bias * factor)


def _backtracking_factor(promised: float, achieved: float) -> float:
    """Return the step size multiplier after a rejected step, using quadratic interpolation."""
    return max(0.02, promised / (2 * (promised - achieved)))


class _Point(NamedTuple):
    """Solver state at one iterate: the weights, regularized loss and L-BFGS history.

    `basis` holds the gradient followed by recent (step, gradient change) pairs, newest first, all
    in preconditioned coordinates. The search direction is a linear combination of these, so the
    two-loop recursion needs only their dot products, the `gram` matrix (Chen et al.,
    "Large-scale L-BFGS using MapReduce", 2014).
    """

    weights: Weights
    loss: float
    basis: list[Weights]
    gram: np.ndarray

    def direction(self) -> tuple[Weights, float, float]:
        """Return the search direction, directional derivative and estimated optimality gap."""
        basis, gram = self.basis, self.gram
        pairs = [(s, s + 1) for s in range(len(basis) - 2, 0, -2) if gram[s, s + 1] > 0]
        coeffs = np.zeros(len(basis))
        coeffs[0] = -1.0
        alphas = {}
        for s, y in reversed(pairs):
            alphas[s] = gram[s] @ coeffs / gram[s, y]
            coeffs[y] -= alphas[s]
        if pairs:
            # Clamp at 1 so a few high-curvature directions don't shrink the well-scaled majority.
            s, y = pairs[-1]
            coeffs *= max(gram[s, y] / gram[y, y], 1.0)
        for s, y in pairs:
            coeffs[s] += alphas[s] - gram[y] @ coeffs / gram[s, y]
        slope = float(gram[0] @ coeffs)
        direction = _scale_weights(basis[0], float(coeffs[0])).plus(
            *zip(coeffs[1:], basis[1:], strict=True)
        )
        return direction, slope, max(-slope, gram[0, 0]) / 2
