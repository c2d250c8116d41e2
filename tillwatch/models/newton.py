"""Newton's method for convex objectives that are sums over all rows.

With few parameters it is cheap to aggregate the full Hessian on each pass over the data, so the
solver converges in about ten passes instead of the many dozens a first-order method needs.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tillwatch.errors import ConvergenceError
from tillwatch.operators.vectors import CachedVectors

# An objective's value, gradient and Hessian at a given parameter vector.
LossGradientHessian = tuple[float, np.ndarray, np.ndarray]


def weighted_logistic_loss(
    design_matrix: np.ndarray, weights: np.ndarray | float, params: np.ndarray
) -> LossGradientHessian:
    """Return the weighted sum of ``ln(1 + exp(x @ params))`` with its gradient and Hessian.

    The sum runs over the rows ``x`` of ``design_matrix``.
    """
    margins = design_matrix @ params
    probs = 0.5 + 0.5 * np.tanh(margins / 2)
    unsaturated = np.abs(margins) < 20
    hessian_factor = (
        design_matrix[unsaturated]
        * np.sqrt(weights * probs * (1 - probs))[unsaturated, None]
    )
    return (
        np.sum(weights * np.logaddexp(0, margins)),
        (weights * probs) @ design_matrix,
        hessian_factor.T @ hessian_factor,
    )


def minimise(
    df: DataFrame,
    n_rows: int,
    loss: Callable[[np.ndarray, np.ndarray], LossGradientHessian],
    penalty: Callable[[np.ndarray], LossGradientHessian],
    start: np.ndarray,
    max_passes: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``penalty(params)`` plus ``loss(batch, params)`` summed over all batches of ``df``.

    Converges when the predicted relative decrease in the objective is below ``tolerance``, and
    backtracks when a step does not reduce the objective. Raises ``ConvergenceError`` if it has
    not converged after ``max_passes``.
    """
    n_params = len(start)

    def flatten(terms: LossGradientHessian) -> np.ndarray:
        value, gradient, hessian = terms
        return np.r_[value, gradient, hessian[np.tri(n_params, dtype=bool)]]

    solution = start
    best_objective = np.inf
    step = np.zeros(n_params)
    with CachedVectors(df, n_rows) as vectors:
        for _ in range(max_passes):
            candidate = solution + step
            sums = flatten(penalty(candidate)) + vectors.sum(
                lambda batch, params=candidate: flatten(loss(batch, params))
            )
            if sums[0] >= best_objective:
                step /= 4
                continue
            solution, best_objective, gradient = (
                candidate,
                sums[0],
                sums[1 : n_params + 1],
            )
            hessian, tril_mask = np.empty((n_params, n_params)), np.tri(
                n_params, dtype=bool
            )
            hessian[tril_mask] = hessian.T[tril_mask] = sums[n_params + 1 :]
            step = -np.linalg.solve(hessian + 1e-9 * np.eye(n_params), gradient)
            if -gradient @ step < tolerance * abs(best_objective):
                return solution + step
    raise ConvergenceError(
        f"Newton's method had not converged after {max_passes} passes."
    )
