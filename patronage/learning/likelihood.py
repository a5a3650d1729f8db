"""Maximum-likelihood fitting of a few positive parameters over a table of any size."""

from collections.abc import Callable, Mapping
from itertools import combinations
from math import log, pi

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINITE_DIFFERENCE_STEP = 1e-3
MAX_ITERATIONS = 200
# A weak prior centred on the initial values keeps parameters finite when the data cannot identify them.
PRIOR_WEIGHT = 0.05
# The fit stops once another iteration would improve the log-likelihood by less than this.
CONVERGENCE_TOLERANCE = 0.01


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches the iteration limit without converging to a maximum."""


def log_gamma(value: Column) -> Column:
    """Compute the log-gamma of a positive value with Stirling's series, shifting the argument up for accuracy."""
    shifted = value + 5
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    rising_factorial = value * (value + 1) * (value + 2) * (value + 3) * (value + 4)
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + log(2 * pi) / 2
        + series
        - F.log(rising_factorial)
    )


def maximize_likelihood(
    df: DataFrame,
    log_likelihood: Callable[..., Column],
    initial_params: Mapping[str, float],
    max_iterations: int = MAX_ITERATIONS,
) -> dict[str, float]:
    """Return the parameters that maximise the sum of `log_likelihood(**parameters)` over `df`.

    Uses Newton's method on the log-parameters. One aggregation evaluates a whole finite-difference stencil,
    which gives the gradient and Hessian, so each iteration is a single scan that collects only a few values.
    Raises `ConvergenceError` if the fit has not converged after `max_iterations`.
    """
    num_params = len(initial_params)
    basis = np.eye(num_params)
    diagonals = np.array(
        [basis[i] + basis[j] for i, j in combinations(range(num_params), 2)]
    ).reshape(-1, num_params)
    stencil = FINITE_DIFFERENCE_STEP * np.vstack(
        [np.zeros((1, num_params)), basis, diagonals, -basis, -diagonals]
    )
    initial_point = np.log(list(initial_params.values()))
    total_log_likelihood = F.sum(
        log_likelihood(**{name: F.col(f"_{name}") for name in initial_params})
    )
    exploded = df.withColumn(
        "_point", F.explode(F.lit(np.arange(len(stencil), dtype=np.int32)))
    )

    def evaluate_stencil(center: np.ndarray) -> np.ndarray:
        points = center + stencil
        param_columns = {
            f"_{name}": F.lit(np.exp(log_values))[F.col("_point")]
            for name, log_values in zip(initial_params, points.T)
        }
        sums_by_point = dict(
            exploded.withColumns(param_columns)
            .groupBy("_point")
            .agg(total_log_likelihood)
            .collect()
        )
        log_likelihoods = np.array(
            [sums_by_point.get(point_idx, 0.0) for point_idx in range(len(points))],
            dtype=float,
        )
        return log_likelihoods - PRIOR_WEIGHT * ((points - initial_point) ** 2).sum(
            axis=1
        )

    best_point = initial_point
    best_values = evaluate_stencil(initial_point)
    trust_radius = 1.0
    for _ in range(max_iterations):
        gradient, direction = _newton_direction(best_values, num_params)
        step = direction * min(
            1.0, trust_radius / max(np.linalg.norm(direction), FINITE_DIFFERENCE_STEP)
        )
        if gradient @ step < CONVERGENCE_TOLERANCE:
            return dict(zip(initial_params, np.exp(best_point).tolist()))
        candidate_values = evaluate_stencil(best_point + step)
        if candidate_values[0] > best_values[0]:
            best_point = best_point + step
            best_values = candidate_values
            trust_radius = min(2 * trust_radius, 2.0)
        else:
            trust_radius = np.linalg.norm(step) / 3
    raise ConvergenceError(
        f"After {max_iterations} passes the fit is only at {dict(zip(initial_params, np.exp(best_point).tolist()))}."
    )


def _newton_direction(
    stencil_values: np.ndarray, num_params: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient at the stencil's centre and an ascent direction, even where the objective is not concave."""
    forward, backward = np.split(stencil_values[1:], 2)
    gradient = (forward - backward)[:num_params] / (2 * FINITE_DIFFERENCE_STEP)
    second_derivatives = (
        forward + backward - 2 * stencil_values[0]
    ) / FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(second_derivatives[:num_params])
    for second_derivative, (i, j) in zip(
        second_derivatives[num_params:], combinations(range(num_params), 2)
    ):
        hessian[i, j] = hessian[j, i] = (
            second_derivative - second_derivatives[i] - second_derivatives[j]
        ) / 2
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    return gradient, eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), PRIOR_WEIGHT)
    )
