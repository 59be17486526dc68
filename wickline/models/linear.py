"""Low-dimensional linear models, fitted with one aggregation of the normal equations per step."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.logic import all_of, dot, is_finite

# Strength of the L2 penalty towards the initial weights, as an equivalent number of average rows.
_PRIOR_ROWS = 5
_DECIMALS = 6
# A fit has converged once a step's gain is at most this fraction of the cumulative gain.
_TOLERANCE = 1e-2
_MAX_STEPS = 100


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of the `features` columns. Fitting on empty input keeps the weights.

    Rows with non-finite values are excluded. A fit that does not converge raises ArithmeticError.
    """

    features: Sequence[str]
    weights: Sequence[float]

    @classmethod
    def starting_at(cls, features: Sequence[str], **weights: float) -> "LinearModel":
        return cls(list(features), [weights.get(name, 0.0) for name in features])

    def score(self) -> Column:
        return dot(self.features, self.weights)

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.score()))

    def fit_squared_error(self, rows: DataFrame, target: Column) -> "LinearModel":
        return self._fit(rows, lambda model: (target - model.score(), F.lit(1.0)))

    def fit_absolute_error(
        self, rows: DataFrame, target: Column, negligible: Column
    ) -> "LinearModel":
        """Minimise absolute error by iteratively reweighted least squares (IRLS).

        Row weights use the absolute residual floored at `negligible`, which must be positive.
        """

        def compute_derivatives(model: LinearModel) -> tuple[Column, Column]:
            residual = target - model.score()
            weight = 1 / F.greatest(F.abs(residual), negligible)
            return weight * residual, weight

        return self._fit(rows, compute_derivatives)

    def fit_logistic(self, rows: DataFrame, target: Column) -> "LinearModel":
        """Fit a logistic regression to a boolean `target` using Newton's method."""

        def compute_derivatives(model: LinearModel) -> tuple[Column, Column]:
            probability = model.probability()
            return target.cast("double") - probability, probability * (1 - probability)

        return self._fit(rows, compute_derivatives)

    def _fit(
        self,
        rows: DataFrame,
        compute_derivatives: Callable[["LinearModel"], tuple[Column, Column]],
    ) -> "LinearModel":
        """Take regularised Newton steps until convergence.

        `compute_derivatives` returns the negative gradient and the second derivative of each row's
        loss with respect to its score.
        """
        model, penalty, total_gain = self, None, 0.0
        for _ in range(_MAX_STEPS):
            count, gradient, hessian = self._normal_equations(
                rows, *compute_derivatives(model)
            )
            if penalty is None:
                penalty = np.diag(hessian) * _PRIOR_ROWS / max(count, 1)
            gradient -= penalty * np.subtract(model.weights, self.weights)
            step = np.linalg.lstsq(hessian + np.diag(penalty), gradient, rcond=None)[0]
            weights = np.round(model.weights + step, _DECIMALS).tolist()
            gain = gradient @ np.subtract(weights, model.weights)
            model = replace(self, weights=weights)
            total_gain = total_gain + gain
            if gain <= _TOLERANCE * total_gain:
                return model
        raise ArithmeticError(f"the fit did not settle in {_MAX_STEPS} steps")

    def _normal_equations(
        self, rows: DataFrame, negative_gradient: Column, curvature: Column
    ) -> tuple[int, np.ndarray, np.ndarray]:
        columns = [F.col(name) for name in self.features]
        upper_indices = np.triu_indices(len(columns))
        cross_terms = [columns[i] * columns[j] for i, j in zip(*upper_indices)]
        count, gradient, hessian_entries = (
            rows.withColumns({"_pull": negative_gradient, "_curvature": curvature})
            .filter(all_of(map(is_finite, [F.col("_pull"), *columns])))
            .agg(
                F.count("*"),
                F.array(
                    *[
                        F.zeroifnull(F.sum(F.col("_pull") * column))
                        for column in columns
                    ]
                ),
                F.array(
                    *[
                        F.zeroifnull(F.sum(F.col("_curvature") * term))
                        for term in cross_terms
                    ]
                ),
            )
            .first()
        )
        if not np.isfinite([*gradient, *hessian_entries]).all():
            raise ArithmeticError(
                "the features are too large for their products to be summed"
            )
        hessian = np.zeros((len(columns), len(columns)))
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_entries
        return count, np.array(gradient), hessian
