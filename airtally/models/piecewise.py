"""Ridge regression with separate coefficients for each of a few cells, fitted in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, rint

# Terms are rounded to multiples of 1 / _QUANTIZATION_SCALE, so summation order cannot alter the fit.
_QUANTIZATION_SCALE = 1024.0


@dataclass(frozen=True)
class PiecewiseLinear:
    """A linear model with one row of ``coefficients`` per value of a zero-based ``cell`` column."""

    features: Sequence[str]
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        cells: int,
        prior: dict[str, float],
        strength: float,
    ) -> "PiecewiseLinear":
        """Fit ``target`` from the features named in ``prior``, weighting rows by ``weight``.

        Spark aggregates the examples into the normal equations of each cell. A cell whose total
        weight is small relative to ``strength`` is shrunk towards the pooled fit over all cells,
        which is in turn shrunk towards ``prior``.
        """
        features, num_features = list(prior), len(prior)
        sums = [
            F.sum(rint(col("weight") * col(left) * col(right) * _QUANTIZATION_SCALE))
            / _QUANTIZATION_SCALE
            for left in features
            for right in [*features, "target"]
        ]
        equations = np.zeros((cells, num_features, num_features + 1))
        for cell, values in examples.groupBy("cell").agg(array(*sums)).collect():
            equations[cell] = np.reshape(values, (num_features, num_features + 1))

        def solve_ridge(equation: np.ndarray, prior_mean: np.ndarray) -> np.ndarray:
            gram, moments = equation[:, :-1], equation[:, -1]
            return np.linalg.solve(
                gram + strength * np.eye(num_features), moments + strength * prior_mean
            )

        pooled = solve_ridge(equations.sum(axis=0), np.array(list(prior.values())))
        return cls(
            features,
            np.round([solve_ridge(equation, pooled) for equation in equations], 6),
        )

    def predict(self) -> Column:
        """Return the prediction expression for rows that have ``cell`` and the feature columns."""
        terms = zip(self.features, self.coefficients.T.tolist(), strict=True)
        return sum(
            lit(cell_coefficients)[col("cell")] * col(name)
            for name, cell_coefficients in terms
        )
