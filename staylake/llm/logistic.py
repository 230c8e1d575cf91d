"""Ridge logistic regression on a bounded sample, for the last step of the classifiers."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STEPS = 100


@dataclass(frozen=True)
class LinearModel:
    """The log-odds of label 1 as a linear function of the features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        ridge: float = 1.0,
        prior: Self | None = None,
    ) -> Self:
        """Fit by damped Newton steps. The ridge pulls towards the `prior`, or zero, which no rows leave as it is."""
        rows = np.column_stack([features, np.ones(len(features))])
        start = (
            np.append(prior.weights, prior.bias) if prior else np.zeros(rows.shape[1])
        )

        def loss(weights: np.ndarray) -> float:
            odds = rows @ weights
            return (
                np.logaddexp(0, odds) - labels * odds
            ).sum() + ridge / 2 * np.square(weights - start).sum()

        weights = start
        for _ in range(MAX_STEPS):
            chances = sigmoid(rows @ weights)
            curvature = (rows.T * (chances * (1 - chances))) @ rows + ridge * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                curvature, rows.T @ (labels - chances) - ridge * (weights - start)
            )
            while loss(weights + step) > loss(weights):
                step /= 2
            weights = weights + step
            if np.abs(step).max() < 1e-5:
                break
        return cls(weights[:-1], float(weights[-1]))

    def odds(self, features: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        return features @ self.weights + self.bias

    def odds_column(self, features: Column | str) -> Column:
        """The log-odds of an array column."""
        weights = F.expr(
            f"array({', '.join(f'{weight!r}D' for weight in self.weights.tolist())})"
        )
        return F.aggregate(
            F.zip_with(features, weights, lambda x, w: x * w),
            F.lit(self.bias),
            lambda a, b: a + b,
        )


def sigmoid(odds: np.ndarray) -> np.ndarray:
    """The probability for log-odds."""
    return (1 + np.tanh(odds / 2)) / 2


def probability(odds: Column) -> Column:
    """`sigmoid` for a column."""
    return (1 + F.tanh(odds / 2)) / 2


def to_feature_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of feature arrays as one row each."""
    return (
        pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), width)
    )
