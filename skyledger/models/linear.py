"""Linear and logistic regression models that predict using plain column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from skyledger.functions.numbers import total

# A small L2 penalty keeps the fit well defined when features are collinear.
PENALTY = 1e-4
# Weights are rounded because their low-order bits depend on the order in which partitions are summed.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. The default, untrained model always evaluates to 0."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        return total(
            [
                lit(self.intercept),
                *[col(name) * weight for name, weight in self.weights.items()],
            ]
        )

    def probability(self) -> Column:
        """Convert ``value`` from log-odds to a probability."""
        return 1 / (1 + exp(-self.value()))


def mean_products(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute the second-moment matrix of ``columns`` in one distributed aggregation. Empty input yields zeros."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    values = df.select(
        [
            column.cast("double").alias(f"x{index}")
            for index, column in enumerate(columns)
        ]
    )
    means = values.selectExpr(
        [f"coalesce(try_divide(sum(x{i} * x{j}), count(*)), 0)" for i, j in pairs]
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), mean in zip(pairs, means):
        moments[i, j] = moments[j, i] = mean
    return moments


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: Column, intercept: bool = True
) -> LinearModel:
    """Fit a least-squares model in a single pass using the normal equations. Inputs must not contain nulls."""
    moments = mean_products(
        train_df, [lit(float(intercept)), *map(col, features), label]
    )
    solution = np.linalg.solve(
        moments[:-1, :-1] + PENALTY * np.eye(len(features) + 1), moments[:-1, -1]
    )
    return _build_model(solution[0], features, solution[1:])


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label using MLlib. Inputs must not contain nulls."""
    if train_df.isEmpty():
        return LinearModel()
    dataset = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(family="binomial", regParam=PENALTY).fit(dataset)
    return _build_model(model.intercept, features, model.coefficients.toArray())


def _build_model(
    intercept: float, features: Sequence[str], weights: np.ndarray
) -> LinearModel:
    intercept, *weights = np.round([intercept, *weights], WEIGHT_DECIMALS).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))
