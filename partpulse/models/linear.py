"""Linear and logistic models, fitted with MLlib and applied as plain column expressions.

Distributed floating-point sums vary slightly between runs, so coefficients are rounded
to keep predictions reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

DECIMAL_PLACES = 6
RIDGE = 1e-3
# MLlib requires an iteration limit. This one is high enough that only the convergence tolerance stops a fit.
MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def rounded(
        cls, intercept: float, features: Sequence[str], coefficients: Iterable[float]
    ) -> LinearModel:
        """Create a model from fitted parameters, rounded to ``DECIMAL_PLACES``."""
        weights = {
            name: round(float(value), DECIMAL_PLACES)
            for name, value in zip(features, coefficients, strict=True)
        }
        return cls(round(intercept, DECIMAL_PLACES), weights)

    def value(self) -> Column:
        """Return the linear prediction as a column expression."""
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Return a logistic model's predicted probability as a column expression."""
        return 1 / (1 + exp(-self.value()))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression on the boolean ``label``. Return an intercept-only model if either class is missing."""
    num_examples, num_positive = examples.agg(count("*"), count_if(label)).first()
    if num_positive in (0, num_examples):
        return LinearModel(
            math.log((num_positive + 1) / (num_examples - num_positive + 1)), {}
        )
    train_df = examples.select(
        _assemble_features(features), col(label).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=RIDGE, maxIter=MAX_ITERATIONS).fit(train_df)
    return LinearModel.rounded(model.intercept, features, model.coefficients)


def fit_linear(
    examples: DataFrame, features: Sequence[str], target: Column, weight: Column
) -> LinearModel:
    """Fit weighted least squares in one pass. If there are no examples, return a model that averages the features."""
    if examples.isEmpty():
        return LinearModel(0.0, dict.fromkeys(features, 1 / len(features)))
    train_df = examples.select(
        _assemble_features(features), target.alias("label"), weight.alias("weight")
    )
    model = LinearRegression(solver="normal", regParam=RIDGE, weightCol="weight").fit(
        train_df
    )
    return LinearModel.rounded(model.intercept, features, model.coefficients)


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")
