"""Single-pass least-squares regression.

Spark sums the pairwise products of the variables. These sufficient statistics are small, additive
across groups, and also give the squared error of any linear model, so validation needs no second pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from touchline.functions.numbers import sum_columns

# Variance below this fraction of a variable's mean square is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-11
# The margin is wide to allow for drift: later rows differ from the validation folds more than the folds vary.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: tuple[float, ...]

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the prediction as a column expression over ``features``."""
        return sum_columns(
            [
                lit(self.intercept),
                *(feature * weight for feature, weight in zip(features, self.weights)),
            ]
        )

    def blend(self, other: "LinearModel", blend_weight: float) -> "LinearModel":
        """Linearly interpolate between this model (``blend_weight=0``) and ``other`` (``blend_weight=1``)."""
        coef_pairs = zip(
            (self.intercept, *self.weights), (other.intercept, *other.weights)
        )
        intercept, *weights = (
            coef + blend_weight * (other_coef - coef) for coef, other_coef in coef_pairs
        )
        return LinearModel(intercept, tuple(weights))


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (summed pairwise products) of a constant 1, the features and the target, in that order."""

    products: np.ndarray

    @classmethod
    def of_nothing(cls, n_features: int) -> "Moments":
        """Return the moments of an empty dataset. A model fitted to them predicts 0."""
        return cls(np.zeros((n_features + 2, n_features + 2)))

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    @property
    def count(self) -> int:
        """The number of rows."""
        return int(self.products[0, 0])

    def fit(self, n_features: int | None = None) -> LinearModel:
        """Fit least squares on the first ``n_features`` features (default: all), which may be constant or collinear."""
        means = self.products[0, 1:] / max(self.count, 1)
        scatter = self.products[1:, 1:] - self.count * np.outer(means, means)
        has_variance = (
            np.diag(scatter) > _NUMERICAL_TOLERANCE * np.diag(self.products)[1:]
        )
        active_idx = np.flatnonzero(has_variance[:-1][:n_features])
        scale = np.sqrt(np.diag(scatter)[active_idx])
        correlations = scatter[np.ix_(active_idx, active_idx)] / np.outer(scale, scale)
        weights = np.zeros(len(means) - 1)
        weights[active_idx] = (
            np.linalg.lstsq(
                correlations,
                scatter[active_idx, -1] / scale,
                rcond=_NUMERICAL_TOLERANCE,
            )[0]
            / scale
        )
        return LinearModel(
            float(means[-1] - weights @ means[:-1]), tuple(weights.tolist())
        )


def estimate_blend_weight(
    baseline: LinearModel, candidate: LinearModel, folds: Sequence[Moments]
) -> float:
    """Estimate the blend weight of ``candidate``, from 0 to 1, on independent held-out ``folds``.

    This is the weight that minimizes squared error, minus a multiple of its jackknife (leave-one-fold-out)
    standard error. With too few or inconsistent folds the weight is 0, so only ``baseline`` is used.
    """
    baseline_coefs, candidate_coefs = (
        np.array([model.intercept, *model.weights, -1.0])
        for model in (baseline, candidate)
    )
    delta = candidate_coefs - baseline_coefs
    neg_gradients = np.array(
        [-delta @ fold.products @ baseline_coefs for fold in folds]
    )
    curvatures = np.array([delta @ fold.products @ delta for fold in folds])
    if len(folds) < 3 or not (curvatures.sum() - curvatures > 0).all():
        return 0.0
    standard_error = np.std(
        (neg_gradients.sum() - neg_gradients) / (curvatures.sum() - curvatures)
    ) * np.sqrt(len(folds) - 1)
    # A standard error estimated from few folds is itself uncertain, so widen the margin, as in Student's t.
    margin = _STANDARD_ERRORS * standard_error * len(folds) / (len(folds) - 2)
    return float(np.clip(neg_gradients.sum() / curvatures.sum() - margin, 0, 1))


def compute_moments_by_group(
    df: DataFrame, group_key: Column, features: Sequence[Column], target: Column
) -> dict[object, Moments]:
    """Compute the moments for each value of a low-cardinality ``group_key``. Features and target must not be null.

    A feature whose sum of squares overflows a double is treated as 0 for that entire group.
    """
    names = [f"_variable_{index}" for index in range(len(features) + 2)]
    variables = (
        value.cast("double").alias(name)
        for value, name in zip([lit(1), *features, target], names)
    )
    triu_idx = np.triu_indices(len(names))
    sums = expr(
        f"array({', '.join(f'sum({names[i]} * {names[j]})' for i, j in zip(*triu_idx))})"
    )
    moments = {}
    for value, products in (
        df.select(group_key.alias("_group"), *variables)
        .groupBy("_group")
        .agg(sums)
        .collect()
    ):
        matrix = np.zeros((len(names), len(names)))
        matrix[triu_idx] = matrix.T[triu_idx] = products
        is_finite = np.isfinite(np.diag(matrix))
        moments[value] = Moments(np.where(np.outer(is_finite, is_finite), matrix, 0))
    return moments
