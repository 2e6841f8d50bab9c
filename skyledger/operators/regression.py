"""Single-pass linear least squares regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class NormalEquations:
    """Sufficient statistics for a linear fit (X'X and X'y), additive across disjoint sets of rows."""

    gram: np.ndarray
    moments: np.ndarray

    def __add__(self, other: "NormalEquations") -> "NormalEquations":
        return NormalEquations(self.gram + other.gram, self.moments + other.moments)

    def solve(self, ridge: float) -> list[float]:
        """Return the ridge regression weights for a positive L2 penalty ``ridge``."""
        return np.linalg.solve(
            self.gram + ridge * np.eye(len(self.moments)), self.moments
        ).tolist()


def build_normal_equations(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    group_cols: Sequence[str] = (),
) -> dict[tuple, NormalEquations]:
    """Collect the normal equations for a few groups, such as folds. Without ``group_cols``, the only key is ``()``."""
    num_features = len(features)
    term_cols = [f"_term_{index}" for index in range(num_features + 1)]
    terms = df.select(
        *group_cols,
        *[term.alias(name) for term, name in zip([*features, target], term_cols)],
    )
    upper_indices = np.triu_indices(num_features, m=num_features + 1)
    products_sql = ", ".join(
        f"coalesce(sum({term_cols[i]} * {term_cols[j]}), 0D)"
        for i, j in zip(*upper_indices)
    )

    equations = {}
    for *group, totals in (
        terms.groupBy(*group_cols).agg(expr(f"array({products_sql})")).collect()
    ):
        sums = np.zeros((num_features, num_features + 1))
        sums[upper_indices] = totals
        equations[tuple(group)] = NormalEquations(
            sums[:, :num_features] + np.triu(sums[:, :num_features], 1).T,
            sums[:, num_features],
        )
    return equations


def linear_estimate(features: Sequence[Column], weights: Column) -> Column:
    """Return the dot product of ``features`` and the array column ``weights``."""
    return sum(feature * weights[index] for index, feature in enumerate(features))
