"""Compute means and covariances in one distributed pass and derive linear fits from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Variances and correlation matrix eigenvalues below these thresholds are floating-point noise.
_VARIANCE_TOLERANCE = 1e-20
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a set of columns, with a size independent of the row count.

    Attributes:
        rows: The number of rows summarized.
        groups: The number of groups.
        means: The mean of each column over all rows.
        covariance: The pooled within-group population covariance matrix.
    """

    rows: int
    groups: int
    means: np.ndarray
    covariance: np.ndarray

    def precision(self) -> np.ndarray | None:
        """Return the inverse of the covariance matrix, or None if it is singular."""
        return _invert_covariance(self.covariance)

    def slopes(self) -> np.ndarray | None:
        """Return the least-squares slopes of the last column on the others, or None if not unique.

        Each group has its own intercept (fixed effects).
        """
        inverse = _invert_covariance(self.covariance[:-1, :-1])
        return None if inverse is None else inverse @ self.covariance[:-1, -1]

    def intercept(self, slopes: np.ndarray) -> float:
        """Return the intercept that makes a fit with `slopes` pass through the overall means."""
        return float(self.means[-1] - slopes @ self.means[:-1])


def compute_moments(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> Moments:
    """Compute the moments of `columns`, pooled over `group_keys`, skipping incomplete rows."""
    column_pairs = list(combinations_with_replacement(columns, 2))
    stat_exprs = [f"avg(`{name}`)" for name in columns]
    stat_exprs += [f"covar_pop(`{a}`, `{b}`)" for a, b in column_pairs]
    group_stats = (
        df.dropna(subset=list(columns))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS size"),
            expr(f"array({', '.join(stat_exprs)}) AS statistics"),
        )
    )
    pooled_exprs = [
        f"sum(size * statistics[{index}]) / sum(size)"
        for index in range(len(stat_exprs))
    ]
    num_rows, num_groups, *values = (
        group_stats.filter("size > 0")
        .selectExpr("sum(size)", "count(*)", *pooled_exprs)
        .first()
    )

    num_columns = len(columns)
    values = np.array([value or 0.0 for value in values])
    upper = np.zeros((num_columns, num_columns))
    upper[np.triu_indices(num_columns)] = values[num_columns:]
    return Moments(
        num_rows or 0, num_groups, values[:num_columns], upper + np.triu(upper, 1).T
    )


def _invert_covariance(covariance: np.ndarray) -> np.ndarray | None:
    variances = np.diag(covariance)
    if not np.isfinite(covariance).all() or variances.min() < _VARIANCE_TOLERANCE:
        return None
    # Check the rank of the correlation matrix so the result is independent of column units.
    scale = np.outer(np.sqrt(variances), np.sqrt(variances))
    correlation = covariance / scale
    if np.linalg.eigvalsh(correlation)[0] < _RANK_TOLERANCE:
        return None
    return np.linalg.inv(correlation) / scale
