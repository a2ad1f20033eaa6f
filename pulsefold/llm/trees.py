"""Small decision trees, fitted in memory and evaluated on arrays or as Spark column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf with a `value` or a split on `feature <= threshold`."""

    value: float
    feature: int | None = None
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if self.feature is None:
            return np.full(len(features), self.value)
        is_low = features[:, self.feature] <= self.threshold
        values = np.empty(len(features))
        values[is_low] = self.low.predict(features[is_low])
        values[~is_low] = self.high.predict(features[~is_low])
        return values

    def column(self, features: Sequence[Column]) -> Column:
        """Return the leaf value as a nested CASE expression."""
        if self.feature is None:
            return lit(self.value)
        is_low = features[self.feature] <= self.threshold
        return when(is_low, self.low.column(features)).otherwise(
            self.high.column(features)
        )


def grow_tree(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    depth: int,
    min_leaf: int = 1,
    ridge: float = 0.0,
) -> Tree:
    """Fit a tree with greedy splits. Each leaf's value is `sum(targets) / (sum(weights) + ridge)`.

    With 0/1 targets and unit weights, this is a classification tree using Gini impurity. With
    residuals and Hessians, it is one Newton step of gradient boosting.
    """
    target_sum = targets.sum()
    weight_sum = weights.sum()
    value = float(target_sum / (weight_sum + ridge))
    best_score = target_sum * value + 1e-9
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        order = np.argsort(features[:, feature], kind="stable")
        sorted_values = features[order, feature]
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        splits = splits[
            (splits + 1 >= min_leaf) & (len(order) - splits - 1 >= min_leaf)
        ]
        low = np.cumsum(targets[order])[splits]
        low_weight = np.cumsum(weights[order])[splits]
        scores = low**2 / (low_weight + ridge) + (target_sum - low) ** 2 / (
            weight_sum - low_weight + ridge
        )
        if len(splits) and scores.max() > best_score:
            lower, upper = sorted_values[splits[scores.argmax()] :][:2]
            midpoint = (lower + upper) / 2
            best_score = scores.max()
            best_split = (feature, midpoint if midpoint < upper else lower)
    if best_split is None:
        return Tree(value)
    feature, threshold = best_split
    is_low = features[:, feature] <= threshold
    low, high = (
        grow_tree(
            features[mask], targets[mask], weights[mask], depth - 1, min_leaf, ridge
        )
        for mask in (is_low, ~is_low)
    )
    return Tree(value, feature, float(threshold), low, high)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss."""

    prior: float
    learning_rate: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit to 0/1 labels. With an empty training set, every predicted probability is 0.5."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds, trees = np.full(len(labels), prior), []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            residuals = labels - probs
            hessians = probs * (1 - probs)
            trees.append(
                grow_tree(features, residuals, hessians, depth, min_leaf=2, ridge=1.0)
            )
            log_odds += learning_rate * trees[-1].predict(features)
        return cls(prior, learning_rate, tuple(trees))

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the probability of label 1 using only built-in Spark expressions."""
        tree_sum = sum((tree.column(features) for tree in self.trees), lit(0.0))
        return 1 / (1 + exp(-(self.prior + self.learning_rate * tree_sum)))
