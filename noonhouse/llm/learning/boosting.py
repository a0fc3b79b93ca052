"""Gradient-boosted trees over small integer features, evaluated as one Spark SQL expression."""

from dataclasses import dataclass

import numpy as np

from noonhouse.llm.learning.layers import sigmoid

# Candidate split thresholds are the feature values from 0 to NUM_BINS - 1.
NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A node that routes a row to ``low`` if a feature is at most ``limit``. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def _values(node: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(features), node)
    left_mask = features[:, node.feature] <= node.limit
    return np.where(
        left_mask, _values(node.low, features), _values(node.high, features)
    )


def _tree_to_sql(node: Split | float, features_col: str) -> str:
    if not isinstance(node, Split):
        return f"{node!r}D"
    left_sql = _tree_to_sql(node.low, features_col)
    right_sql = _tree_to_sql(node.high, features_col)
    return (
        f"if({features_col}[{node.feature}] <= {node.limit}, {left_sql}, {right_sql})"
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to log-odds."""

    trees: list[Split | float]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return sum(_values(tree, features) for tree in self.trees)

    def sql(self, features_col: str) -> str:
        """Return Spark SQL for the log-odds, given the name of the feature array column."""
        return " + ".join(_tree_to_sql(tree, features_col) for tree in self.trees)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees sequentially using Newton steps on the logistic loss."""
    trees, margins = [], np.zeros(len(labels))
    features = features.clip(0, NUM_BINS - 1)
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        trees.append(
            _grow_tree(
                features,
                labels - probabilities,
                probabilities * (1 - probabilities),
                max_depth,
                learning_rate,
            )
        )
        margins += _values(trees[-1], features)
    return BoostedTrees(trees)


def _cumulative_histogram(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each feature and bin, sum the weights of the rows at or below that bin."""
    return np.array(
        [np.bincount(column, weights, NUM_BINS) for column in features.T]
    ).cumsum(1)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    total_residual = residuals.sum()
    total_hessian = hessians.sum() + _L2_PENALTY
    if max_depth:
        left_residual = _cumulative_histogram(features, residuals)
        left_hessian = _cumulative_histogram(features, hessians)
        gains = (
            left_residual**2 / (left_hessian + _L2_PENALTY)
            - total_residual**2 / total_hessian
        )
        gains += (total_residual - left_residual) ** 2 / (total_hessian - left_hessian)
        if gains.max() >= _MIN_GAIN:
            feature, threshold = divmod(int(gains.argmax()), NUM_BINS)
            left_mask = features[:, feature] <= threshold
            left, right = (
                _grow_tree(
                    features[mask],
                    residuals[mask],
                    hessians[mask],
                    max_depth - 1,
                    learning_rate,
                )
                for mask in (left_mask, ~left_mask)
            )
            return Split(feature, threshold, left, right)
    return round(float(learning_rate * total_residual / total_hessian), 4)
