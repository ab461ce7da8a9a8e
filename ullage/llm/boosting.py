"""Gradient-boosted trees that compile to SQL, and thresholds calibrated on held-out rows.

Trees are grown by Newton steps on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016).
Features are small non-negative integers. Identical rows are pre-aggregated into positive and total
counts.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A tree node: a leaf predicting ``value``, or a split where features <= ``value`` go left."""

    value: float
    feature: int = 0
    children: tuple["Tree", ...] = ()

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of the feature matrix."""
        if not self.children:
            return np.full(len(features), self.value)
        left, right = (child.predict(features) for child in self.children)
        return np.where(features[:, self.feature] <= self.value, left, right)

    def sql(self, features: str) -> str:
        """Compile the tree to a SQL expression over the array ``features``."""
        if not self.children:
            return f"{self.value:.17e}D"
        left, right = (child.sql(features) for child in self.children)
        return f"if({features}[{self.feature}] <= {self.value}, {left}, {right})"


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters: tree count, maximum depth and regularization."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.4
    ridge: float = 1.0
    min_gain: float = 0.5

    def fit(
        self, features: np.ndarray, positives: np.ndarray, totals: np.ndarray
    ) -> list[Tree]:
        """Fit trees whose summed predictions estimate the log odds of the positive class."""
        trees, margin = [], np.zeros(len(features))
        for _ in range(self.trees):
            probs = logistic(margin)
            gradient = totals * probs - positives
            hessian = totals * probs * (1 - probs)
            trees.append(self._grow(features, gradient, hessian, self.depth))
            margin += trees[-1].predict(features)
        return trees

    def _grow(
        self,
        features: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        depth: int,
    ) -> Tree:
        leaf = Tree(
            float(-self.learning_rate * gradient.sum() / (hessian.sum() + self.ridge))
        )
        if not depth or not len(features):
            return leaf
        num_features = features.shape[1]
        num_bins = features.max() + 1
        bin_indices = (features + num_bins * np.arange(num_features)).ravel()
        left_gradient, left_hessian = (
            np.bincount(
                bin_indices, np.repeat(terms, num_features), num_features * num_bins
            )
            .reshape(num_features, -1)
            .cumsum(1)
            for terms in (gradient, hessian)
        )
        gains = (
            self._worth(left_gradient, left_hessian)
            + self._worth(gradient.sum() - left_gradient, hessian.sum() - left_hessian)
            - self._worth(gradient.sum(), hessian.sum())
        )
        if gains.max() < self.min_gain:
            return leaf
        feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
        left_mask = features[:, feature] <= threshold
        children = (
            self._grow(features[mask], gradient[mask], hessian[mask], depth - 1)
            for mask in (left_mask, ~left_mask)
        )
        return Tree(threshold, feature, tuple(children))

    def _worth(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + self.ridge)


def logistic(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_platt_scaling(
    margin: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log odds on held-out rows.

    A weak prior at slope 1 and intercept 0 keeps both finite when the classes are separable.
    """
    design = np.stack([margin, np.ones(len(margin))], axis=1)
    prior = np.array([1.0, 0.0])
    weights = prior.copy()
    for _ in range(200):
        probs = logistic(design @ weights)
        gradient = design.T @ (totals * probs - positives) + weights - prior
        hessian = (design.T * (totals * probs * (1 - probs))) @ design + np.eye(2)
        weights -= np.clip(np.linalg.solve(hessian, gradient), -0.1, 0.1)
    return float(weights[0]), float(weights[1])


def find_threshold_for_precision(
    precision: float, probs: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> float:
    """Return the lowest threshold, at least 0.5, that reaches ``precision`` on held-out rows.

    If none does, or no rows qualify, return a threshold above 1 so that nothing is selected.
    """
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        selected = probs >= threshold
        if (
            selected.any()
            and positives[selected].sum() >= precision * totals[selected].sum()
        ):
            return float(threshold) - 1e-12
    return 2.0
