"""Gradient-boosted trees that are fitted to counted feature patterns and evaluated by built-in functions."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, from_json, lit

from tillroll.llm.ftrl import sigmoid

_L2_PENALTY = 1.0


class FeaturePatterns(NamedTuple):
    """Distinct rows of integer `features`, with how many examples have each and how many of those are positive."""

    features: np.ndarray
    totals: np.ndarray
    positives: np.ndarray

    def where(self, mask: np.ndarray) -> FeaturePatterns:
        """Some of the patterns."""
        return FeaturePatterns(*(column[mask] for column in self))


class Tree(NamedTuple):
    """A complete tree. Node n leads to 2n + 2 if its feature is above its threshold, and else to 2n + 1."""

    feature: list[int]
    threshold: list[int]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth whose leaves add up to log odds, and the line that calibrates that sum."""

    trees: list[Tree]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The calibrated log odds for each row of features."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        features[rows, np.take(tree.feature, nodes)]
                        > np.take(tree.threshold, nodes)
                    )
                )
            total += np.take(tree.leaves, nodes - len(tree.feature))
        return self.slope * total + self.intercept

    def probability(self, features: Column) -> Column:
        """The calibrated probability for an array of features. The trees are one constant of the plan."""
        layout = "array<struct<feature: array<int>, threshold: array<int>, leaves: array<double>>>"
        trees = from_json(
            lit(json.dumps([tree._asdict() for tree in self.trees])), layout
        )

        def add_leaf(total: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["feature"][node]] > tree["threshold"][node]).cast(
                        "int"
                    )
                )

            reached = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return total + tree["leaves"][reached - (2**self.depth - 1)]

        return 1 / (
            1
            + exp(-(self.slope * aggregate(trees, lit(0.0), add_leaf) + self.intercept))
        )


def fit_boosted_trees(
    training: FeaturePatterns,
    calibration: FeaturePatterns,
    rounds: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Boost trees on the log loss with Newton steps, then calibrate their sum on other examples by Platt scaling."""
    features, totals, positives = training
    trees, log_odds = [], np.zeros(len(totals))
    for _ in range(rounds):
        chances = sigmoid(log_odds)
        gradients = totals * chances - positives
        curvatures = totals * chances * (1 - chances)
        trees.append(_grow_tree(features, gradients, curvatures, depth, learning_rate))
        log_odds += BoostedTrees(trees[-1:], depth).log_odds(features)
    held_out_scores = BoostedTrees(trees, depth).log_odds(calibration.features)
    return BoostedTrees(trees, depth, *_fit_platt_scaling(held_out_scores, calibration))


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    curvatures: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Choose the best split of all nodes of a level from histograms of the small, non-negative features."""
    count, width = features.shape
    values = features.max(initial=0) + 1
    cells = np.arange(width) * values + features
    nodes = np.zeros(count, np.int64)
    tree = Tree([], [], [])
    for level in range(depth):
        shape, bins = (2**level, width, values), (
            nodes[:, None] * width * values + cells
        ).ravel()
        gradient, curvature = (
            np.bincount(bins, np.repeat(weights, width), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (gradients, curvatures)
        )
        above = (gradient[..., -1:] - gradient) ** 2 / (
            curvature[..., -1:] - curvature + _L2_PENALTY
        )
        gains = gradient**2 / (curvature + _L2_PENALTY) + above
        feature, threshold = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), values
        )
        tree.feature.extend(feature.tolist())
        tree.threshold.extend(threshold.tolist())
        nodes = 2 * nodes + (
            features[np.arange(count), feature[nodes]] > threshold[nodes]
        )
    steps = np.bincount(nodes, gradients, 2**depth) / (
        np.bincount(nodes, curvatures, 2**depth) + _L2_PENALTY
    )
    tree.leaves.extend((-learning_rate * steps).round(5).tolist())
    return tree


def _fit_platt_scaling(
    scores: np.ndarray, patterns: FeaturePatterns
) -> tuple[float, float]:
    """The slope and intercept that turn scores into the best log odds, drawn slightly toward changing nothing."""
    inputs = np.column_stack([scores, np.ones(len(scores))])
    unchanged = np.array([1.0, 0.0])
    # The curvature of the log loss is at most a quarter, so steps scaled by that bound never overshoot.
    curvature = (inputs.T * patterns.totals / 4) @ inputs + _L2_PENALTY * np.eye(2)
    line = unchanged.copy()
    for _ in range(1000):
        errors = patterns.totals * sigmoid(inputs @ line) - patterns.positives
        line -= np.linalg.solve(
            curvature, inputs.T @ errors + _L2_PENALTY * (line - unchanged)
        )
    return float(line[0]), float(line[1])
