"""Gradient-boosted decision trees for two classes, on small tables in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A full binary tree: a feature and a threshold for each inner node, a value for each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 5, rate: float = 0.25, bins: int = 24) -> list[Tree]:
    """Trees whose summed values are the log-odds of ``y`` = 1."""
    steps = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(s, column, "left") for s, column in zip(steps, x.T)], axis=1)
    score, out = np.zeros(len(x)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        features, thresholds = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        for level in range(depth):
            width, offset = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            goes_right = np.zeros(len(x), dtype=bool)
            cuts = np.full((width, 2), -1)
            for f, s in enumerate(steps):
                key = node * (bins + 1) + binned[:, f]
                g = np.bincount(key, slope, width * (bins + 1)).reshape(width, -1).cumsum(axis=1)
                h = np.bincount(key, curve, width * (bins + 1)).reshape(width, -1).cumsum(axis=1)
                rest = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + rest[0] ** 2 / (rest[1] + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                cut = gain[:, : len(s)].argmax(axis=1) if len(s) else np.zeros(width, int)
                for k in range(width):
                    if len(s) and gain[k, cut[k]] > best[k]:
                        best[k], cuts[k] = gain[k, cut[k]], (f, cut[k])
            for k, (f, cut) in enumerate(cuts):
                if f >= 0:
                    features[offset + k], thresholds[offset + k] = f, steps[f][cut]
                    goes_right |= (node == k) & (binned[:, f] > cut)
            node = 2 * node + goes_right
        values = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, curve, 2**depth) + 1)
        score += values[node]
        out.append(Tree(features, thresholds, values))
    return out


def log_odds(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    score, rows = np.zeros(len(x)), np.arange(len(x))
    for tree in trees:
        node = np.zeros(len(x), np.int64)
        for _ in range(len(tree.values).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, tree.features[node]] > tree.thresholds[node])
        score += tree.values[node - len(tree.features)]
    return score
