"""Exact SHAP values for a tree ensemble (Lundberg, Erion and Lee, 2018), computed per batch of rows within a task.

A leaf's contribution to a row's SHAP values depends only on which feature bounds on its path the row satisfies.
Contributions are therefore precomputed per leaf for every such bitmask, so explaining a row takes one lookup
per leaf (Yang, "Fast TreeSHAP", 2021).
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from math import comb, inf
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Node(NamedTuple):
    """A tree node. Rows with ``feature <= threshold`` go left; a leaf has ``left == -1``."""

    value: float
    rows: float
    left: int
    right: int
    feature: int
    threshold: float


class Leaf(NamedTuple):
    """A leaf reached when ``low < row[features] <= high``. ``parts`` holds contributions per bitmask of satisfied bounds."""

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    parts: np.ndarray
    expected: float


def leaves(
    tree: Mapping[int, Node], node_id: int = 0, path: Mapping[int, tuple] | None = None
) -> Iterator[Leaf]:
    """Yield the leaves under ``node_id``. ``path`` maps each feature to its accumulated bounds and cover ratio."""
    node, path = tree[node_id], path or {}
    if node.left == -1:
        low, high, cover_ratios = np.array(list(path.values())).reshape(-1, 3).T
        yield Leaf(
            np.array(list(path), int),
            low,
            high,
            node.value * _compute_leaf_contributions(cover_ratios),
            node.value * cover_ratios.prod(),
        )
        return
    low, high, cover_ratio = path.get(node.feature, (-inf, inf, 1.0))
    branches = {
        node.left: (low, min(high, node.threshold)),
        node.right: (max(low, node.threshold), high),
    }
    for child, bounds in branches.items():
        yield from leaves(
            tree,
            child,
            {
                **path,
                node.feature: (*bounds, cover_ratio * tree[child].rows / node.rows),
            },
        )


def _compute_leaf_contributions(cover_ratios: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a product of factors: 0 or 1 for a present feature, the cover ratio for an absent one."""
    n = len(cover_ratios)
    in_bounds = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    coalition_weights = np.array([1 / (n * comb(n - 1, size)) for size in range(n)])
    contributions = np.empty(in_bounds.shape)
    for feature in range(n):
        sums_by_size = np.zeros(in_bounds.shape)
        sums_by_size[:, 0] = 1
        for other in set(range(n)) - {feature}:
            sums_by_size = (
                sums_by_size * cover_ratios[other]
                + np.roll(sums_by_size, 1, axis=1) * in_bounds[:, [other]]
            )
        contributions[:, feature] = (in_bounds[:, feature] - cover_ratios[feature]) * (
            sums_by_size @ coalition_weights
        )
    return contributions


def compute_shapley_values(rows: np.ndarray, all_leaves: Sequence[Leaf]) -> np.ndarray:
    """Return SHAP values with shape ``(n_rows, n_features)``."""
    columns = np.ascontiguousarray(rows.T)
    shap_values = np.zeros(columns.shape)
    # There are few distinct bounds across leaves, so evaluate each comparison once.
    bounds = {
        bound
        for leaf in all_leaves
        for side in (leaf.low, leaf.high)
        for bound in zip(leaf.features, side)
    }
    le_masks = {
        (feature, bound): (columns[feature] <= bound).view(np.uint8)
        for feature, bound in bounds
    }
    for leaf in all_leaves:
        bitmask = np.zeros(len(rows), np.min_scalar_type(len(leaf.parts) - 1))
        for feature, low, high in zip(
            leaf.features[::-1], leaf.low[::-1], leaf.high[::-1]
        ):
            bitmask += bitmask
            bitmask += (
                le_masks[feature, high] > le_masks[feature, low]
                if low > -inf
                else le_masks[feature, high]
            )
        bitmask = bitmask.astype(np.intp)
        for feature, contributions in zip(leaf.features, leaf.parts.T):
            shap_values[feature] += contributions.take(bitmask)
    return shap_values.T
