import math
from itertools import permutations

import numpy as np
import pytest

from basketlake.gold.features import CatalogFeatures
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.reorder import queries
from basketlake.reorder.tree_shapley import Node, leaves, compute_shapley_values
from basketlake.silver.zone import Silver
from tests.helpers import rows, select

REORDER_RATE_COLUMN = "user_product_reorder_rate"


@pytest.fixture(scope="module")
def feature_rows(spark, medium) -> ReorderRows:
    return ReorderRows(Silver.of_exports(spark, medium))


def test_shapley_values_match_brute_force_mean_over_feature_permutations():
    tree = {
        0: Node(0, 100, 1, 2, 0, 0.5),
        1: Node(0, 70, 3, 4, 1, 0.3),
        2: Node(4.0, 30, -1, -1, -1, 0),
        3: Node(0, 25, 5, 6, 0, 0.2),
        4: Node(0, 45, 7, 8, 2, 0.6),
        **{
            idx: Node(value, n, -1, -1, -1, 0)
            for idx, value, n in [(5, -1, 5), (6, 2, 20), (7, 0.5, 40), (8, -3, 5)]
        },
    }

    def expected_value(row, coalition, idx=0) -> float:
        node = tree[idx]
        if node.left == -1:
            return node.value
        if node.feature in coalition:
            return expected_value(
                row,
                coalition,
                node.left if row[node.feature] <= node.threshold else node.right,
            )
        return (
            sum(
                expected_value(row, coalition, child) * tree[child].rows
                for child in (node.left, node.right)
            )
            / node.rows
        )

    samples = np.random.default_rng(0).integers(0, 10, (40, 4)) / 10
    expected = np.zeros(samples.shape)
    for perm in permutations(range(4)):
        for i, feature in enumerate(perm):
            contributions = [
                expected_value(row, perm[: i + 1]) - expected_value(row, perm[:i])
                for row in samples
            ]
            expected[:, feature] += np.array(contributions) / math.factorial(4)
    assert compute_shapley_values(samples, list(leaves(tree))) == pytest.approx(
        expected
    )
    assert sum(leaf.expected for leaf in leaves(tree)) == pytest.approx(
        expected_value(None, ())
    )
