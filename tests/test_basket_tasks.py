from collections import Counter
from itertools import permutations

import numpy as np

from basketlake.recommend.baskets import bought_together
from tests.helpers import rows, stages_run


def test_pairs_are_counted_within_partitions_with_bounded_task_size(spark):
    rng = np.random.default_rng(4)
    baskets = [
        [0, *(rng.choice(900, size, replace=False) + 1).tolist()]
        for size in [30] * 150 + [100]
    ]
    lines = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    top_pairs = {
        product_id: (other_id, n)
        for (product_id, other_id), n in sorted(
            pair_counts.items(), key=lambda item: (item[1], -item[0][1])
        )
    }

    with stages_run(spark) as stages:
        lines_df = spark.createDataFrame(lines, "order_id bigint, product_id bigint")
        actual = rows(
            bought_together(lines_df, 1, 40, pairs_per_task=5_000),
            "product_id",
            "other_id",
            "n_together",
        )
    assert actual == [
        (product_id, *top_pairs[product_id]) for product_id in sorted(top_pairs)
    ]
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(pair_counts) / 10
    assert max(stage.numTasks() for stage in stages) >= pair_counts.total() // 5_000 - 1
