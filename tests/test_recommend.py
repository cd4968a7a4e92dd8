import json
import os
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth
from basketlake.recommend import baskets, queries
from basketlake.session import materialize
from tests.exports import MAX_BIGINT
from tests.helpers import rows, select

RECOMMENDATION_SCHEMA = "user_id bigint, rank int, product_id bigint, score double"


@pytest.fixture(scope="module")
def mixed_baskets() -> list[set[int]]:
    """Return mostly small baskets with a common product, many duplicates of one basket, and a few very large ones."""
    rng = random.Random(9)
    small_baskets = [
        {0, *rng.choices(range(40), [1 / (i + 1) for i in range(40)], k=5)}
        for _ in range(200)
    ]
    large_baskets = [
        set(rng.sample(range(-5, 70), size)) for size in (75, 60, 40, 25, 20, 12)
    ]
    return (
        small_baskets + [{3, 11, 19, 27, 35, MAX_BIGINT}] * 70 + large_baskets + [{99}]
    )


def make_basket_lines(spark, all_baskets):
    lines = [
        (order_id, product_id)
        for order_id, basket in enumerate(all_baskets)
        for product_id in basket
    ]
    return materialize(
        spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    )


@pytest.mark.parametrize("giant_size", [100, 30, 8])
def test_bought_together_is_exact_for_any_large_basket_threshold(
    spark, mixed_baskets, giant_size
):
    pair_counts = Counter(
        pair for basket in mixed_baskets for pair in permutations(basket, 2)
    )
    expected = []
    for product_id in sorted({left for left, _ in pair_counts}):
        top_k = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == product_id
        )[:4]
        expected += [
            (product_id, rank, other_id, -neg_count)
            for rank, (neg_count, other_id) in enumerate(top_k, 1)
        ]
    result_df = baskets.bought_together(
        make_basket_lines(spark, mixed_baskets),
        k=4,
        chunk_size=8,
        giant_size=giant_size,
    )
    assert rows(result_df, "product_id", "rank", "other_id", "n_together") == expected


@pytest.mark.parametrize(("fewest", "one_in"), [(8, 2000), (2, 20)])
def test_frequent_itemsets_match_fp_growth(spark, mixed_baskets, fewest, one_in):
    n_baskets = len(mixed_baskets)
    baskets_df = spark.createDataFrame(
        [(list(basket),) for basket in mixed_baskets], "items array<bigint>"
    )
    expected = [
        (sorted(items), len(items), count, count / n_baskets)
        for items, count in FPGrowth(minSupport=7.5 / n_baskets)
        .fit(baskets_df)
        .freqItemsets.collect()
        if len(items) > 1 and count >= max(fewest, n_baskets / one_in)
    ]
    assert rows(
        baskets.find_frequent_itemsets(
            make_basket_lines(spark, mixed_baskets), fewest, one_in
        )
    ) == sorted(expected)
    assert max(size for _, size, _, _ in expected) == 6


def test_large_basket_pairs_are_not_materialized(spark, monkeypatch):
    size, materialized_id_counts = 1_000, []

    def materialize_and_count(df):
        df = materialize(df)
        if "rest" in df.columns:
            materialized_id_counts.append(df.selectExpr("sum(size(rest))").first()[0])
        return df

    monkeypatch.setattr(baskets, "materialize", materialize_and_count)
    triples = [list(range(start, start + 3)) for start in range(0, size - 2, 3)]
    actual = rows(
        baskets.find_frequent_itemsets(
            make_basket_lines(spark, [list(range(size)), *triples]), fewest=2
        ),
        "product_ids",
    )
    pairs = [
        [left, right]
        for triple in triples
        for left, right in permutations(triple, 2)
        if left < right
    ]
    assert [ids for (ids,) in actual] == sorted(triples + pairs)
    assert sum(materialized_id_counts) < 70 * size


def test_empty_input_yields_no_frequent_itemsets(spark, empty):
    assert rows(queries.frequent_product_sets(spark, empty)) == []
