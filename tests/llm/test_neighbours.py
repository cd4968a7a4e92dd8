import logging
import math
import re
from dataclasses import replace

import numpy as np
import pytest

from basketlake.llm.neighbours import SearchSettings, nearest_neighbours
from tests.helpers import rows

SCHEMA = "vec_id long, embedding array<double>, score int"


def test_calibration_meets_target_recall_on_unseen_queries_with_few_probes(
    spark, caplog
):
    rng = np.random.default_rng(10)
    points = rng.normal(size=(40, 8))[rng.integers(40, size=3000)] + 0.4 * rng.normal(
        size=(3000, 8)
    )
    points[2000:] = points[0]
    vectors_df = spark.createDataFrame(
        [(i, point, 0) for i, point in enumerate(points.tolist())], SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    settings = SearchSettings(
        branching=4, leaf_rows=16, sample_numbers=8 * 1500, probes=100
    )
    with caplog.at_level(logging.INFO, "basketlake.llm.neighbours"):
        actual = rows(nearest_neighbours(vectors_df, queries_df, 10, settings))
    n_probes, n_leaves = map(
        int, re.search(r"visiting (\d+) of (\d+)", caplog.text).groups()
    )
    assert n_probes < n_leaves / 4

    distances = np.linalg.norm(points[::5, None] - points, axis=2)
    distances[np.arange(600), np.arange(0, 3000, 5)] = np.inf
    ground_truth = {
        (5 * i, neighbour_id)
        for i, row in enumerate(distances)
        for neighbour_id in np.argsort(row, kind="stable")[:10]
    }
    assert [(query_id, rank) for query_id, rank, _, _ in actual] == [
        (q, r) for q in range(0, 3000, 5) for r in range(1, 11)
    ]
    assert (
        np.mean(
            [
                (query_id, neighbour_id) in ground_truth
                for query_id, _, neighbour_id, _ in actual
                if query_id < 2000
            ]
        )
        >= 0.9
    )
    assert all(
        score == pytest.approx(distances[query_id // 5, neighbour_id])
        for query_id, _, neighbour_id, score in actual
    )
    assert [
        neighbour_id for query_id, _, neighbour_id, _ in actual if query_id == 2005
    ] == [0, *range(2000, 2005), *range(2006, 2010)]
    assert actual == rows(
        nearest_neighbours(
            vectors_df,
            queries_df,
            10,
            replace(settings, tile_rows=200, tile_queries=60),
        )
    )


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_vectors = [[1.0, 0.0], [1.0, 3.0], [1.0, -3.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    input_rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(valid_vectors + invalid_vectors)
    ]
    vectors_df = spark.createDataFrame([*input_rows, (None, [1.0, 1.0], 0)], SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df.union(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert rows(neighbours_df) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]
    assert (
        rows(
            nearest_neighbours(
                vectors_df.filter("vec_id = 0"), vectors_df.filter("vec_id = 0")
            )
        )
        == []
    )
    assert (
        nearest_neighbours(vectors_df.limit(0), vectors_df).dtypes
        == neighbours_df.dtypes
    )
