"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample and every row is assigned to a leaf. An exact search is then run for a bounded
sample of probe queries, and the number of leaves visited per query, in best-bin-first order, is increased until the
probes reach the target recall. Rows and queries are cogrouped into tiles of bounded size, keyed by ``shelf`` (a group
of consecutive leaves), ``part`` (a salt that splits groups with many rows) and ``lane`` (a salt that splits groups
with many queries).
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrays import batch_slices, lists, segment_ids, run_starts
from basketlake.llm.corpus import deduplicate_by_key, repartition_if_small, stored
from basketlake.llm.kmeans_tree import KMeansTree
from basketlake.operators.ranking import top_k

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_TILE_KEY = ["shelf", "part", "lane"]
_BATCH_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the nearest neighbour search.

    ``sample_numbers`` caps the total vector components in the training sample, and ``probes`` caps the number of
    calibration queries. ``tile_rows`` and ``tile_queries`` limit memory per task and do not affect the result.
    """

    recall: float = 0.95
    branching: int = 32
    leaf_rows: int = 48
    sample_numbers: int = 1 << 21
    probes: int = 256
    tile_rows: int = 4096
    tile_queries: int = 512
    seed: int = 42


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the
    exact distance as ``score``. A query never matches the row with its own id. If there are fewer than ``k`` other
    rows, all are returned, and ties go to the smaller id. Vectors are dropped if they are null, all zeros, not of the
    most common dimension, or contain a null or non-finite component. For duplicate ids, the greatest row is kept.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    most_common_dim = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dim, n_vectors = most_common_dim or (0, 0)
    vectors, queries = (df.filter(F.size("vector") == dim) for df in (vectors, queries))
    queries = stored(queries, "queries")
    if not (n_queries := queries.count()):
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    sample = _sample(
        vectors, n_vectors, max(1, settings.sample_numbers // dim), settings.seed
    )
    tree = KMeansTree(
        _to_matrix(sample), settings.branching, settings.leaf_rows, settings.seed
    )
    index = repartition_if_small(vectors).mapInArrow(
        partial(_assign_leaves, tree=tree), "id long, vector array<double>, leaf int"
    )
    index = stored(index, "index")
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, count in index.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = count

    leaves_per_query = _calibrate(
        tree,
        index,
        _sample(queries, n_queries, settings.probes, settings.seed),
        k,
        settings,
    )
    candidates = _search(
        tree, index, leaf_sizes, queries, leaves_per_query, k, settings
    )
    return top_k(candidates, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    rows = deduplicate_by_key(df.select("vec_id", "embedding"), "vec_id", "embedding")
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    return rows.filter(
        F.forall("vector", lambda x: F.abs(x) < math.inf)
        & F.exists("vector", lambda x: x != 0)
    )


def _sample(rows: DataFrame, n_rows: int, max_rows: int, seed: int) -> pa.Table:
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n_rows))
    return (
        rows.filter(sample_key < 2 * max_rows + 32)
        .orderBy(sample_key, "id")
        .limit(max_rows)
        .toArrow()
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)


def _assign_leaves(
    batches: Iterator[pa.RecordBatch], tree: KMeansTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("leaf", pa.array(tree.leaves_of(_to_matrix(batch))))


def _calibrate(
    tree: KMeansTree,
    index: DataFrame,
    probes: pa.Table,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return how many leaves to visit for the probes' mean recall, minus two standard errors, to reach the target."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        all_pairs = [(np.arange(probes.num_rows), slice(None))]
        for batch in batches:
            for offset in range(0, batch.num_rows, settings.tile_rows):
                yield from _find_k_nearest(
                    probes, batch.slice(offset, settings.tile_rows), all_pairs, k
                ).to_batches()

    ground_truth = top_k(
        index.mapInArrow(brute_force_search, _RESULT_SCHEMA),
        ["query_id"],
        ["score", "vec_id"],
        k,
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    leaf_ranks = [
        np.argsort(list(tree.best_bins(vector)))[true_leaves[probe_id]]
        for probe_id, vector in zip(probes["id"].to_pylist(), _to_matrix(probes))
        if probe_id in true_leaves
    ]
    leaves_per_query = 1
    while leaf_ranks and leaves_per_query < tree.n_leaves:
        recalls = np.array([(ranks < leaves_per_query).mean() for ranks in leaf_ranks])
        if (
            recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
            >= settings.recall
        ):
            log.info(
                "visiting %d of %d leaves gives the probes recall %.3f",
                leaves_per_query,
                tree.n_leaves,
                recalls.mean(),
            )
            break
        leaves_per_query = math.ceil(1.1 * leaves_per_query)
    return leaves_per_query


def _search(
    tree: KMeansTree,
    index: DataFrame,
    leaf_sizes: np.ndarray,
    queries: DataFrame,
    leaves_per_query: int,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's ``k`` nearest rows per visited tile. Both broadcast tables have at most one row per leaf."""
    leaf_groups = list(batch_slices(leaf_sizes, settings.tile_rows))
    leaf_to_group = segment_ids(
        np.array([group.stop - group.start for group in leaf_groups])
    )
    parts_per_group = np.array(
        [
            max(1, math.ceil(leaf_sizes[group].sum() / settings.tile_rows))
            for group in leaf_groups
        ]
    )
    group_lookup = pa.table(
        {"leaf": np.arange(tree.n_leaves, dtype=np.int32), "shelf": leaf_to_group}
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                np.full(batch.num_rows, leaves_per_query * len(batch["vector"][0])),
                _BATCH_ELEMENTS,
            ):
                selected_leaves = [
                    np.sort(
                        _select_leaves(tree, leaf_sizes, query, leaves_per_query, k)
                    )
                    for query in _to_matrix(batch[chunk])
                ]
                query_idx, leaves = segment_ids(
                    np.array([len(leaves) for leaves in selected_leaves])
                ), np.concatenate(selected_leaves)
                starts = run_starts(
                    query_idx * len(leaf_groups) + leaf_to_group[leaves]
                )
                group_ids = leaf_to_group[leaves[starts]]
                route_columns = [
                    group_ids,
                    parts_per_group[group_ids],
                    lists(np.append(starts, len(leaves)), leaves),
                ]
                names = ["id", "vector", "shelf", "parts", "leaves"]
                yield pa.record_batch(
                    [*batch[chunk].take(query_idx[starts]).columns, *route_columns],
                    names,
                )

    schema = "id long, vector array<double>, shelf long, parts long, leaves array<long>"
    routes = stored(
        repartition_if_small(queries).mapInArrow(route_queries, schema), "routes"
    )
    salt_counts = routes.groupBy("shelf", "parts").agg(
        F.ceil(F.count("*") / settings.tile_queries).alias("lanes")
    )
    salt_counts = salt_counts.toArrow()
    spark = index.sparkSession
    salted_rows = index.join(
        F.broadcast(
            spark.createDataFrame(
                group_lookup.join(salt_counts, "shelf", join_type="inner")
            )
        ),
        "leaf",
    )
    salted_rows = salted_rows.select(
        "id",
        "vector",
        "leaf",
        "shelf",
        _hash_bucket("parts").alias("part"),
        _explode_buckets("lanes").alias("lane"),
    )
    salted_queries = routes.drop("parts").join(
        F.broadcast(spark.createDataFrame(salt_counts)), "shelf"
    )
    salted_queries = salted_queries.select(
        "*",
        _explode_buckets("parts").alias("part"),
        _hash_bucket("lanes").alias("lane"),
    )
    return (
        salted_queries.groupBy(*_TILE_KEY)
        .cogroup(salted_rows.groupBy(*_TILE_KEY))
        .applyInArrow(partial(_search_tile, k=k), _RESULT_SCHEMA)
    )


def _hash_bucket(count_column: str) -> Column:
    return F.pmod(F.xxhash64("id"), count_column)


def _explode_buckets(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1))


def _select_leaves(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray, min_leaves: int, k: int
) -> list[int]:
    """Return the first ``min_leaves`` leaves, plus any more needed to cover ``k`` rows excluding a self-match."""
    leaves, n_rows = [], 0
    for leaf in tree.best_bins(query):
        leaves.append(leaf)
        n_rows += leaf_sizes[leaf]
        if len(leaves) >= min_leaves and n_rows > k:
            break
    return leaves


def _search_tile(queries: pa.Table, rows: pa.Table, *, k: int) -> pa.Table:
    rows = rows.sort_by("leaf")
    row_leaves = rows["leaf"].to_numpy()
    query_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    query_idx = segment_ids(pc.list_value_length(queries["leaves"]).to_numpy())
    blocks = (
        (
            query_idx[query_leaves == leaf],
            slice(*np.searchsorted(row_leaves, [leaf, leaf + 1])),
        )
        for leaf in np.unique(query_leaves)
    )
    return _find_k_nearest(queries, rows, blocks, k)


def _find_k_nearest(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    blocks: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest rows within ``blocks``, given as (query indices, row slice) pairs."""
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    query_idx = row_idx = np.empty(0, np.int64)
    distances = np.empty(0)
    if len(query_ids) and len(row_ids):
        query_vectors = _to_matrix(queries)
        row_vectors = _to_matrix(rows)
        query_idx, row_idx = _find_candidate_pairs(
            query_vectors, row_vectors, blocks, query_ids[:, None] == row_ids, k
        )
        distances = np.empty(len(query_idx))
        for chunk in batch_slices(
            np.full(len(query_idx), query_vectors.shape[1]), _BATCH_ELEMENTS
        ):
            distances[chunk] = np.sqrt(
                np.square(
                    query_vectors[query_idx[chunk]] - row_vectors[row_idx[chunk]]
                ).sum(axis=1)
            )
    order = np.lexsort((row_ids[row_idx], distances, query_idx))
    top_idx = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    columns = [
        query_ids[query_idx[top_idx]],
        row_ids[row_idx[top_idx]],
        rows["leaf"].to_numpy()[row_idx[top_idx]],
        distances[top_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "leaf", "score"])


def _find_candidate_pairs(
    query_vectors: np.ndarray,
    row_vectors: np.ndarray,
    blocks: Iterable[tuple[np.ndarray, slice]],
    exclude_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) indices of the top-``k`` candidates by matrix multiplication, allowing for rounding error."""
    query_norms_sq = np.square(query_vectors).sum(axis=1)
    row_norms_sq = np.square(row_vectors).sum(axis=1)
    approx_scores = np.full(exclude_mask.shape, np.inf)
    for query_idx, row_slice in blocks:
        approx_scores[query_idx, row_slice] = (
            row_norms_sq[row_slice]
            - 2 * query_vectors[query_idx] @ row_vectors[row_slice].T
        )
    approx_scores[exclude_mask] = np.inf
    kth = min(k, len(row_vectors)) - 1
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] + 1e-12 * (
        query_norms_sq + row_norms_sq.max()
    )
    return np.nonzero((approx_scores <= threshold[:, None]) & (approx_scores < np.inf))
