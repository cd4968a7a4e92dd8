"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 8


class KMeansTree:
    """A tree of centroids fitted on ``sample``. Leaves are numbered depth first, so nearby leaves have adjacent ids.

    Each node is split into up to ``branching`` clusters until it has at most ``leaf_rows`` sample rows or contains
    only duplicates.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self._children: dict[int, tuple[int, np.ndarray]] = {}
        self._leaf_of: dict[int, int] = {}
        stack, n_nodes = [(0, sample)], 1
        while stack:
            node, vectors = stack.pop()
            centroids = _kmeans(
                vectors, min(branching, math.ceil(len(vectors) / leaf_rows)), rng
            )
            labels = _nearest_centroid(vectors, centroids)
            clusters = np.unique(labels)
            if len(clusters) < 2:
                self._leaf_of[node] = len(self._leaf_of)
                continue
            self._children[node] = (n_nodes, centroids[clusters])
            stack += [
                (n_nodes + child, vectors[labels == cluster])
                for child, cluster in enumerate(clusters)
            ]
            n_nodes += len(clusters)

    @property
    def n_leaves(self) -> int:
        return len(self._leaf_of)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by descending to the nearest child at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node in self._leaf_of:
                leaves[indices] = self._leaf_of[node]
                continue
            first_child, centroids = self._children[node]
            labels = _nearest_centroid(vectors[indices], centroids)
            stack += [
                (first_child + child, indices[labels == child])
                for child in np.unique(labels).tolist()
            ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, always expanding the queued node whose centroid is nearest to ``query``."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self._leaf_of:
                yield self._leaf_of[node]
                continue
            first_child, centroids = self._children[node]
            for child, distance in enumerate(
                np.square(centroids - query).sum(axis=1).tolist(), first_child
            ):
                heapq.heappush(queue, (distance, child))


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def _kmeans(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids. With k-means++ initialization, duplicate vectors get at most one seed."""
    centroids = [vectors[rng.integers(len(vectors))]]
    distances = np.full(len(vectors), np.inf)
    while len(centroids) < max_clusters:
        distances = np.minimum(
            distances, np.square(vectors - centroids[-1]).sum(axis=1)
        )
        if not 0 < distances.sum() < np.inf:
            break
        centroids.append(
            vectors[rng.choice(len(vectors), p=distances / distances.sum())]
        )
    centroids = np.array(centroids)
    for _ in range(_LLOYD_ITERATIONS if len(centroids) > 1 else 0):
        labels = _nearest_centroid(vectors, centroids)
        centroids = np.array(
            [vectors[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centroids
