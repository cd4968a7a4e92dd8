"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.corpus import stored
from basketlake.operators.joins import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return every non-root ``node`` with its ``root``, the smallest id in its connected component.

    ``input_edges`` has two id columns. No step increases the edge count, and a node's neighbours are only ever
    aggregated to their minimum, so even high-degree nodes can be processed across partitions.
    """
    id_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    ).filter("high > low")
    edges = stored(edges.distinct(), "links")
    while True:
        edges = stored(_small_star(_large_star(edges.select("high", "low"))), "stars")
        if not edges.filter("moved").count():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node while preserving connectivity. Used to shrink task output."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if it has one."""
    joined = lookup_join(edges, _min_neighbour(edges, "low"), "low")
    return joined.select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other lower neighbours to that neighbour."""
    is_rewired = F.col("low") != F.col("smallest")
    updated_edges = lookup_join(
        edges, _min_neighbour(edges, "high"), "high", "inner"
    ).select(
        F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        (F.col("moved") | is_rewired).alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
