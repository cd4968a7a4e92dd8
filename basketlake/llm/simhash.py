"""Near-duplicate detection using SimHash fingerprints and one-wildcard segment signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs in at
most one bit. Distinct fingerprints that share a segment value form a *bucket*. Each bucket emits one signature per
segment bit, with that bit as a wildcard, and an equi-join on the signatures finds buckets that are one bit apart.
A signature belongs to at most two buckets, so the join has no hot keys. Each bucket is then compared with itself
and its neighbours in blocks of bounded size, and each task emits only a spanning forest of the matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.components import connected_components, spanning_links
from basketlake.llm.corpus import (
    deduplicate_by_key,
    repartition_if_small,
    stored,
    exclude_documents,
)
from basketlake.operators.frames import record
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.session import get_fan_out_partitions

HASH_SEED = 42
BLOCK_SIZE = 8192
_BATCH_SHINGLES = (1 << 16) - 1
_BATCH_PAIRS = 1 << 20
_BUCKET_KEY = ["segment", "value"]


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Texts with no words, including nulls,
    have fingerprint 0 and are matched as usual. ``block_size`` bounds the work per task without affecting the result.
    """
    texts = repartition_if_small(deduplicate_by_key(documents.select("doc_id", "text")))
    fingerprints = texts.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(
        stored(fingerprints, "fingerprints"), max_distance, block_size
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster."""
    clusters = near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(
        deduplicate_by_key(documents),
        clusters.filter(F.col("doc_id") != F.col("component_id")),
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash: the bits set in more than half of the XXH64 word shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, with only A-Z lower-cased. A text shorter than ``shingle_words`` words forms
    a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``. The input is read twice."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("node")
        ),
        "distinct",
    )
    members = nodes.select("node", "fingerprint", F.inline(_segments(max_distance)))
    buckets = members.groupBy(*_BUCKET_KEY, "last_bit").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks"),
        F.bit_and("fingerprint").alias("always"),
        F.bit_or("fingerprint").alias("ever"),
    )
    buckets = stored(buckets, "cells")
    tiles = _build_tiles(
        _candidate_bucket_pairs(buckets, max_distance),
        _split_into_blocks(members, buckets),
    )
    edges = tiles.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "one long, other long"
    )

    roots = nodes.join(connected_components(edges), "node", "left")
    components = roots.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return lookup_join(fingerprints, components, "fingerprint", "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digest, join = xxhash.xxh64_intdigest, b" ".join
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while hashes := [
        digest(join(shingle), HASH_SEED)
        for shingle in islice(shingles, _BATCH_SHINGLES)
    ]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _segments(max_distance: int) -> Column:
    """Split the fingerprint into segments, each identified by its lowest bit index, with other bits masked out."""
    n_segments = max_distance // 2 + 1
    segments = []
    for low, high in pairwise(
        64 * index // n_segments for index in range(n_segments + 1)
    ):
        mask = F.shiftleft(
            F.shiftrightunsigned(F.lit(-1).cast("long"), 64 - (high - low)), low
        )
        segments.append(
            record(
                segment=low,
                last_bit=high - 1,
                value=F.col("fingerprint").bitwiseAND(mask),
            )
        )
    return F.array(*segments)


def _candidate_bucket_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the bucket pairs that may contain a match: self-pairs and pairs that share a wildcard signature."""
    variants = buckets.withColumn(
        "bit", F.explode(F.sequence("segment", "last_bit"))
    ).withColumn("signature", F.expr("value | shiftleft(1L, bit)"))
    bit_unset = variants.filter("value != signature").select(
        "bit", "signature", "segment", "blocks", "always", "ever"
    )
    bit_set = variants.filter("value = signature").selectExpr(
        "bit",
        "signature",
        "blocks AS other_blocks",
        "always AS other_always",
        "ever AS other_ever",
    )
    distance_lower_bound = F.expr(
        "bit_count(always & ~other_ever | other_always & ~ever)"
    )
    neighbour_pairs = bit_unset.join(bit_set, ["signature", "bit"]).filter(
        distance_lower_bound <= max_distance
    )
    return neighbour_pairs.selectExpr(
        "segment",
        "signature ^ shiftleft(1L, bit) AS value",
        "blocks",
        "signature AS other_value",
        "other_blocks",
    ).union(
        buckets.filter("always != ever").select(
            *_BUCKET_KEY, "blocks", "value", "blocks"
        )
    )


def _split_into_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Hash-partition each bucket's members into the number of blocks given by its ``blocks`` column."""
    large_buckets = broadcast_if_small(
        buckets.filter("blocks > 1").select(*_BUCKET_KEY, "blocks")
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast(
        "int"
    )
    grouped = lookup_join(members, large_buckets, _BUCKET_KEY).groupBy(
        *_BUCKET_KEY, block.alias("block")
    )
    return grouped.agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))


def _build_tiles(bucket_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row (tile) per pair of blocks.

    Block ids are paired before the members are joined, so a large bucket's tiles are distributed across partitions.
    """
    tile_keys = (
        bucket_pairs.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .filter("value != other_value OR block <= other_block")
    )
    others = blocks.toDF("segment", "other_value", "other_block", "others")
    tiles = tile_keys.join(blocks, [*_BUCKET_KEY, "block"]).join(
        others, ["segment", "other_value", "other_block"]
    )
    n_partitions = get_fan_out_partitions(bucket_pairs.sparkSession)
    return tiles.repartition(
        n_partitions, "value", "block", "other_value", "other_block"
    ).select("members", "others")


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, n_buffered = [], 0
    for batch in tiles:
        for edges in _iter_matching_pairs(batch, max_distance):
            edge_buffer.append(edges)
            n_buffered += edges.shape[1]
            if n_buffered > _BATCH_PAIRS:
                yield _build_spanning_forest(edge_buffer)
                edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield _build_spanning_forest(edge_buffer)


def _iter_matching_pairs(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    for (nodes, hashes), (other_nodes, other_hashes) in zip(
        _unpack_blocks(tiles["members"]), _unpack_blocks(tiles["others"])
    ):
        step = max(1, _BATCH_PAIRS // len(other_nodes))
        for start in range(0, len(nodes), step):
            rows, cols = np.nonzero(
                np.bitwise_count(hashes[start : start + step, None] ^ other_hashes)
                <= max_distance
            )
            if len(rows):
                yield np.stack([nodes[start + rows], other_nodes[cols]])


def _unpack_blocks(blocks: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    nodes = blocks.values.field("node").to_numpy()
    fingerprints = blocks.values.field("fingerprint").to_numpy().view(np.uint64)
    for start, end in pairwise(blocks.offsets.to_pylist()):
        yield nodes[start:end], fingerprints[start:end]


def _build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(spanning_links(*np.concatenate(edges, axis=1))), ["one", "other"]
    )
