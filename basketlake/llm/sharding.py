"""Assigns documents to shards balanced on bytes, tokens and rows simultaneously, using vector bin packing.

Each document group is represented by its fractions of the three totals. Groups are processed largest first, and each
is assigned to the shard whose residual capacity has the highest dot product with it (Panigrahy et al., 2011).

To parallelise this, groups are bucketed into tiers of similar size, and each tier is hash-partitioned (the ``lane``
column) with a bounded number of groups per partition. Each partition packs its groups into its share of the capacity
left by earlier tiers. Only the shard loads are carried from one tier to the next.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.corpus import deduplicate_by_key, repartition_if_small, stored
from basketlake.operators.frames import union_all
from basketlake.operators.joins import lookup_join
from basketlake.operators.ranking import with_position_in_group

MEASURES = ("size", "tokens", "rows")
# Weight of each measure in the dot product. Bytes take priority when a large group prevents balancing all three.
MEASURE_WEIGHTS = (16.0, 4.0, 1.0)
GROUPS_PER_PARTITION = 50_000
_TIER_RATIO = 64
# Caps how far a group's share of a shard's tokens or rows can exceed its share of the bytes. Otherwise a large group
# of empty texts would keep other groups out of a shard that is far from full.
_MAX_EXCESS = 0.1


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
    lane_groups: int = GROUPS_PER_PARTITION,
) -> DataFrame:
    """Return each document's ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot`` within the shard.

    ``size`` is the UTF-8 byte length plus one for a separator; a null text is treated as empty. Documents with the
    same ``group`` key (the text by default) share a shard, even if that exceeds its capacity. ``tokens`` defaults to
    the whitespace-delimited word count. Slots are consecutive from 0 in ``doc_id`` order, and the result is
    independent of input partitioning.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    text = F.coalesce("text", F.lit(""))
    group_key = text if group is None else F.to_json(F.struct(group.alias("key")))
    n_tokens = (
        F.regexp_count(text, F.lit(r"\S+"))
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    doc_stats = repartition_if_small(deduplicate_by_key(documents)).select(
        "doc_id",
        F.unhex(F.sha2(group_key, 256)).substr(1, 16).alias("group"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        n_tokens.cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    doc_stats = stored(doc_stats, "measured")
    assigned = lookup_join(
        doc_stats, _assign_groups(doc_stats, n_shards, lane_groups), "group", "inner"
    ).drop("group")
    ranked = with_position_in_group(assigned, "shard", ["doc_id"])
    return ranked.select(
        "doc_id",
        "size",
        "tokens",
        "text_crc32",
        "shard",
        (F.col("position") - 1).alias("slot"),
    )


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents as Parquet partitioned by shard. Within a shard, file name order matches slot order."""
    df = (
        deduplicate_by_key(documents)
        .drop("shard", "slot")
        .join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    )
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_groups(doc_stats: DataFrame, n_shards: int, lane_groups: int) -> DataFrame:
    """Assign each ``group`` to a ``shard``."""
    sums = [F.sum(name).alias(name) for name in MEASURES]
    counted = doc_stats.withColumn("rows", F.lit(1))
    totals = counted.agg(*sums).first()
    fractions = {name: F.col(name) / (totals[name] or 1) for name in MEASURES}
    tier = F.greatest(
        F.floor(-F.log(float(_TIER_RATIO), F.greatest(*MEASURES))), F.lit(1)
    )
    groups = stored(
        counted.groupBy("group")
        .agg(*sums)
        .withColumns(fractions)
        .withColumn("tier", tier),
        "groups",
    )

    schema = "group binary, size double, tokens double, rows double, shard int"
    capacity = np.full((n_shards, len(MEASURES)), 1 / n_shards)

    def pack(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, capacity.clip(0))

    assignments = []
    for tier_id, n_groups in sorted(groups.groupBy("tier").count().collect()) or [
        (1, 1)
    ]:
        partition_id = F.pmod(
            F.xxhash64("group"), F.lit(math.ceil(n_groups / lane_groups))
        )
        partitions = (
            groups.filter(F.col("tier") == tier_id)
            .withColumn("lane", partition_id)
            .groupBy("lane")
        )
        assigned = stored(partitions.applyInArrow(pack, schema), "placed")
        for shard, *load in (
            assigned.groupBy("shard")
            .agg(*(_deterministic_sum(name) for name in MEASURES))
            .collect()
        ):
            capacity[shard] -= load
        assignments.append(assigned.select("group", "shard"))
    return union_all(assignments)


def _deterministic_sum(col_name: str) -> Column:
    """Sum as decimal so the result is independent of row order and shard assignments are reproducible."""
    return F.sum(F.col(col_name).cast("decimal(22, 20)")).cast("double")


def _pack_partition(partition: pa.Table, capacity: np.ndarray) -> pa.Table:
    partition = partition.sort_by("group")
    demands = np.column_stack([partition[name].to_numpy() for name in MEASURES])
    demands = np.minimum(demands, demands[:, :1] + _MAX_EXCESS / len(capacity))
    residual = (
        capacity
        / np.maximum(capacity.sum(axis=0), np.finfo(float).tiny)
        * demands.sum(axis=0)
    )
    # Rotate the starting shard per partition so that ties do not always favour the same shard.
    shard_offset = partition["lane"][0].as_py()
    residual = np.roll(residual, -shard_offset, axis=0)
    weighted_demands = demands * MEASURE_WEIGHTS
    shards = np.empty(len(demands), np.int32)
    for group in np.argsort(-weighted_demands.sum(axis=1), kind="stable"):
        best_shard = (residual @ weighted_demands[group]).argmax()
        residual[best_shard] = np.maximum(residual[best_shard] - demands[group], 0)
        shards[group] = (best_shard + shard_offset) % len(capacity)
    return partition.select(["group", *MEASURES]).append_column(
        "shard", pa.array(shards)
    )
