"""Skew-tolerant joins, and diagnostics that profile a join without running it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null, total
from basketlake.session import materialize

BROADCAST_BYTES = 128 << 20
_BYTES_PER_ROW = 64

# Coalescing to more partitions than a table has moves no data; it only hides the partitioning from the planner.
_MAX_PARTITIONS = 1 << 20


class DuplicateKeyError(ValueError):
    """Raised when a table has duplicate keys, which would multiply rows in a join."""


def require_unique(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Return ``df`` if it has one row per key, and raise ``DuplicateKeyError`` otherwise."""
    if (
        n_duplicate_keys := df.groupBy(*key)
        .count()
        .agg(F.count_if(F.col("count") > 1))
        .first()[0]
    ):
        raise DuplicateKeyError(
            f"{n_duplicate_keys} keys come more than once in {name}"
        )
    return df


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join ``facts``, which may be arbitrarily skewed, to a lookup table with few rows per key.

    Spark broadcasts ``lookup`` if it is small enough, and otherwise splits the skewed partitions of ``facts``. Skew
    join optimization only applies when both sides are shuffled for the join. A table just aggregated by the join
    key would skip that shuffle, so its partitioning is hidden from the planner first.
    """
    return facts.join(lookup.coalesce(_MAX_PARTITIONS), on, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within ``BROADCAST_BYTES``.

    Spark overestimates the size of an aggregate over a large table. Without the hint, it would shuffle the other
    side of the join before learning the actual size, and a low-cardinality key would then limit parallelism.
    """
    materialized = materialize(df)
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is at most ``BROADCAST_BYTES``."""
    size_bytes = (
        stored.selectExpr(
            f"sum(octet_length(string(struct(*))) + {_BYTES_PER_ROW})"
        ).first()[0]
        or 0
    )
    return size_bytes <= BROADCAST_BYTES


def find_orphan_rows(
    children: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``children`` whose key contains no nulls and has no match in ``parents``."""
    return lookup_join(
        children.dropna(subset=list(key)),
        parents.select(*key).distinct(),
        list(key),
        "left_anti",
    )


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for every value of ``key`` on either side, including null."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    return tagged_keys.groupBy(key).agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )


def compute_key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with matched, left-only and right-only key counts and each side's maximum rows per key.

    Null keys are excluded.
    """
    in_left = F.col("left_rows") > 0
    in_right = F.col("right_rows") > 0
    counts = count_rows_per_key(left, right, key).filter(F.col(key).isNotNull())
    return counts.agg(
        F.count_if(in_left & in_right).alias("matched_keys"),
        F.count_if(~in_right).alias("left_only_keys"),
        F.count_if(~in_left).alias("right_only_keys"),
        zero_if_null(F.max("left_rows")).alias("max_left_rows"),
        zero_if_null(F.max("right_rows")).alias("max_right_rows"),
    )


def compute_left_join_size(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with the input, output and unmatched row counts that a left join would have.

    It uses per-key counts, so its cost does not depend on the join's fan-out.
    """
    is_matched = F.col(key).isNotNull() & (F.col("right_rows") > 0)
    return count_rows_per_key(left, right, key).agg(
        total("left_rows").alias("rows_in"),
        total(
            F.col("left_rows") * F.when(is_matched, F.col("right_rows")).otherwise(1)
        ).alias("rows_out"),
        total(F.when(~is_matched, F.col("left_rows"))).alias("unmatched_rows"),
    )
