"""Exact-size random sampling that is reproducible on any cluster."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null
from basketlake.operators.frames import with_expensive_columns
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.session import materialize

DEFAULT_SEED = 42
ROWS_PER_BAND = 10_000


def with_sample_flag(
    df: DataFrame,
    key: Sequence[str],
    sample_size: Callable[[Column], Column],
    seed: int,
    strata: Sequence[str] = (),
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Add a ``drawn`` flag that is true for exactly ``sample_size(n)`` of the ``n`` rows in each stratum.

    The rows with the lowest seeded hash of their unique ``key`` are sampled. Large strata are split into
    hash ranges (bands) that are ranked separately, so no task sorts much more than ``rows_per_band`` rows
    of a stratum. ``df`` is scanned more than once and should be cheap to read.
    """
    key_hash = F.xxhash64(F.lit(seed), *key)
    hashed = with_expensive_columns(
        df, _stratum=F.struct(F.lit(0), *strata), _ticket=key_hash
    )
    stratum_sizes = hashed.groupBy("_stratum").agg(F.count("*").alias("_size"))
    large_strata = materialize(stratum_sizes.filter(F.col("_size") > rows_per_band))
    if large_strata.isEmpty():
        # Hashes do not compress, so compute them after the shuffle.
        partitioned = (
            df.repartition(*strata).withColumn("_ticket", key_hash)
            if strata
            else hashed
        )
        window = Window.partitionBy(*strata or ["_stratum"])
        is_sampled = F.row_number().over(
            window.orderBy("_ticket", *key)
        ) <= sample_size(F.count("*").over(window))
        return partitioned.select(*df.columns, is_sampled.alias("drawn"))

    normalized_hash = F.col("_ticket") / float(1 << 64) + 0.5
    banded = lookup_join(
        hashed, broadcast_if_small(large_strata), "_stratum"
    ).withColumn(
        "_band", F.floor(normalized_hash * zero_if_null("_size") / rows_per_band)
    )
    preceding_bands = (
        Window.partitionBy("_stratum")
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_offsets = (
        banded.filter(F.isnotnull("_size"))
        .groupBy("_stratum", "_band")
        .count()
        .select(
            "_stratum", "_band", F.sum("count").over(preceding_bands).alias("_before")
        )
    )
    band_window = Window.partitionBy("_stratum", "_band")
    ranked = banded.withColumns(
        {
            "_in_band": F.row_number().over(band_window.orderBy("_ticket", *key)),
            "_size": F.coalesce("_size", F.count("*").over(band_window)),
        }
    ).join(band_offsets, ["_stratum", "_band"], "left")
    is_sampled = zero_if_null("_before") + F.col("_in_band") <= sample_size(
        F.col("_size")
    )
    return ranked.select(*df.columns, is_sampled.alias("drawn"))
