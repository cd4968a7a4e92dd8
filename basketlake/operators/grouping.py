"""High-cardinality aggregation with a task size that is independent of the table size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import total

ROWS_PER_TASK = 400_000
SMALL_BYTES = 8 << 20
# Rows sampled per task to plan the partitioning. The sample only affects where a row is aggregated.
_SAMPLES_PER_TASK = 64


def aggregate_per_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*key).agg(*aggregates)`` for a nearly unique key. Large inputs are scanned more than once.

    By default, Spark hash-aggregates a whole split before the shuffle and a whole partition after it, both sized by
    the session config. This function first repartitions to about ``ROWS_PER_TASK`` rows per task. It partitions by the
    first key column, so a join or aggregate on that column needs no further shuffle. Hot values of that column use a
    regular ``groupBy``, which partitions by the full key and partially aggregates before the shuffle.
    """
    if (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= SMALL_BYTES
    ):
        return df.groupBy(*key).agg(*aggregates)

    partition_col = F.col(key[0])
    sample_counts = (
        df.select(partition_col)
        .sample(min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0), seed=0)
        .groupBy(partition_col)
        .count()
    )
    n_sampled, hot_keys = sample_counts.agg(
        total("count"),
        F.collect_list(F.when(F.col("count") > _SAMPLES_PER_TASK / 2, partition_col)),
    ).first()
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(n_sampled / _SAMPLES_PER_TASK),
    )

    def repartition_and_aggregate(source_df: DataFrame) -> DataFrame:
        return (
            source_df.repartition(n_partitions, partition_col)
            .groupBy(*key)
            .agg(*aggregates)
        )

    if not hot_keys:
        return repartition_and_aggregate(df)
    is_hot_key = partition_col.isin(hot_keys).eqNullSafe(True)
    return repartition_and_aggregate(df.filter(~is_hot_key)).union(
        df.filter(is_hot_key).groupBy(*key).agg(*aggregates)
    )
