"""Ranks, row numbers and running totals that avoid shuffling a whole table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.numbers import quantize_score, total
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.session import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits each group to ``k``
    rows per task before the shuffle, which reduces skew from hot keys.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_by_score(
    df: DataFrame, group_col: str, candidate_col: str, k: int, score_col: str = "score"
) -> DataFrame:
    """Return the top ``k`` candidates per group by descending score at six decimals, breaking ties by lowest id."""
    return top_k(df, [group_col], [quantize_score(score_col).desc(), candidate_col], k)


def collect_ordered(value: Column | str, position_col: str) -> Column:
    """Aggregate a group's values into an array sorted by ``position_col``. Use only for groups of bounded size."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(position_col, value.alias("value"))))[
        "value"
    ]


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a 1-based global row number. ``order_by`` must define a total order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    (row_offset,) = _get_partition_offsets(sorted_df, F.count("*"))
    return sorted_df.withColumn("position", row_offset + F.col("_row") + 1).drop(
        "_slice", "_row"
    )


def with_position_in_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size`` per non-null ``group_col`` value. Supports groups of any size."""
    numbered = with_position(df, [group_col, *order_by])
    group_ranges = numbered.groupBy(group_col).agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
    joined = lookup_join(numbered, broadcast_if_small(group_ranges), group_col, "inner")
    return joined.withColumn("position", F.col("position") - F.col("_first") + 1).drop(
        "_first"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Add ``position`` and ``running_total``, the cumulative sum of the integer column ``count_col``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_offset, sum_offset = _get_partition_offsets(
        sorted_df, F.count("*"), total(count_col)
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sorted_df.withColumns(
        {
            "position": row_offset + F.col("_row") + 1,
            "running_total": sum_offset + F.sum(count_col).over(window),
        }
    ).drop("_slice", "_row")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort. The result is materialized because Spark resamples the bounds on every evaluation."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_row": row_index})
    )


def _get_partition_offsets(sorted_df: DataFrame, *aggregates: Column) -> list[Column]:
    """Return each integer aggregate's total over all preceding partitions. Collects one row per partition."""
    totals = {
        row[0]: row[1:]
        for row in sorted_df.groupBy("_slice").agg(*aggregates).collect()
    }
    offsets = []
    for i in range(len(aggregates)):
        per_partition = (
            totals[part_id][i] if part_id in totals else 0
            for part_id in range(max(totals, default=0))
        )
        literals = ", ".join(
            f"{value}L" for value in accumulate(per_partition, initial=0)
        )
        offsets.append(F.expr(f"array({literals})[_slice]"))
    return offsets
