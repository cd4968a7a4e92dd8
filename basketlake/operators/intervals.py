"""Sessionization of timestamped events into intervals separated by inactivity gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)


def events_to_intervals(
    events: DataFrame, key: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events to ``(start, end, n_events)`` per key and tumbling window of length ``gap``.

    Events in one window cannot be more than ``gap`` apart, so ``merge_intervals`` loses no information. Each key
    has one row per window, regardless of its event count.
    """
    time_bucket = F.floor(F.unix_micros(time_col) / (gap // _MICROSECOND)).alias(
        "_stretch"
    )
    return (
        events.groupBy(*key, time_bucket)
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            F.count("*").alias("n_events"),
        )
        .drop("_stretch")
    )


def merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    gap: timedelta,
    count_cols: Sequence[str] = ("n_events",),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart. The result can be merged again."""
    window = Window.partitionBy(*key).orderBy("start", "end")
    latest_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    idle_micros = F.unix_micros("start") - F.unix_micros(latest_end)
    return (
        intervals.withColumn(
            "_opens", F.when(idle_micros > gap // _MICROSECOND, 1).otherwise(0)
        )
        .withColumn("_burst", F.sum("_opens").over(window))
        .groupBy(*key, "_burst")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *[F.sum(name).alias(name) for name in count_cols]
        )
        .drop("_burst")
    )
