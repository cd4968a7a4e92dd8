"""Helpers for document spans: zero-based, half-open intervals ``[start, end)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per ``doc_id``, computing ``aggregates`` over each merged span's rows."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("island")
    )


def collect_spans() -> Column:
    """Aggregate a document's non-empty spans into a sorted array, whose size is bounded by the document length."""
    return F.sort_array(
        F.collect_list(F.when(F.col("end") > F.col("start"), F.struct("start", "end")))
    )


def span_gaps(spans: Column, doc_length: Column) -> Column:
    """Return the ``start`` and ``length`` of the gaps before, between and after sorted, disjoint spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(doc_length))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
