"""Batch pagination of sorted listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.operators.ranking import collect_ordered, with_position


def paginate(requests: DataFrame, entries: DataFrame, largest_page: int) -> DataFrame:
    """Return the page of ``(listing, id)`` entries for each ``(listing, page, page_size)`` request.

    Adds ``total``, the size of the listing, and ``ids``, the page's ids in ascending order. Entries are sorted
    globally and grouped into overlapping buckets of ``2 * largest_page`` rows. Every page fits in one bucket, so
    each request needs a single lookup, regardless of the listing's size or how many requests refer to it.
    """
    numbered = with_position(entries, ["listing", "id"]).withColumn(
        "position", F.col("position") - 1
    )
    listing_ranges = numbered.groupBy("listing").agg(
        F.min("position").alias("_first"), F.count("*").alias("_total")
    )
    bucket_id = F.floor(F.col("position") / largest_page)
    buckets = (
        numbered.withColumn("_shelf", F.explode(F.array(bucket_id - 1, bucket_id)))
        .groupBy("_shelf")
        .agg(collect_ordered("id", "position").alias("_ids"))
    )

    offset = (F.col("page").cast("bigint") - 1) * F.col("page_size")
    start = F.col("_first") + offset
    length = F.least("page_size", zero_if_null("_total") - offset)
    bucketed_requests = lookup_join(
        requests, broadcast_if_small(listing_ranges), "listing"
    ).withColumn(
        "_shelf", F.when((offset >= 0) & (length > 0), F.floor(start / largest_page))
    )
    page_ids = F.slice(
        "_ids", (start % largest_page + 1).cast("int"), length.cast("int")
    )
    return lookup_join(bucketed_requests, broadcast_if_small(buckets), "_shelf").select(
        *requests.columns,
        zero_if_null("_total").alias("total"),
        F.when(F.col("_shelf").isNotNull(), page_ids).otherwise(F.array()).alias("ids"),
    )
