"""Batch responses for a table of requests. Each function handles the requests for one ``route``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.frames import record
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.operators.paging import paginate
from basketlake.recommend.content import neighbour_lists
from basketlake.tables import PRODUCTS

DEFAULT_PAGE_SIZE = 500
MAX_PAGE_SIZE = 1_000
DEFAULT_SIMILAR_LIMIT = 10


def get_product_details(
    requests: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the product and raw labels for each ``detail`` request, with ``found`` false if there is no match.

    The lookup tables must have one row per id.
    """
    details = lookup_join(
        lookup_join(products.select(*PRODUCTS.columns), aisles, "aisle_id"),
        departments,
        "department_id",
    )
    detail_requests = requests.filter(F.col("route") == "detail").select(
        "request_id", "product_id"
    )
    return lookup_join(
        detail_requests, details.withColumn("found", F.lit(True)), "product_id"
    ).select(
        "request_id",
        "product_id",
        F.col("found").isNotNull().alias("found"),
        "product_name",
        "aisle_id",
        "aisle",
        "department_id",
        "department",
    )


def get_listing_pages(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the total match count and page of product ids for each ``listing`` request. Null filters are ignored."""
    no_filter = F.lit(None).cast("bigint")
    department = F.col("department_id")
    aisle = F.col("aisle_id")
    listing_requests = requests.filter(F.col("route") == "listing").select(
        "request_id",
        F.coalesce("page", F.lit(1)).alias("page"),
        F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)).alias("page_size"),
        record(department_id=department, aisle_id=aisle).alias("listing"),
    )
    # A product appears in up to four listings: with or without each of the department and aisle filters.
    listing_keys = [
        record(department_id=department_key, aisle_id=aisle_key)
        for department_key in (no_filter, department)
        for aisle_key in (no_filter, aisle)
    ]
    entries = products.select(
        F.explode(F.array_distinct(F.array(*listing_keys))).alias("listing"),
        F.col("product_id").alias("id"),
    )
    is_valid = (F.col("page") >= 1) & F.col("page_size").between(1, MAX_PAGE_SIZE)
    return paginate(listing_requests, entries, MAX_PAGE_SIZE).select(
        "request_id",
        "page",
        "page_size",
        is_valid.alias("valid"),
        F.when(is_valid, F.col("total")).alias("total"),
        F.when(is_valid, F.col("ids")).alias("product_ids"),
    )


def similar_products(requests: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the top ``k`` precomputed neighbours for each ``similar`` request; empty for an unknown product or ``k < 1``."""
    similar_requests = requests.filter(F.col("route") == "similar").select(
        "request_id",
        "product_id",
        F.coalesce("k", F.lit(DEFAULT_SIMILAR_LIMIT)).alias("k"),
    )
    similar_ids = F.coalesce("similar_ids", F.array())
    top_k_ids = F.slice(
        similar_ids, 1, F.least(F.greatest("k", F.lit(0)), F.array_size(similar_ids))
    )
    max_k_by_product = broadcast_if_small(
        similar_requests.groupBy("product_id").agg(F.max("k").alias("depth"))
    )
    requested_neighbours = neighbours.join(max_k_by_product, "product_id").filter(
        F.col("rank") <= F.col("depth")
    )
    responses = lookup_join(
        similar_requests, neighbour_lists(requested_neighbours), "product_id"
    )
    return responses.select(
        "request_id", "product_id", "k", top_k_ids.alias("similar_ids")
    )
