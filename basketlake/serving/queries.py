"""Queries for catalog responses and exports, each computed from a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession
from basketlake.serving import answers, catalog
from basketlake.silver.products import current_products, get_raw_labels
from basketlake.sources.bronze import RawExports
from basketlake.sources.lake import Lake
from basketlake.tables import PRODUCTS

EXPORTED_PAGE_SIZES = (answers.DEFAULT_PAGE_SIZE, 5)


def product_detail_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the response to each product detail request."""
    raw = RawExports(spark, sf_dir)
    return answers.get_product_details(
        raw.requests(), current_products(raw.read(PRODUCTS)), **get_raw_labels(raw)
    )


def product_listing_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the response to each product listing request."""
    raw = RawExports(spark, sf_dir)
    return answers.get_listing_pages(
        raw.requests(), current_products(raw.read(PRODUCTS))
    )


def list_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all aisles and departments with their raw labels, numbered by ascending id."""
    return catalog.build_dimension_lists(get_raw_labels(RawExports(spark, sf_dir)))


def json_page_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the full catalog as JSON pages for each size in ``EXPORTED_PAGE_SIZES``."""
    products = current_products(RawExports(spark, sf_dir).read(PRODUCTS))
    return catalog.export_pages(Lake.scratch(spark), products, EXPORTED_PAGE_SIZES)
