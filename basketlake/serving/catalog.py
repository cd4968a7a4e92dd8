"""Catalog views for serving: sorted dimension lists and paginated JSON product listings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.frames import union_with_label
from basketlake.operators.ranking import (
    collect_ordered,
    with_position,
    with_position_in_group,
)
from basketlake.serving.answers import MAX_PAGE_SIZE
from basketlake.session import materialize
from basketlake.sources.lake import Lake
from basketlake.tables import PRODUCTS

CATALOG_PAGES = "catalog_pages"


def build_dimension_lists(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named dimension tables into ``(dimension, id, label, position)``, each numbered by ascending id."""
    rows = union_with_label(
        {name: table.toDF("id", "label") for name, table in dimensions.items()},
        "dimension",
    )
    numbered = with_position_in_group(rows, "dimension", ["id"])
    return numbered.select("dimension", "id", "label", F.col("position").cast("int"))


def filter_products(
    products: DataFrame, department_id: int | None = None, aisle_id: int | None = None
) -> DataFrame:
    """Filter products by department, aisle or both. Only ``None`` disables a filter; 0 is a valid id."""
    for column, value in {"department_id": department_id, "aisle_id": aisle_id}.items():
        if value is not None:
            products = products.filter(F.col(column) == value)
    return products


def get_page(products: DataFrame, page: int, page_size: int) -> DataFrame:
    """Return one page of products by ascending id, with the overall count as ``total``. Pages past the end are empty."""
    _check_page_sizes([page_size])
    if page < 1:
        raise ValueError("pages are numbered from 1")
    numbered = _with_position_and_total(products)
    return (
        numbered.filter(F.ceil(F.col("position") / page_size) == page)
        .drop("position")
        .orderBy("product_id")
    )


def build_json_pages(products: DataFrame, page_sizes: Sequence[int]) -> DataFrame:
    """Paginate all products by ascending id for each page size, with each page's JSON envelope as ``body``."""
    _check_page_sizes(page_sizes)
    pages = (
        _with_position_and_total(products)
        .withColumn("page_size", F.explode(F.lit(sorted(set(page_sizes)))))
        .groupBy(
            "page_size",
            F.ceil(F.col("position") / F.col("page_size")).cast("int").alias("page"),
            "total",
        )
        .agg(collect_ordered(F.struct(*PRODUCTS.columns), "position").alias("items"))
    )
    body = F.to_json(
        F.struct("total", "page", "page_size", "items"), {"ignoreNullFields": "false"}
    )
    return pages.withColumns(
        {"product_ids": F.col("items.product_id"), "body": body}
    ).drop("items")


def _with_position_and_total(products: DataFrame) -> DataFrame:
    numbered = with_position(products.select(*PRODUCTS.columns), ["product_id"])
    return numbered.withColumn("total", numbered.agg(F.count("*")).scalar())


def _check_page_sizes(page_sizes: Sequence[int]) -> None:
    if not all(1 <= size <= MAX_PAGE_SIZE for size in page_sizes):
        raise ValueError(f"page sizes must lie between 1 and {MAX_PAGE_SIZE}")


def export_pages(
    lake: Lake, products: DataFrame, page_sizes: Sequence[int]
) -> DataFrame:
    """Overwrite ``exports/catalog_pages`` with one JSON line per page, and return the pages."""
    pages = materialize(build_json_pages(products, page_sizes))
    lake.export_lines(CATALOG_PAGES, pages.select("page_size", "body"), ["page_size"])
    return pages
