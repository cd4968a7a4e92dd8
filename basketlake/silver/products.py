"""Cleaning transformations for the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.rules import present
from basketlake.functions.text import normalize_label, normalize_name
from basketlake.operators.dedup import latest_per_key
from basketlake.operators.frames import conform_to_schema
from basketlake.operators.joins import lookup_join
from basketlake.silver.rules import get_valid_rows
from basketlake.sources.bronze import RawData
from basketlake.tables import AISLES, DEPARTMENTS, DIMENSIONS, PRODUCTS, RUN_DATE, Table


def current_products(bronze: DataFrame) -> DataFrame:
    """Return each product's latest row with a non-null ID and name, without normalising its values."""
    return latest_per_key(get_valid_rows(bronze, PRODUCTS), PRODUCTS.key, RUN_DATE)


def get_current_labels(bronze: DataFrame, dimension: Table) -> DataFrame:
    """Return the latest raw label for each aisle or department. One row per ID prevents join fan-out."""
    labels_df = conform_to_schema(bronze, dimension.bronze_columns).filter(
        present(dimension.key)
    )
    return latest_per_key(labels_df, dimension.key, RUN_DATE)


def get_raw_labels(raw: RawData) -> dict[str, DataFrame]:
    """Return the latest raw labels of both dimensions, keyed by ``aisles`` and ``departments``."""
    return {
        table.name: get_current_labels(raw.read(table), table) for table in DIMENSIONS
    }


def with_clean_label(
    products_df: DataFrame, bronze: DataFrame, dimension: Table
) -> DataFrame:
    """Add the normalised aisle or department label, or null where the join key is null or unmatched."""
    label_column = dimension.text_column
    labels_df = get_current_labels(bronze, dimension).withColumn(
        label_column, normalize_label(label_column)
    )
    return lookup_join(products_df, labels_df, list(dimension.key))


def clean_products(
    products_df: DataFrame, aisles_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Return one row per product, with its raw and normalised names and its aisle and department labels."""
    labelled_df = with_clean_label(
        with_clean_label(current_products(products_df), aisles_df, AISLES),
        departments_df,
        DEPARTMENTS,
    )
    return labelled_df.select(
        "product_id",
        "product_name",
        normalize_name("product_name").alias("product_name_clean"),
        "aisle_id",
        "aisle",
        "department_id",
        "department",
    )


def compute_label_coverage(products_df: DataFrame) -> DataFrame:
    """Return one row with the product count, the missing aisle and department label counts, and a warning flag."""
    counts_df = products_df.agg(
        F.count("*").alias("n_products"),
        F.count_if(F.col("aisle").isNull()).alias("no_aisle"),
        F.count_if(F.col("department").isNull()).alias("no_department"),
    )
    return counts_df.withColumn("warn", F.col("no_aisle") + F.col("no_department") > 0)
