"""User purchase history. Orders have no timestamp, so each user's history is sorted by order number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.silver.zone import Silver

PRIOR, TRAIN, TEST = "prior", "train", "test"
USER_PRODUCT_KEY = ["user_id", "product_id"]


def filter_by_eval_set(orders: DataFrame, *eval_sets: str) -> DataFrame:
    """Return the orders whose ``eval_set`` exactly matches one of ``eval_sets``."""
    return orders.filter(F.col("eval_set").isin(*eval_sets))


def chronological_sort_key(*extra_columns: str) -> Column:
    """Build a struct that sorts by order number (nulls first), then order id, with ``extra_columns`` appended."""
    return F.struct("order_number", "order_id", *extra_columns)


def numeric_sort_key() -> Column:
    """Build a numeric key with the same ordering as ``chronological_sort_key``.

    A numeric key allows hash aggregation, whereas a struct forces sort-based aggregation.
    """
    return F.expr(
        "CAST(coalesce(order_number, -2147483649L) AS DECIMAL(10)) * 18446744073709551616BD + order_id"
    )


def get_latest_orders(
    orders: DataFrame, per: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the latest order for each user, or for each group defined by ``per``."""
    extra_columns = [
        name
        for name in orders.columns
        if name not in (*per, "order_number", "order_id")
    ]
    return (
        orders.groupBy(*per)
        .agg(F.max(chronological_sort_key(*extra_columns)).alias("latest"))
        .select(*per, "latest.*")
    )


def purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join order lines to their orders on ``order_id``."""
    return lookup_join(lines, orders, "order_id", "inner")


def with_basket_size(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``basket_size``, the order's line count; null if it has no lines."""
    return orders.join(
        lines.groupBy("order_id").agg(F.count("*").alias("basket_size")),
        "order_id",
        "left",
    )


def purchase_history(silver: Silver) -> DataFrame:
    """Return all prior order lines with their user, order timing and, if available, product name and categories."""
    prior_purchases = purchases(
        filter_by_eval_set(silver.orders, PRIOR).drop("eval_set"), silver.prior_lines
    )
    product_columns = ["product_name_clean", "aisle", "department"]
    products = broadcast_if_small(
        silver.products.select("product_id", *product_columns)
    )
    return lookup_join(prior_purchases, products, "product_id").select(
        *prior_purchases.columns, *product_columns
    )


def interaction_matrix(silver: Silver) -> DataFrame:
    """Count each user's prior orders containing each product. Pairs with no purchases are omitted."""
    prior_purchases = purchases(
        filter_by_eval_set(silver.orders, PRIOR), silver.prior_lines
    )
    return prior_purchases.groupBy(*USER_PRODUCT_KEY).agg(
        F.count("*").alias("purchase_count")
    )


def count_prior_orders(orders: DataFrame) -> DataFrame:
    """Return ``n_prior_orders`` for every user, including users with a count of 0."""
    return orders.groupBy("user_id").agg(
        F.count_if(F.col("eval_set") == PRIOR).alias("n_prior_orders")
    )
