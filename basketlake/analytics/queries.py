"""Profiling and reporting queries that run on a directory of raw exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlake.analytics import profiles, shopping
from basketlake.gold.history import purchase_history
from basketlake.operators.frames import union_with_label
from basketlake.session import map_concurrently
from basketlake.silver.products import current_products, with_clean_label
from basketlake.silver.zone import Silver
from basketlake.sources.bronze import RawExports
from basketlake.tables import ALL_TABLES, DEPARTMENTS, PRODUCTS


def _profile_stored_tables(
    raw: RawExports, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    stored_dfs = map_concurrently(raw.as_stored, ALL_TABLES)
    return union_with_label(
        {
            table.export_name: profile_fn(df)
            for table, df in zip(ALL_TABLES, stored_dfs)
        },
        "table_name",
    )


def _get_product_departments(raw: RawExports) -> DataFrame:
    return with_clean_label(
        current_products(raw.read(PRODUCTS)), raw.read(DEPARTMENTS), DEPARTMENTS
    )


def table_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row and column counts of the six raw tables."""
    return _profile_stored_tables(RawExports(spark, sf_dir), profiles.shape)


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data type, null count and NaN count of every raw column."""
    return _profile_stored_tables(RawExports(spark, sf_dir), profiles.column_profile)


def key_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute join key overlap and cardinality between the raw tables."""
    return profiles.key_cardinality(RawExports(spark, sf_dir))


def global_reorder_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the reorder rate across all prior order lines."""
    return shopping.reorder_rate(Silver.of_exports(spark, sf_dir).prior_lines)


def reorder_rate_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the reorder rate for each department."""
    raw = RawExports(spark, sf_dir)
    return shopping.reorder_rate_by(
        Silver.of_raw(raw).prior_lines, _get_product_departments(raw), "department"
    )


def orders_by_eval_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cleaned orders per evaluation set to verify a load."""
    return shopping.orders_by_eval_set(Silver.of_exports(spark, sf_dir).orders)


def orders_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of order counts per user."""
    return shopping.orders_per_user(Silver.of_exports(spark, sf_dir).orders)


def order_time_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orders by day of week and hour, including all subtotals."""
    return shopping.order_time_patterns(Silver.of_exports(spark, sf_dir).orders)


def product_long_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by purchase count and compute their cumulative share of purchases."""
    return shopping.rank_products_by_purchases(
        Silver.of_exports(spark, sf_dir).prior_lines
    )


def click_funnel_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the view, add-to-cart and purchase funnel for each department."""
    raw = RawExports(spark, sf_dir)
    return shopping.click_funnel_by(
        Silver.of_raw(raw).events, _get_product_departments(raw), "department"
    )


def buyer_reach_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct buyers per aisle, per department and overall."""
    return shopping.estimate_buyer_reach(
        purchase_history(Silver.of_exports(spark, sf_dir))
    )
