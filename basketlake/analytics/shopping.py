"""Reports on cleaned orders, order lines and click events.

Facts are aggregated by product before the catalog join, so it shuffles one row per product rather than per line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import total
from basketlake.operators.frames import record
from basketlake.operators.joins import lookup_join
from basketlake.operators.ranking import with_position, with_running_total
from basketlake.session import materialize
from basketlake.silver.clicks import (
    ADD_TO_CART,
    PURCHASE,
    SESSION_KEY,
    VIEW,
    is_event_type,
)

# 2^14 registers give a standard error below 1%.
HLL_LG_CONFIG_K = 14


def _line_count_aggs() -> list[Column]:
    return [F.count("*").alias("n_lines"), total("reordered").alias("n_reordered")]


def _with_reorder_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("reorder_rate", F.try_divide("n_reordered", "n_lines"))


def reorder_rate(lines: DataFrame) -> DataFrame:
    """Return the fraction of order lines that are reorders as a single-row DataFrame."""
    return _with_reorder_rate(lines.agg(*_line_count_aggs()))


def reorder_rate_by(lines: DataFrame, products: DataFrame, label_col: str) -> DataFrame:
    """Compute the reorder rate by ``label_col``. Unmatched products and null labels are grouped under null."""
    return _with_reorder_rate(
        _sum_by_label(
            lines.groupBy("product_id").agg(*_line_count_aggs()), products, label_col
        )
    )


def _sum_by_label(counts: DataFrame, products: DataFrame, label_col: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in counts.columns if name != "product_id"]
    return (
        counts.join(products.select("product_id", label_col), "product_id", "left")
        .groupBy(label_col)
        .agg(*sums)
    )


def orders_by_eval_set(orders: DataFrame) -> DataFrame:
    """Count orders by exact ``eval_set`` value and number the rows in sort order."""
    counts = orders.groupBy("eval_set").agg(F.count("*").alias("n_orders"))
    numbered = with_position(counts, [F.asc_nulls_last("eval_set")])
    return numbered.withColumn("position", F.col("position").cast("int"))


def orders_per_user(orders: DataFrame) -> DataFrame:
    """Return the number of users for each order count."""
    order_counts = orders.groupBy("user_id").agg(F.count("*").alias("n_orders"))
    return order_counts.groupBy("n_orders").agg(F.count("*").alias("n_users"))


def order_time_patterns(orders: DataFrame) -> DataFrame:
    """Count orders by day of week and hour. A null marks a subtotal over that dimension."""
    return orders.cube("order_dow", "order_hour_of_day").agg(
        F.count("*").alias("n_orders")
    )


def rank_products_by_purchases(lines: DataFrame) -> DataFrame:
    """Rank purchased products by purchase count and compute their cumulative share of purchases."""
    counts = lines.groupBy("product_id").agg(F.count("*").alias("purchases"))
    ranked = with_running_total(
        counts, [F.desc("purchases"), "product_id"], "purchases"
    )
    cum_share = F.col("running_total") / ranked.agg(F.sum("purchases")).scalar()
    return ranked.select(
        "product_id",
        "purchases",
        F.col("position").alias("rank"),
        cum_share.alias("cum_share"),
    )


def click_funnel_by(
    events: DataFrame, products: DataFrame, label_col: str
) -> DataFrame:
    """Compute the view, add-to-cart and purchase funnel by ``label_col``, counting session-product pairs."""
    key_cols = [*SESSION_KEY, "product_id"]
    steps = (
        events.filter(is_event_type(VIEW, ADD_TO_CART, PURCHASE))
        .select(*key_cols, "event_type", "event_ts")
        .dropna()
    )
    steps = materialize(steps)
    viewed = (
        steps.groupBy(*key_cols)
        .agg(
            F.min(F.when(is_event_type(VIEW), F.col("event_ts"))).alias("first_view"),
            F.max(F.when(is_event_type(PURCHASE), F.col("event_ts"))).alias(
                "last_purchase"
            ),
        )
        .filter(F.col("first_view").isNotNull())
    )
    added_to_cart = (
        lookup_join(steps.filter(is_event_type(ADD_TO_CART)), viewed, key_cols, "inner")
        .filter(F.col("event_ts") >= F.col("first_view"))
        .groupBy(*key_cols)
        .agg(
            (F.count_if(F.col("last_purchase") >= F.col("event_ts")) > 0).alias(
                "bought"
            )
        )
    )
    counts = (
        viewed.join(added_to_cart, key_cols, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_looks"),
            F.count("bought").alias("n_carted"),
            F.count_if("bought").alias("n_bought"),
        )
    )
    return _sum_by_label(counts, products, label_col).withColumn(
        "conversion", F.col("n_bought") / F.col("n_looks")
    )


def estimate_buyer_reach(history: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders per aisle, per department and overall.

    A single scan of the history builds HyperLogLog sketches for each aisle-department pair. All three levels
    are computed by merging those sketches, which avoids shuffling user or order IDs.
    """
    sketches = history.groupBy("aisle", "department").agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("buyers"),
        F.hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
    )
    aggs = [
        total("n_lines").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    ]
    levels = F.inline(
        F.array(
            *[
                record(level=level, label=F.col(level))
                for level in ("aisle", "department")
            ]
        )
    )
    subtotals = (
        sketches.select("*", levels)
        .filter(F.col("label").isNotNull())
        .groupBy("level", "label")
        .agg(*aggs)
    )
    return subtotals.union(
        sketches.agg(F.lit("all").alias("level"), F.lit("all").alias("label"), *aggs)
    )
