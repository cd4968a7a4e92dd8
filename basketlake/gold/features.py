"""User, product and user-product features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null
from basketlake.functions.text import has_term
from basketlake.gold.history import (
    USER_PRODUCT_KEY,
    PRIOR,
    TEST,
    TRAIN,
    get_latest_orders,
    count_prior_orders,
    numeric_sort_key,
    filter_by_eval_set,
    purchases,
    with_basket_size,
)
from basketlake.operators.frames import record, union_all
from basketlake.operators.joins import lookup_join
from basketlake.operators.ranking import with_position
from basketlake.silver.clicks import PURCHASE, VIEW, is_event_type
from basketlake.silver.zone import Silver
from basketlake.tables import ORDERS, PRODUCTS

ORGANIC = "organic"
_CATEGORIES = ("department", "aisle")


def pair_totals(condition: Column, sort_key: Column) -> Column:
    """Aggregate a user-product pair's purchases matching ``condition`` into a struct.

    ``sort_key`` determines which order is the latest.
    """
    sort_key = F.when(condition, sort_key)
    return record(
        n_purchases=F.count_if(condition),
        n_reordered=F.sum(F.when(condition, F.col("reordered"))),
        cart_positions=F.sum(F.when(condition, F.col("add_to_cart_order"))),
        last_order_id=F.max_by("order_id", sort_key),
        days_since_last_purchase=F.max_by("days_since_prior_order", sort_key).cast(
            "double"
        ),
    )


def user_totals(history: DataFrame) -> DataFrame:
    """Compute each user's order count (including empty orders) and mean ``basket_size`` (excluding them)."""
    return history.groupBy("user_id").agg(
        F.count("*").alias("n_prior_orders"),
        F.avg("basket_size").alias("user_avg_order_size"),
    )


def product_totals(pairs: DataFrame) -> DataFrame:
    """Roll up ``pair_totals`` into each product's purchase count, reorder rate and mean cart position."""
    n_purchases = F.sum("n_purchases")
    return pairs.groupBy("product_id").agg(
        n_purchases.alias("n_purchases"),
        (F.sum("n_reordered") / n_purchases).alias("product_global_reorder_rate"),
        (F.sum("cart_positions") / n_purchases).alias("add_to_cart_order_mean"),
    )


def with_reorder_rate(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join ``pairs`` to ``users`` and add the fraction of each user's orders that contain the product."""
    joined = lookup_join(pairs, users, "user_id", "inner")
    return joined.withColumn(
        "user_product_reorder_rate", F.col("n_purchases") / F.col("n_prior_orders")
    )


class CatalogFeatures:
    """The organic flag and label-encoded categories for a product catalog.

    A label's code is its index among the distinct labels in code point order. Null labels and unknown products
    get the next unused code. ``codes`` holds the mapping as ``(category, label, code)``, with a null label for
    that fallback code.
    """

    def __init__(self, products: DataFrame):
        labels = (
            products.unpivot([], list(_CATEGORIES), "category", "label")
            .dropna()
            .distinct()
        )
        indexed = with_position(labels, ["category", "label"])
        category_stats = (
            indexed.groupBy("category").agg(F.min("position"), F.count("*")).collect()
        )
        index_ranges = {
            category: (offset, n_labels)
            for category, offset, n_labels in category_stats
        }
        encoded = products.withColumn(
            "is_organic", has_term("product_name_clean", ORGANIC).cast("int")
        )
        self._if_unknown = {"is_organic": 0}
        mappings = []
        for category in _CATEGORIES:
            offset, self._if_unknown[f"{category}_encoded"] = index_ranges.get(
                category, (0, 0)
            )
            codes = indexed.filter(F.col("category") == category).select(
                F.col("label").alias(category),
                (F.col("position") - offset).cast("int").alias(f"{category}_encoded"),
            )
            encoded = lookup_join(encoded, codes, category)
            unknown_code = F.lit(self._if_unknown[f"{category}_encoded"])
            all_codes = codes.union(
                products.sparkSession.range(1).select(F.lit(None), unknown_code)
            )
            mappings.append(
                all_codes.select(F.lit(category), "*").toDF("category", "label", "code")
            )
        self.codes = union_all(mappings)
        self._coded = encoded.select("product_id", *self._if_unknown)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``is_organic``, ``department_encoded`` and ``aisle_encoded`` by joining on ``product_id``."""
        return lookup_join(df, self._coded, "product_id").fillna(self._if_unknown)


def remap_category_codes(
    df: DataFrame, source_codes: DataFrame, target_codes: DataFrame
) -> DataFrame:
    """Re-encode categories from ``source_codes`` to ``target_codes``. Unseen labels get the target's unknown code."""
    for category in _CATEGORIES:
        column = f"{category}_encoded"
        source, target = (
            codes.filter(F.col("category") == category).select("label", "code")
            for codes in (source_codes, target_codes)
        )
        unknown_code = target.filter(F.isnull("label")).first().code
        mapping = (
            source.toDF("label", column)
            .join(target.toDF("label", "_code"), "label")
            .drop("label")
        )
        remapped = lookup_join(df, mapping, column).withColumn(
            column, F.coalesce("_code", F.lit(unknown_code))
        )
        df = remapped.select(df.columns)
    return df


def click_totals(events: DataFrame) -> DataFrame:
    """Aggregate views, purchases and last event time per user and product. Counts are additive across batches."""
    return (
        events.filter(F.col("product_id").isNotNull())
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.count_if(is_event_type(VIEW)).alias("session_view_count"),
            F.count_if(is_event_type(PURCHASE)).alias("purchase_events"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def with_purchase_ratio(totals: DataFrame) -> DataFrame:
    """Add purchases per view to ``click_totals``; null if there are no views."""
    return totals.withColumn(
        "view_to_purchase_ratio", F.try_divide("purchase_events", "session_view_count")
    )


def click_features(events: DataFrame) -> DataFrame:
    """Compute clickstream view counts, purchase counts and their ratio per user and product."""
    return with_purchase_ratio(click_totals(events)).drop("last_event_ts")


def user_product_features(silver: Silver) -> DataFrame:
    """Compute each pair's reorder rate, latest order and the gap in days before that order, over all prior orders."""
    orders = silver.pin(ORDERS.name).orders
    prior_purchases = purchases(filter_by_eval_set(orders, PRIOR), silver.prior_lines)
    totals = prior_purchases.groupBy(*USER_PRODUCT_KEY).agg(
        pair_totals(F.lit(True), numeric_sort_key()).alias("totals")
    )
    pairs = with_reorder_rate(
        totals.select(*USER_PRODUCT_KEY, "totals.*"), count_prior_orders(orders)
    )
    return pairs.select(
        *USER_PRODUCT_KEY,
        "n_purchases",
        "user_product_reorder_rate",
        "last_order_id",
        "days_since_last_purchase",
    )


def user_features(silver: Silver) -> DataFrame:
    """Compute each user's prior order count and mean basket size, and add their target order, if any."""
    orders = silver.pin(ORDERS.name).orders
    basket_sizes = user_totals(
        with_basket_size(filter_by_eval_set(orders, PRIOR), silver.prior_lines)
    ).drop("n_prior_orders")
    targets = get_latest_orders(filter_by_eval_set(orders, TRAIN, TEST)).select(
        "user_id",
        F.col("order_id").alias("target_order_id"),
        F.col("eval_set").alias("target_eval_set"),
        "order_dow",
        "order_hour_of_day",
    )
    return (
        count_prior_orders(orders)
        .join(basket_sizes, "user_id", "left")
        .join(targets, "user_id", "left")
    )


def product_features(silver: Silver) -> DataFrame:
    """Compute features for every product that appears in the catalog or in a prior order."""
    catalog = silver.pin(PRODUCTS.name).products
    lines = purchases(filter_by_eval_set(silver.orders, PRIOR), silver.prior_lines)
    column_renames = {"reordered": "n_reordered", "add_to_cart_order": "cart_positions"}
    totals = product_totals(
        lines.withColumnsRenamed(column_renames).withColumn("n_purchases", F.lit(1))
    )
    products = totals.join(catalog.select("product_id"), "product_id", "full")
    return CatalogFeatures(catalog).add_to(
        products.withColumn("n_purchases", zero_if_null("n_purchases"))
    )
