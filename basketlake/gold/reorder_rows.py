"""Training, evaluation and scoring datasets for reorder models.

Each product a user bought before their target order is a candidate row, and the model predicts whether that order
contains it again. Using only the target order's own lines as candidates would leak the label.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null
from basketlake.gold import features
from basketlake.gold.history import (
    USER_PRODUCT_KEY,
    PRIOR,
    TEST,
    TRAIN,
    get_latest_orders,
    filter_by_eval_set,
    purchases,
    with_basket_size,
)
from basketlake.operators.frames import union_all
from basketlake.operators.joins import broadcast_if_small, lookup_join, require_unique
from basketlake.operators.ranking import with_position
from basketlake.session import (
    get_input_bytes,
    run_concurrently,
    store,
    ensure_min_shuffle_partitions,
)
from basketlake.silver.zone import Silver
from basketlake.tables import ORDERS, PRODUCTS, TRAIN_LINES, Table

ORDER_FEATURES = (
    "user_product_reorder_rate",
    "days_since_last_purchase",
    "user_avg_order_size",
    "product_global_reorder_rate",
    "add_to_cart_order_mean",
    "order_dow",
    "order_hour_of_day",
)
CATALOG_FEATURES = ("is_organic", "department_encoded", "aisle_encoded")
CLICK_FEATURES = ("session_view_count", "view_to_purchase_ratio")
FEATURES = (*ORDER_FEATURES, *CATALOG_FEATURES, *CLICK_FEATURES)
LINES_PER_SHARD = 100_000
LINES_PER_TASK = 1_000_000
# During sorting and aggregation, orders and clicks expand to as much as 30 times their file size.
FILE_BYTES_PER_TASK = 4 << 20
_COLUMNS = (*USER_PRODUCT_KEY, "target_order_id", *FEATURES)


class ReorderRows:
    """Builds feature rows for different target orders. Shared intermediates are computed once, on construction.

    Silver tables are checked for key uniqueness before being used as lookups. Duplicate keys, which would fan out
    the join, raise ``DuplicateKeyError``.
    """

    def __init__(self, silver: Silver):
        self._silver, events = silver, silver.events
        ensure_min_shuffle_partitions(
            events.sparkSession,
            ceil(get_input_bytes(silver.orders, events) / FILE_BYTES_PER_TASK),
        )
        _, self._catalog, clicks = run_concurrently(
            self._place_orders,
            lambda: features.CatalogFeatures(self._checked(PRODUCTS)),
            lambda: store(
                features.click_features(events).select(
                    *USER_PRODUCT_KEY, *CLICK_FEATURES
                )
            ),
        )
        self._pairs = store(self._pair_totals(clicks))

    def for_fitting(self) -> DataFrame:
        """Build labelled rows from prior orders only: each user's last one is the target, the rest are history."""
        pairs = self._pairs.select(
            *USER_PRODUCT_KEY, "before_last.*", *CLICK_FEATURES, "label"
        ).filter(F.col("n_purchases") > 0)
        history = self._prior.filter(~F.col("is_last"))
        return self._rows(
            pairs, history, filter_by_eval_set(self._latest, PRIOR), "before_last"
        ).select(*_COLUMNS, "label")

    def for_testing(self) -> DataFrame:
        """Build labelled rows for each user's ``train`` order, with all prior orders as history."""
        targets = filter_by_eval_set(self._latest, TRAIN)
        labelled = with_label(self._overall(), targets, self._checked(TRAIN_LINES))
        return self._rows(labelled, self._prior, targets, "overall").select(
            *_COLUMNS, "label"
        )

    def for_scoring(self, eval_set: str) -> DataFrame:
        """Build unlabelled rows for each user's latest order in ``eval_set``, with all prior orders as history."""
        return self._rows(
            self._overall(),
            self._prior,
            filter_by_eval_set(self._latest, eval_set),
            "overall",
        ).select(*_COLUMNS)

    def for_everyone(self) -> DataFrame:
        """Build unlabelled rows for all user-product pairs.

        The target order's id and timing are null for users with no ``train`` or ``test`` order.
        """
        targets = get_latest_orders(filter_by_eval_set(self._latest, TRAIN, TEST))
        return self._rows(
            self._overall(), self._prior, targets, "overall", "left"
        ).select(*_COLUMNS)

    def purchase_counts(self) -> DataFrame:
        """Return the interaction matrix, reusing the precomputed pair totals."""
        return self._pairs.select(
            *USER_PRODUCT_KEY, F.col("overall.n_purchases").alias("purchase_count")
        )

    def category_codes(self) -> DataFrame:
        """Return the label-to-code mapping used to encode categories."""
        return self._catalog.codes

    def _checked(self, table: Table) -> DataFrame:
        return require_unique(
            self._silver.pin(table.name).table(table.name), table.key, table.name
        )

    def _place_orders(self) -> None:
        """Compute each prior order's basket size and chronological ``position``, and flag each user's last one.

        Lines are joined to orders before being stored, so that cleaning and the join share a single shuffle.
        """
        self._latest = store(
            get_latest_orders(self._checked(ORDERS), per=("user_id", "eval_set"))
        )
        last_orders = filter_by_eval_set(self._latest, PRIOR).select(
            "order_id", F.lit(True).alias("is_last")
        )
        prior = (
            filter_by_eval_set(self._silver.orders, PRIOR)
            .join(last_orders, "order_id", "left")
            .fillna({"is_last": False})
        )
        prior = prior.select(
            "order_id", "user_id", "order_number", "days_since_prior_order", "is_last"
        )
        prior = with_position(prior, ["user_id", "order_number", "order_id"]).drop(
            "order_number"
        )
        self._bought = store(purchases(prior, self._silver.prior_lines))
        self._prior = store(
            with_basket_size(prior, self._bought).select(
                "user_id", "is_last", "basket_size"
            )
        )

    def _pair_totals(self, clicks: DataFrame) -> DataFrame:
        """Aggregate each purchased pair's totals, with and without the last prior order, and its click features.

        Lines are repartitioned by user, which keeps each order's lines together so that they compress to a fraction
        of the size of their partial aggregates. To limit skew, users with more than ``LINES_PER_SHARD`` lines are
        sharded by product hash. The partition count targets about ``LINES_PER_TASK`` lines per task, and downstream
        joins and windows over the pairs may use as many partitions.
        """
        n_shards = F.ceil(F.sum("basket_size") / LINES_PER_SHARD).alias("n_shards")
        skewed_users = broadcast_if_small(
            self._prior.groupBy("user_id").agg(n_shards).filter(F.col("n_shards") > 1)
        )
        df = lookup_join(union_all([self._bought, clicks]), skewed_users, "user_id")
        df = df.withColumn("shard", F.pmod(F.xxhash64("product_id"), "n_shards"))
        n_partitions = ceil((self._bought.count() + clicks.count()) / LINES_PER_TASK)
        ensure_min_shuffle_partitions(df.sparkSession, n_partitions)
        df = df.repartition(
            max(n_partitions, df.sparkSession.sparkContext.defaultParallelism),
            "user_id",
            "shard",
        )

        def aggregate_purchases(condition: Column) -> Column:
            return features.pair_totals(condition, F.col("position")).dropFields(
                "last_order_id"
            )

        is_last = F.col("is_last")
        pairs = df.groupBy(*USER_PRODUCT_KEY, "shard").agg(
            aggregate_purchases(is_last.isNotNull()).alias("overall"),
            aggregate_purchases(~is_last).alias("before_last"),
            zero_if_null(F.max(F.when(is_last, F.col("reordered")))).alias("label"),
            *[F.max(name).alias(name) for name in CLICK_FEATURES],
        )
        return (
            pairs.filter(F.col("overall.n_purchases") > 0)
            .drop("shard")
            .fillna({"session_view_count": 0})
        )

    def _overall(self) -> DataFrame:
        return self._pairs.select(*USER_PRODUCT_KEY, "overall.*", *CLICK_FEATURES)

    def _rows(
        self,
        pairs: DataFrame,
        history: DataFrame,
        targets: DataFrame,
        totals_column: str,
        how: str = "inner",
    ) -> DataFrame:
        targets = targets.select(
            "user_id",
            F.col("order_id").alias("target_order_id"),
            "order_dow",
            "order_hour_of_day",
        )
        users = features.user_totals(history).join(targets, "user_id", how)
        purchased_pairs = self._pairs.select("product_id", f"{totals_column}.*").filter(
            F.col("n_purchases") > 0
        )
        products = broadcast_if_small(
            self._catalog.add_to(
                features.product_totals(purchased_pairs).drop("n_purchases")
            )
        )
        return lookup_join(
            features.with_reorder_rate(pairs, users), products, "product_id"
        )


def with_label(pairs: DataFrame, targets: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``label``: the product's ``reordered`` flag in the user's target order, defaulting to 0."""
    flags = purchases(targets, lines).select(*USER_PRODUCT_KEY, "reordered")
    return pairs.join(flags, USER_PRODUCT_KEY, "left").select(
        *pairs.columns, zero_if_null("reordered").alias("label")
    )
