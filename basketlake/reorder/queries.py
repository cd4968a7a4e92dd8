"""Reorder model queries. Each trains on a directory of raw exports and writes to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.times import now
from basketlake.gold.features import with_reorder_rate
from basketlake.gold.history import (
    USER_PRODUCT_KEY,
    TEST,
    TRAIN,
    interaction_matrix,
    get_latest_orders,
    count_prior_orders,
    filter_by_eval_set,
)
from basketlake.gold.reorder_rows import ReorderRows, with_label
from basketlake.operators.sampling import DEFAULT_SEED
from basketlake.recommend.repeats import write_reorder_recommendations
from basketlake.session import run_concurrently, store
from basketlake.silver.zone import Silver
from basketlake.sources.lake import Lake
from basketlake.tables import ORDERS


def _score_by_reorder_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test rows by user-product reorder rate, a heuristic baseline that needs no model."""
    silver = Silver.of_exports(spark, sf_dir).pin(ORDERS.name)
    target_orders = get_latest_orders(filter_by_eval_set(silver.orders, TRAIN))
    pairs = interaction_matrix(silver).withColumnRenamed(
        "purchase_count", "n_purchases"
    )
    scored_pairs = with_reorder_rate(
        pairs, count_prior_orders(silver.orders).join(target_orders, "user_id")
    )
    return with_label(scored_pairs, target_orders, silver.train_lines)
