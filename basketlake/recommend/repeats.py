"""Repeat-purchase recommendations based on the reorder model's scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.gold.history import (
    USER_PRODUCT_KEY,
    TRAIN,
    get_latest_orders,
    filter_by_eval_set,
    purchases,
)
from basketlake.operators.ranking import top_k
from basketlake.recommend.baselines import (
    LIST_LENGTH,
    filled_with_popular,
    popularity_lists,
)
from basketlake.recommend.evaluation import ranking_metrics
from basketlake.recommend.jobs import export_recommendations, report_comparison
from basketlake.session import materialize, run_concurrently
from basketlake.silver.zone import Silver
from basketlake.sources.lake import GOLD, Lake

REORDER_RECOMMENDATIONS_TABLE = "reorder_recommendations"


def write_reorder_recommendations(
    lake: Lake, predictions: DataFrame, silver: Silver, matrix: DataFrame
) -> DataFrame:
    """Write and export each user's top 10 products by reorder probability, backfilled with popular products.

    Results are compared with a popularity baseline on the ``train`` orders, which are used only for evaluation.
    """
    users = silver.orders.select("user_id").distinct()
    candidates = predictions.select(
        *USER_PRODUCT_KEY,
        F.col("probability").alias("score"),
        F.lit("reorder").alias("source")
    )
    top_recs = top_k(
        candidates, ["user_id"], [F.desc("score"), "product_id"], LIST_LENGTH
    )
    target_orders = get_latest_orders(filter_by_eval_set(silver.orders, TRAIN))
    stored_recs, ground_truth = run_concurrently(
        lambda: lake.replace(
            GOLD,
            REORDER_RECOMMENDATIONS_TABLE,
            filled_with_popular(top_recs, users, matrix),
        ),
        lambda: materialize(
            purchases(target_orders, silver.train_lines).select(*USER_PRODUCT_KEY)
        ),
    )
    metrics = ranking_metrics(
        {"reorder": stored_recs, "popularity": popularity_lists(matrix, users)},
        ground_truth,
    )
    run_concurrently(
        lambda: export_recommendations(
            lake, stored_recs, REORDER_RECOMMENDATIONS_TABLE
        ),
        lambda: report_comparison(lake, REORDER_RECOMMENDATIONS_TABLE, metrics),
    )
    return stored_recs
