"""Jobs that write recommendation tables. Each overwrites its table and returns the stored result."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.gold.history import count_prior_orders
from basketlake.recommend import als, baselines, content, evaluation, hybrid, upsell
from basketlake.session import (
    map_concurrently,
    materialize,
    release_unused,
    run_concurrently,
    store,
)
from basketlake.silver.zone import Silver
from basketlake.sources.lake import EXPORTS, GOLD, MODELS, REPORTS, Lake
from basketlake.tables import ORDERS

NEIGHBOURS = "similar_products"
ALS_LISTS = "als_top20"
CONTENT_LISTS = "content_top20"
HYBRID_LISTS = "recommendations"
USER_FACTORS = "als/user_factors"
PRODUCT_FACTORS = "als/product_factors"
BOUGHT_TOGETHER_TABLE = "bought_together"
COMPARISON_REPORT = "recommender_comparison"
PRECISION_GOAL = 0.30


class Recommendations(NamedTuple):
    als: DataFrame
    content: DataFrame
    hybrid: DataFrame


def write_neighbours(
    lake: Lake, vectors: DataFrame, exact: bool = True, k: int = content.NEIGHBOURS
) -> DataFrame:
    """Write each product's ``k`` nearest neighbours, for content-based filtering, lookups and in-session suggestions."""
    return lake.replace(GOLD, NEIGHBOURS, content.similar_products(vectors, k, exact))


def write_factors(lake: Lake, matrix: DataFrame, seed: int) -> als.Factors:
    """Fit ALS on the interaction matrix and write the user and product latent factors."""
    factors = als.factorise(matrix, seed)
    stored_factors = run_concurrently(
        lambda: lake.replace(MODELS, USER_FACTORS, factors.users),
        lambda: lake.replace(MODELS, PRODUCT_FACTORS, factors.products),
    )
    return als.Factors(*stored_factors)


def write_als_recommendations(lake: Lake, matrix: DataFrame, seed: int) -> DataFrame:
    """Write the ALS factors and each user's top 20 ALS recommendations."""
    factors = write_factors(lake, matrix, seed)
    release_unused(lake.spark)
    return lake.replace(GOLD, ALS_LISTS, als.als_lists(factors))


def write_content_recommendations(
    lake: Lake, matrix: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Write each user's top 20 content-based recommendations."""
    return lake.replace(GOLD, CONTENT_LISTS, content.content_lists(matrix, neighbours))


def write_recommendations(
    lake: Lake,
    matrix: DataFrame,
    neighbours: DataFrame,
    orders: DataFrame,
    seed: int,
    als_weight: float = hybrid.ALS_WEIGHT,
) -> Recommendations:
    """Write the ALS and content-based recommendations, and each user's hybrid top 10."""
    release_unused(lake.spark)
    als_recs, content_recs = run_concurrently(
        lambda: write_als_recommendations(lake, matrix, seed),
        lambda: write_content_recommendations(lake, matrix, neighbours),
    )
    release_unused(lake.spark)
    hybrid_recs = hybrid.hybrid_lists(
        als_recs, content_recs, count_prior_orders(orders), als_weight
    )
    return Recommendations(
        als_recs, content_recs, lake.replace(GOLD, HYBRID_LISTS, hybrid_recs)
    )


def export_recommendations(
    lake: Lake, recs: DataFrame, name: str = HYBRID_LISTS
) -> DataFrame:
    """Overwrite ``exports/NAME`` with one JSON line per user, and return the documents read back from the export."""
    documents = hybrid.as_documents(recs)
    lake.export_lines(name, documents.select("body"))
    return hybrid.parsed_documents(
        lake.spark.read.text(lake.path(EXPORTS, name)).toDF("body"), documents.schema
    )


def answer_users(
    lake: Lake, recs: DataFrame, matrix: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Export and return ``k`` products per requested user, known or not, backfilling ``recs`` with popular products."""
    user_recs = store(baselines.filled_with_popular(recs, users, matrix, k))
    release_unused(lake.spark)
    export_recommendations(lake, user_recs, "answers/recommendations")
    return user_recs


def compare_suggesters(
    lake: Lake,
    events: DataFrame,
    neighbours: DataFrame,
    co_purchases: DataFrame,
    matrix: DataFrame,
) -> DataFrame:
    """Evaluate similar, co-purchased and popular products as in-session suggestions."""
    cases = materialize(upsell.build_upsell_cases(events))
    popularity_recs = baselines.popularity_lists(
        matrix, cases.select(F.col("anchor_id").alias("user_id")).distinct()
    )
    popular = popularity_recs.toDF("product_id", "rank", "other_id", "purchases")
    metrics = upsell.compute_upsell_metrics(
        cases, {"similar": neighbours, "together": co_purchases, "popularity": popular}
    )
    return lake.replace(REPORTS, "suggester_comparison", metrics)


def compare_recommenders(
    lake: Lake, silver: Silver, neighbours: DataFrame, seed: int
) -> DataFrame:
    """Retrain all four recommenders with each user's last order held out, and evaluate them on that order.

    Recommendations are written to a scratch lake, so the serving tables are unaffected.
    """
    release_unused(lake.spark)
    matrix, ground_truth, holdout_orders = _split_holdout(silver.pin(ORDERS.name))
    earlier_orders = silver.orders.join(holdout_orders, "order_id", "left_anti")
    recs_by_model = {
        "popularity": baselines.popularity_lists(
            matrix, ground_truth.select("user_id").distinct()
        ),
        **write_recommendations(
            Lake.scratch(lake.spark), matrix, neighbours, earlier_orders, seed
        )._asdict(),
    }
    return report_comparison(
        lake, COMPARISON_REPORT, evaluation.ranking_metrics(recs_by_model, ground_truth)
    )


def _split_holdout(silver: Silver) -> list[DataFrame]:
    """Checkpoint the training matrix, ground truth and holdout order ids, so the wider holdout table can be freed."""
    holdout = evaluation.last_order_holdout(silver)
    holdout_orders = holdout.select(
        F.col("holdout_order_id").alias("order_id")
    ).distinct()
    return map_concurrently(
        materialize,
        [evaluation.history_matrix(holdout), evaluation.truth(holdout), holdout_orders],
    )


def report_comparison(lake: Lake, name: str, metrics: DataFrame) -> DataFrame:
    """Write ranking metrics to ``reports/NAME``, and report which recommenders reach the precision goal."""
    stored_metrics = lake.replace(REPORTS, name, metrics)
    reaches_goal = {
        row.recommender: (row.precision_at_10 or 0) >= PRECISION_GOAL
        for row in stored_metrics.collect()
    }
    lake.report(name, {"precision_goal": PRECISION_GOAL, "reaches_goal": reaches_goal})
    return stored_metrics
