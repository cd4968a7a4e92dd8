"""Recommender queries. Each reads a directory of raw exports and builds its result in a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.gold import jobs as gold
from basketlake.gold.history import interaction_matrix, count_prior_orders
from basketlake.operators.frames import union_with_label
from basketlake.operators.sampling import DEFAULT_SEED
from basketlake.recommend import baskets, jobs, upsell
from basketlake.session import materialize, run_concurrently, store
from basketlake.silver.zone import Silver
from basketlake.sources.lake import Lake
from basketlake.tables import CLICKSTREAM, ORDERS, PRIOR_LINES


def _materialize_interaction_matrix(silver: Silver) -> DataFrame:
    return materialize(interaction_matrix(silver))


def _load_basket_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return store(
        Silver.of_exports(spark, sf_dir).prior_lines.select("order_id", "product_id")
    )


def als_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latent factors of every user and product in the interaction matrix."""
    factors = jobs.write_factors(
        Lake.scratch(spark),
        _materialize_interaction_matrix(Silver.of_exports(spark, sf_dir)),
        DEFAULT_SEED,
    )
    return union_with_label(
        {"user": factors.users, "product": factors.products}, "kind"
    )


def als_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top 20 products by collaborative filtering."""
    return jobs.write_als_recommendations(
        Lake.scratch(spark),
        _materialize_interaction_matrix(Silver.of_exports(spark, sf_dir)),
        DEFAULT_SEED,
    )


def bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 co-purchased products for each product."""
    return baskets.bought_together(_load_basket_lines(spark, sf_dir))


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all frequent itemsets of two or more products."""
    return baskets.find_frequent_itemsets(_load_basket_lines(spark, sf_dir))
