"""Queries that build each feature table from a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.gold import features, history, jobs
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.silver.zone import Silver
from basketlake.sources.lake import Lake


def purchase_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all prior order lines with their user, order timing and product categories."""
    return history.purchase_history(Silver.of_exports(spark, sf_dir))


def user_product_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user-product pair's reorder rate and the gap in days before its latest order."""
    return features.user_product_features(Silver.of_exports(spark, sf_dir))


def user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's mean basket size and the day of week and hour of their target order."""
    return features.user_features(Silver.of_exports(spark, sf_dir))


def product_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's reorder rate, mean cart position, organic flag and category codes."""
    return features.product_features(Silver.of_exports(spark, sf_dir))


def click_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return clickstream view and purchase counts per user and product."""
    return features.click_features(Silver.of_exports(spark, sf_dir).events)


def gold_reorder_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the labelled evaluation set for reorder models."""
    return jobs.write_reorder_features(
        Lake.scratch(spark), ReorderRows(Silver.of_exports(spark, sf_dir))
    )


def reorder_training_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the labelled training set for reorder models."""
    return jobs.write_training_features(
        Lake.scratch(spark), ReorderRows(Silver.of_exports(spark, sf_dir))
    )


def gold_interaction_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchase counts by user and product."""
    return jobs.write_interaction_matrix(
        Lake.scratch(spark), Silver.of_exports(spark, sf_dir)
    )


def gold_product_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return TF-IDF weights by product and term."""
    return jobs.write_product_vectors(
        Lake.scratch(spark), Silver.of_exports(spark, sf_dir)
    )
