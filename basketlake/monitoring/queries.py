"""Queries that run the monitoring jobs on a directory of raw exports and write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.gold.history import TRAIN
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.monitoring import jobs
from basketlake.session import materialize, run_concurrently
from basketlake.silver.zone import Silver
from basketlake.sources.lake import Lake


def feature_baseline_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distribution statistics for each training feature."""
    return jobs.write_statistics(
        Lake.scratch(spark), ReorderRows(Silver.of_exports(spark, sf_dir)).for_fitting()
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's drift between the training data and the scoring data."""
    lake = Lake.scratch(spark)
    feature_builder = ReorderRows(Silver.of_exports(spark, sf_dir))
    _, current_df = run_concurrently(
        lambda: jobs.write_histograms(lake, materialize(feature_builder.for_fitting())),
        lambda: materialize(feature_builder.for_scoring(TRAIN)),
    )
    return jobs.check_feature_drift(lake, current_df)
