from pathlib import Path

from basketlake.recommend import jobs
from basketlake.sources.lake import EXPORTS
from tests.helpers import rows


def test_recommendations_are_exported_without_leaving_checkpoints(spark, lake):
    recommendations_df = spark.sql(
        "SELECT 1L AS user_id, 1 AS rank, 7L AS product_id, 0.5D AS score, 'hybrid' AS source"
    )
    interactions_df = spark.range(7, 10).selectExpr(
        "1L AS user_id", "id AS product_id", "id AS purchase_count"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    result_df = jobs.answer_users(
        lake, recommendations_df, interactions_df, spark.range(1, 3).toDF("user_id"), 2
    )
    assert rows(result_df, "user_id", "rank", "product_id") == [
        (1, 1, 7),
        (1, 2, 9),
        (2, 1, 9),
        (2, 2, 8),
    ]
    assert spark.read.text(lake.path(EXPORTS, "answers/recommendations")).count() == 2
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints
