from pyspark.sql import functions as F

from basketlake.operators import grouping
from basketlake.silver.orders import clean_lines
from tests.helpers import rows, settings
from tests.large_tables import ONE_PARTITION, make_bronze_lines


def test_clean_lines_bounds_partition_size_with_one_shuffle_partition(spark):
    with settings(spark, ONE_PARTITION):
        sizes = rows(
            clean_lines(make_bronze_lines(spark, 1_200_000))
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
    assert sum(size for (size,) in sizes) == 1_200_000
    assert max(sizes) < (600_000,)


def test_aggregate_per_key_splits_skewed_key_and_matches_group_by(spark, monkeypatch):
    monkeypatch.setattr(grouping, "SMALL_BYTES", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1_000)
    lead_expr = (
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 101 > 0 THEN id % 300 END AS lead"
    )
    df = spark.range(8_000).selectExpr(lead_expr, "nullif(id % 1201, 0) AS rest", "id")
    keys = ["lead", "rest"]
    result_df = grouping.aggregate_per_key(df, keys, F.sum("id"))
    assert rows(result_df) == rows(df.groupBy(keys).agg(F.sum("id")))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert max(
            rows(result_df.groupBy("lead", F.spark_partition_id()).count(), "count")
        ) < (300,)
