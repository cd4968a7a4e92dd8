from basketlake.gold import reorder_rows
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.monitoring.drift import feature_statistics
from tests.helpers import rows, settings, stages_run
from tests.large_tables import ONE_PARTITION, max_mean_rows_per_task, make_silver


def test_pair_to_user_join_bounds_task_size_with_one_shuffle_partition(
    spark, empty, monkeypatch
):
    monkeypatch.setattr(reorder_rows, "LINES_PER_TASK", 10_000)
    with settings(
        spark,
        ONE_PARTITION | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        training_df = ReorderRows(make_silver(spark, 40_000, empty)).for_fitting()
        with stages_run(spark) as stages:
            assert rows(
                feature_statistics(training_df, ["user_avg_order_size"]),
                "n_values",
                "p50",
            ) == [(14_500, 20.0)]
    assert max_mean_rows_per_task(stages) < 5_000
