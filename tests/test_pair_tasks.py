from basketlake.gold.reorder_rows import ReorderRows
from tests.helpers import settings, stages_run
from tests.large_tables import ONE_PARTITION, max_mean_rows_per_task, make_silver


def test_pair_aggregation_bounds_task_size_with_one_shuffle_partition(spark, empty):
    with settings(spark, ONE_PARTITION), stages_run(spark) as stages:
        counts_df = ReorderRows(make_silver(spark, 1_200_000, empty)).purchase_counts()
    assert tuple(counts_df.selectExpr("count(*)", "sum(purchase_count)").first()) == (
        435_000,
        1_200_000,
    )
    assert max_mean_rows_per_task(stages) <= 1_000_000
