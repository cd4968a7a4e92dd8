from basketlake.gold.reorder_rows import ReorderRows
from tests.helpers import settings, stages_run
from tests.large_tables import ONE_PARTITION, make_silver, count_large_shuffles

N_LINES = 800_000


def test_order_lines_are_shuffled_once_by_order_and_once_by_user(spark, empty):
    with settings(spark, ONE_PARTITION), stages_run(spark) as stages:
        counts_df = ReorderRows(make_silver(spark, N_LINES, empty)).purchase_counts()
    assert tuple(counts_df.selectExpr("count(*)", "sum(purchase_count)").first()) == (
        290_000,
        N_LINES,
    )
    assert count_large_shuffles(stages, N_LINES) == 2
