from basketlake.quality.checks import check_constraints
from basketlake.tables import PRIOR_LINES
from tests.helpers import rows, settings, stages_run
from tests.large_tables import ONE_PARTITION, make_bronze_lines, max_mean_rows_per_task


def test_primary_key_check_bounds_task_size_with_one_shuffle_partition(spark):
    bronze_df = make_bronze_lines(spark, 1_200_000).union(make_bronze_lines(spark, 7))
    with settings(spark, ONE_PARTITION), stages_run(spark) as stages:
        actual = rows(check_constraints(bronze_df, PRIOR_LINES))
    assert [row for row in actual if row[1]] == [("primary_key", 7, False)]
    assert max_mean_rows_per_task(stages) < 600_000
