from pathlib import Path

from basketlake.gold import reorder_rows
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.session import get_input_bytes
from basketlake.silver.zone import Silver
from tests.helpers import settings
from tests.large_tables import ONE_PARTITION


def test_order_cleaning_task_count_scales_with_input_size(spark, small, monkeypatch):
    silver = Silver.of_exports(spark, small)
    monkeypatch.setattr(
        reorder_rows,
        "FILE_BYTES_PER_TASK",
        get_input_bytes(silver.orders, silver.events) / 4,
    )
    with settings(
        spark,
        ONE_PARTITION | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        ReorderRows(silver)
    assert len(silver.orders.inputFiles()) == 4


def test_get_input_bytes_counts_each_file_once_and_handles_special_characters(
    spark, tmp_path
):
    input_dir = str(tmp_path / "50% off + more")
    spark.range(10, numPartitions=2).write.parquet(input_dir)
    df = spark.read.parquet(input_dir)
    n_bytes = sum(file.stat().st_size for file in Path(input_dir).glob("*.parquet"))
    assert get_input_bytes(df, df.distinct(), spark.range(3)) == n_bytes
