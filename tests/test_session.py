from pathlib import Path
from unittest.mock import Mock

import pytest

from basketlake.session import (
    configure,
    materialize,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from tests.helpers import settings


def mock_session_without_shared_dir(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_shared_dir_is_required_except_in_local_mode():
    local_session = mock_session_without_shared_dir("local[2]")
    shared_dir = get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_shared_dir("yarn"))


def test_configure_preserves_explicit_settings(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {config_key: "false"}):
        assert configure(spark).conf.get(config_key) == "false"


def test_partition_size_is_bounded_regardless_of_core_count(spark, tmp_path):
    spark.range(3_000_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS key"
    ).write.parquet(str(tmp_path / "keys"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
        ):
            keys_df = spark.read.parquet(str(tmp_path / "keys"))
            assert keys_df.rdd.getNumPartitions() > 1
            assert keys_df.repartition("key").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(
            spark.range(4).count, lambda: sc.getLocalProperty("owner")
        ) == [4, "nightly"]
    finally:
        sc.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1, lambda: 1 / 0)
