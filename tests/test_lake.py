from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketlake.quality.audits import audit_paths
from basketlake.sources.bronze import BronzeZone
from basketlake.sources.lake import BRONZE, LIVE, QUARANTINE, SILVER
from basketlake.sources.metastore import count_partition_rows, register_lake
from basketlake.sources.upserts import UpsertTable
from basketlake.tables import AISLES, to_ddl
from tests.exports import DAY_1, DAY_2, RUN_TIME
from tests.helpers import rows, settings


def test_replace_preserves_column_types_and_drops_stale_partitions(spark, lake):
    schema = "id int, code string"
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for data in ([(1, "007"), (2, "8")], [(3, "007")], []):
            lake.replace(SILVER, "codes", spark.createDataFrame(data, schema), ["code"])
            assert rows(lake.read(SILVER, "codes")) == data
            assert lake.written_rows(SILVER, "codes") == len(data)


def test_failed_replace_leaves_existing_rows_readable(spark, lake, monkeypatch):
    lake.replace(SILVER, "numbers", spark.range(2))
    with pytest.raises(PySparkException):
        lake.replace(
            SILVER,
            "numbers",
            spark.range(9, numPartitions=3).select((1 / (8 - F.col("id"))).alias("id")),
        )
    assert rows(lake.read(SILVER, "numbers")) == [(0,), (1,)]

    def fail_after_first_move(source: str, target: str, move=lake.files.move) -> None:
        move(source, target)
        raise OSError("made-up outage")

    monkeypatch.setattr(lake.files, "move", fail_after_first_move)
    with pytest.raises(OSError):
        lake.replace(SILVER, "numbers", spark.range(5))
    assert rows(lake.read(SILVER, "numbers")) == [(0,), (1,)]


def test_arbitrary_strings_round_trip_as_partition_values(spark, lake):
    data = list(
        enumerate(
            [
                "prior",
                None,
                "",
                "x" * 300,
                "__HIVE_DEFAULT_PARTITION__",
                "__OTHER__",
                "a\0é/",
            ]
        )
    )
    lake.replace(
        SILVER, "sets", spark.createDataFrame(data, "id int, name string"), ["name"]
    )
    assert rows(lake.read(SILVER, "sets")) == data
    partition_specs = rows(
        count_partition_rows(spark, register_lake(lake, "texts_", [SILVER])),
        "partition_spec",
    )
    assert partition_specs == sorted(
        (f"name={'<null>' if name is None else name}",) for _, name in data
    )


def test_key_lookup_scans_bounded_rows_regardless_of_table_size(spark, lake):
    def count_scanned_rows(size: int) -> int:
        table = UpsertTable(lake, LIVE, f"size{size}", {"id": "bigint"}, ["id"])
        table.upsert(spark.range(size, numPartitions=1), 0)
        result_df = table.read(spark.range(20))
        assert len(result_df.collect()) == 20
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max(count_scanned_rows(100_000), count_scanned_rows(1_000_000))
            <= 20 * 1_000
        )


def test_rerun_overwrites_only_its_own_quarantined_rows(spark, lake):
    for run_time, n_rows in (
        (RUN_TIME, 5),
        (RUN_TIME + timedelta(days=1), 1),
        (RUN_TIME, 2),
    ):
        lake.quarantine("numbers", spark.range(n_rows), run_time)
    quarantined_df = lake.read(QUARANTINE, "numbers")
    assert rows(
        quarantined_df.groupBy(F.col("_quarantine_ts") == RUN_TIME).count()
    ) == [(False, 1), (True, 2)]


def test_write_snapshot_overwrites_only_its_run_date_partition(spark, lake):
    bronze = BronzeZone(lake)
    for run_date, data in (
        (DAY_2, [(1, "new")]),
        (DAY_1, [(1, "old")]),
        (DAY_2, [(2, "rerun")]),
    ):
        bronze.write_snapshot(
            AISLES, spark.createDataFrame(data, to_ddl(AISLES.columns)), run_date
        )
    assert rows(bronze.read(AISLES)) == [(1, "old", DAY_1), (2, "rerun", DAY_2)]
    assert rows(bronze.latest(AISLES)) == [(2, "rerun", DAY_2)]
    assert list(
        Path(lake.path(BRONZE, "aisles", "run_date=2026-01-13")).glob(
            "*.snappy.parquet"
        )
    )


def test_register_lake_discovers_tables_and_new_partitions(spark, lake):
    bronze, prefix = BronzeZone(lake), "registration_"
    bronze.write_snapshot(
        AISLES, spark.createDataFrame([(1, "tea")], to_ddl(AISLES.columns)), DAY_1
    )
    lake.replace(
        SILVER,
        "codes",
        spark.createDataFrame([(1, "007"), (2, None)], "id int, code string"),
        ["code"],
    )
    lake.replace(SILVER, "numbers", spark.range(3))
    Path(lake.path(BRONZE, "nothing_yet")).mkdir()
    register_lake(lake, prefix)
    assert spark.table(f"{prefix}silver.numbers").count() == 3

    extra_column_df = spark.createDataFrame(
        [(2, "milk", 0)] * 2, f"{to_ddl(AISLES.columns)}, extra int"
    )
    bronze.write_snapshot(AISLES, extra_column_df, DAY_2)
    lake.replace(SILVER, "numbers", spark.range(4))
    lake.replace(
        SILVER,
        "codes",
        spark.createDataFrame([(1, "08"), (2, None)], "id int, code string"),
        ["code"],
    )
    assert rows(count_partition_rows(spark, register_lake(lake, prefix))) == [
        ("bronze", "aisles", "run_date=2026-01-12", 1),
        ("bronze", "aisles", "run_date=2026-01-13", 2),
        ("silver", "codes", "code=08", 1),
        ("silver", "codes", "code=<null>", 1),
        ("silver", "numbers", "", 4),
    ]
    assert spark.table(f"{prefix}bronze.aisles").columns == list(AISLES.bronze_columns)


def test_audit_continues_after_corrupt_or_missing_paths(spark, lake):
    lake.replace(
        SILVER, "full", spark.range(5).withColumn("part", F.col("id") % 2), ["part"]
    )
    lake.replace(
        SILVER, "empty", spark.range(0).withColumn("part", F.col("id")), ["part"]
    )
    # Simulate a corrupt Parquet file.
    lake.files.write_text(
        lake.path(SILVER, "damaged", "part-0.parquet"), "this is not Parquet"
    )
    audit_df = audit_paths(
        spark,
        {
            name: lake.path(SILVER, name)
            for name in ("damaged", "empty", "full", "missing")
        },
    )
    assert rows(audit_df.withColumn("cause", F.length("cause") > 0)) == [
        ("damaged", "ERR", None, True),
        ("empty", "EMPTY", 0, None),
        ("full", "OK", 5, None),
        ("missing", "ERR", None, True),
    ]


def test_upsert_handles_replays_uncommitted_batches_and_compaction(spark, lake):
    table = UpsertTable(
        lake, LIVE, "words", {"key": "int", "word": "string"}, ["key"], compact_every=2
    )

    def make_updates(*data):
        return spark.createDataFrame(data, "key int, word string")

    assert rows(table.read()) == []
    table.upsert(make_updates((1, "a"), (1, "b"), (2, "c")), 0)
    table.upsert(make_updates((1, "d")), 1)
    table.upsert(make_updates((1, "replayed")), 1)
    make_updates((2, "unfinished")).write.parquet(f"{table.path}/batch=2")
    assert rows(table.read()) == [(1, "d"), (2, "c")]

    table.upsert(make_updates((3, "e")), 2)
    assert all("batch=2" in path for path in table.read().inputFiles())
    assert rows(table.read()) == [(1, "d"), (2, "c"), (3, "e")]
    assert rows(table.read(make_updates((1, "")).select("key"), before=1)) == [
        (1, "a"),
        (1, "b"),
    ]

    assert table.superseded_folders() == []
    table.upsert(make_updates(), 3)
    assert table.superseded_folders() == [
        f"{table.path}/batch={batch_id}" for batch_id in (0, 1)
    ]
