import time
from pathlib import Path
from basketlake.session import release_unused, store


def test_release_unused_deletes_shuffle_files_of_finished_step(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    shuffled_df = spark.range(1_000).repartition(3)
    shuffled_df.collect()
    new_files = list_shuffle_files() - existing_files
    materialized_df = store(shuffled_df)
    assert new_files
    del shuffled_df
    deadline = time.monotonic() + 60
    while new_files & list_shuffle_files() and time.monotonic() < deadline:
        release_unused(spark)
        time.sleep(0.5)
    assert not new_files & list_shuffle_files()
    assert materialized_df.count() == 1_000
