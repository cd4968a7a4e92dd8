import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from basketlake.session import build_session
from basketlake.sources.bronze import RawExports
from basketlake.sources.lake import Lake
from tests import exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def raw_of(spark, tmp_path_factory):
    """Return a factory that builds ``RawExports`` from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: RawExports(
        spark, exports.write(tmp_path_factory.mktemp("exports"), **tables)
    )


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return exports.write(
        tmp_path_factory.mktemp("awkward"), **exports.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return exports.write(tmp_path_factory.mktemp("empty"))
