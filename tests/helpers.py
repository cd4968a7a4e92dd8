"""Helpers for comparing Spark results against reference SQL queries and expected rows."""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet export in ``export_dir``."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def select(export_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the exports in ``export_dir`` and return its rows."""
    with connect(export_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every Spark stage executed in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    stages += [
        status_store.lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    ]


def count_shuffled_bytes(stages: list) -> int:
    """Return the total shuffle bytes written by stages captured with ``stages_run``."""
    return sum(stage.shuffleWriteBytes() for stage in stages)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    sorted_results = (
        sorted((tuple(row.values()) for row in result), key=_sort_key)
        for result in (actual, expected)
    )
    for left, right in zip(*sorted_results):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} instead of {right}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list:
    return [_value_key(value) for value in row]


def _value_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    return (2, value)
