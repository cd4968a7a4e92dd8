"""Spark session configuration, shared scratch storage and helpers for running actions concurrently."""

import gc
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from basketlake.sources.files import HadoopFiles

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON objects with duplicate keys are still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Id tables hold 300,000 rows per megabyte, so even small files and shuffles benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # At that density, Spark's default 128 MB and 64 MB partitions would need gigabytes for hash tables and sorts.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The JVM and the Python workers each retain buffers as large as the largest Arrow batch exchanged.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

_SHUFFLE_PARTITIONS_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("basketlake").config(
        map={**_STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults that the jobs rely on, without overriding values already set on the session."""
    for name, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach and that outlives them, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="basketlake-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/basketlake-{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory to avoid recomputation and survive executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which is much smaller than a checkpoint and supports column pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can clean up unreferenced shuffle files and checkpoints.

    The ContextCleaner only detects them after a GC, which may not run for 30 minutes. Until then, the
    intermediate data from every completed step of a long job would stay on disk.
    """
    gc.collect()
    spark._jvm.System.gc()


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work. Large scans are unchanged."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.isStreaming or scan.rdd.getNumPartitions() >= parallelism
        else scan.repartition(parallelism)
    )


def get_fan_out_partitions(spark: SparkSession) -> int:
    """Return the partition count to use before a row fan-out. Spark would size partitions by the input alone."""
    return max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_shuffle_partitions(spark: SparkSession, n_partitions: int) -> None:
    """Raise the session's shuffle partition count to at least ``n_partitions``. AQE coalesces any small partitions.

    AQE never splits the partitions of an aggregation or sort, so with a fixed count, task size grows with the table.
    """
    with _SHUFFLE_PARTITIONS_LOCK:
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set("spark.sql.shuffle.partitions", n_partitions)


def get_input_bytes(*frames: DataFrame) -> int:
    """Return the total size in bytes of the DataFrames' distinct input files, without opening them."""
    fs = HadoopFiles(frames[0].sparkSession)
    return sum(
        fs.size(uri) for uri in {uri for frame in frames for uri in frame.inputFiles()}
    )


def map_concurrently(
    action: Callable[[Any], Any], items: Iterable, at_once: int = 8
) -> list:
    """Run one Spark action per item concurrently and return the results in input order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    inherit_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inherit_context(action), item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_concurrently(lambda action: action(), actions)
