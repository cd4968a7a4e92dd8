"""Data lake storage: Snappy-compressed Parquet tables and job reports, organized into zones under one root."""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlake.functions.times import now, run_id, audit_timestamp
from basketlake.session import configure, new_scratch_path
from basketlake.sources.files import HadoopFiles
from basketlake.sources.partitions import read_folder, encode_partition_values

log = logging.getLogger(__name__)

SOURCE = "source"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LIVE = "live"
QUARANTINE = "quarantine"
MODELS = "models"
EXPORTS = "exports"
REPORTS = "reports"
DRAFTS, PREVIOUS = "_drafts", "_previous"

_METADATA_FILE = "_table.json"


def parquet_writer(
    df: DataFrame, mode: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a Snappy Parquet writer that uses static partition overwrite, regardless of the session default."""
    df = encode_partition_values(df, partition_by[0]) if partition_by else df
    writer = (
        df.write.format("parquet")
        .mode(mode)
        .options(compression="snappy", partitionOverwriteMode="static")
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


class Lake:
    """A data lake at ``root``. Each table is stored in the directory ``root/zone/name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @cached_property
    def files(self) -> HadoopFiles:
        return HadoopFiles(self.spark)

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def read(
        self, zone: str, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table using ``schema``, falling back to its recorded schema and then to schema inference."""
        schema = schema or self.written_schema(zone, name)
        return read_folder(self.spark, self.files, self._stored_at(zone, name), schema)

    def has(self, zone: str, name: str) -> bool:
        return self.files.exists(self._stored_at(zone, name))

    def _stored_at(self, zone: str, name: str) -> str:
        """Resolve a table's path, using the latest archived version if a swap is in progress or was interrupted."""
        path = self.path(zone, name)
        archive_path = self.path(PREVIOUS, zone, name)
        versions = (
            []
            if self.files.exists(path)
            else self.files.partition_values(archive_path, "until")
        )
        return f"{archive_path}/until={versions[-1]}" if versions else path

    @contextmanager
    def replacing(self, zone: str, name: str) -> Iterator[str]:
        """Yield a staging path that replaces ``zone/name`` when the block exits successfully.

        Readers see the old version until then. It is archived under ``_previous`` for the lake's owner to expire.
        """
        staging_path = self.path(DRAFTS, uuid.uuid4().hex)
        path = self.path(zone, name)
        yield staging_path
        if self.files.exists(path):
            self.files.move(
                path, self.path(PREVIOUS, zone, name, f"until={run_id(now())}")
            )
        self.files.move(staging_path, path)

    def written_schema(self, zone: str, name: str) -> StructType | None:
        """Return the schema recorded by ``replace``. Data files lack partition types and the schema of an empty table."""
        path = f"{self._stored_at(zone, name)}/{_METADATA_FILE}"
        return (
            StructType.fromJson(self.files.read_json(path)["schema"])
            if self.files.exists(path)
            else None
        )

    def written_rows(self, zone: str, name: str) -> int:
        """Return the row count recorded by the table's last ``replace``."""
        return self.files.read_json(f"{self._stored_at(zone, name)}/{_METADATA_FILE}")[
            "rows"
        ]

    def replace(
        self, zone: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. The row count is collected during the write."""
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        with self.replacing(zone, name) as staging_path:
            parquet_writer(observed_df, "error", partition_by).save(staging_path)
            metadata = {
                "rows": observation.get["rows"],
                "schema": df.schema.jsonValue(),
            }
            self.files.write_json(f"{staging_path}/{_METADATA_FILE}", metadata)
        return self.read(zone, name, df.schema).select(df.columns)

    def replace_partitions(
        self, zone: str, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = parquet_writer(df, "overwrite", partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path(zone, name))

    def quarantine(
        self, name: str, rejected_df: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Write a run's rejected records to a quarantine table and read them back.

        The table is partitioned by run, so a rerun overwrites only its own records.
        """
        timestamped_df = rejected_df.withColumn(
            "_quarantine_ts", audit_timestamp(run_time)
        )
        return self.replace(
            QUARANTINE, f"{name}/run={run_id(run_time)}", timestamped_df
        )

    def export_lines(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite an export with one line of text per row of ``df``."""
        with self.replacing(EXPORTS, name) as staging_path:
            df.write.partitionBy(*partition_by).text(staging_path)

    def report(self, job: str, metrics: Any) -> None:
        """Log a job's metrics and save them to ``reports/JOB.json``."""
        log.info("%s: %s", job, json.dumps(metrics, default=str))
        self.files.write_json(self.path(REPORTS, f"{job}.json"), metrics)

    def last_report(self, job: str) -> Any:
        """Return a job's most recently reported metrics."""
        return self.files.read_json(self.path(REPORTS, f"{job}.json"))
