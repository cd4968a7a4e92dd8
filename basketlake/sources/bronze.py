"""Raw data access for a lake's bronze zone or a flat directory of exports. Jobs accept either source."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake import tables
from basketlake.session import configure
from basketlake.sources.lake import BRONZE, Lake, parquet_writer
from basketlake.tables import RUN_DATE, Table, to_ddl


class RawData(Protocol):
    """Source interface for the cleaning jobs and data quality checks."""

    def read(self, table: Table) -> DataFrame:
        """Read all snapshots of a table using its declared schema."""

    def as_stored(self, table: Table) -> DataFrame:
        """Read all snapshots of a table using the schema inferred from its files."""

    def clicks(self) -> DataFrame:
        """Read the raw clickstream records."""


class RawExports:
    """A directory that holds each input as ``NAME.parquet``, with all snapshots of a table stored together."""

    def __init__(self, spark: SparkSession, export_dir: str):
        self.spark = configure(spark)
        self.folder = export_dir.rstrip("/")

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def read(self, table: Table) -> DataFrame:
        return self._read(table.export_name, to_ddl(table.bronze_columns))

    def as_stored(self, table: Table) -> DataFrame:
        return self._read(table.export_name)

    def clicks(self) -> DataFrame:
        return self._read(tables.CLICKSTREAM, tables.CLICK_RECORDS_SCHEMA)

    def click_files(self) -> str:
        """Return a glob for the click records. Streaming sources reject a single file path but accept a glob for it."""
        return f"{self.folder}/{{{tables.CLICKSTREAM}.parquet}}"

    def csv_lines(self) -> DataFrame:
        """Read the numbered lines of the delivered CSV files."""
        return self._read("csv_lines", tables.CSV_LINES_SCHEMA)

    def responses(self) -> DataFrame:
        """Read the catalog service responses recorded by the extractor."""
        return self._read("catalog_responses", tables.RESPONSES_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the catalog service requests to be processed in batch."""
        return self._read("api_requests", tables.REQUESTS_SCHEMA)


class BronzeZone:
    """A lake's daily snapshots, stored as one ``run_date=YYYY-MM-DD`` partition per table and date."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def read(self, table: Table) -> DataFrame:
        return self.lake.read(BRONZE, table.name, to_ddl(table.bronze_columns))

    def as_stored(self, table: Table) -> DataFrame:
        if not self.dates(table):
            return self.read(table)
        stored_df = self.lake.spark.read.option("mergeSchema", True).parquet(
            self.lake.path(BRONZE, table.name)
        )
        return stored_df.drop(
            *[name for name in stored_df.columns if name.startswith("_")]
        )

    def clicks(self) -> DataFrame:
        return self.lake.read(
            BRONZE,
            tables.CLICKSTREAM,
            f"{tables.CLICK_RECORDS_SCHEMA}, arrival_date date",
        )

    def write_snapshot(self, table: Table, df: DataFrame, snapshot_date: date) -> None:
        """Overwrite one snapshot partition, even if ``df`` is empty. Other partitions are unchanged."""
        with self.lake.replacing(
            BRONZE, f"{table.name}/{RUN_DATE}={snapshot_date}"
        ) as staging_path:
            parquet_writer(df.drop(RUN_DATE), "error").save(staging_path)

    def write_snapshots(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partition of every ``run_date`` present in ``df``. Other partitions are unchanged."""
        self.lake.replace_partitions(BRONZE, table.name, df, [RUN_DATE])

    def dates(self, table: Table) -> list[date]:
        """List the snapshot dates, oldest first, using only the partition directory names."""
        partition_values = self.lake.files.partition_values(
            self.lake.path(BRONZE, table.name), RUN_DATE
        )
        return [date.fromisoformat(value) for value in partition_values]

    def snapshot(self, table: Table, snapshot_date: date | None) -> DataFrame:
        """Read one snapshot. Partition pruning skips the files for other dates."""
        return self.read(table).filter(F.col(RUN_DATE) == F.lit(snapshot_date))

    def latest(self, table: Table) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        return self.snapshot(table, max(self.dates(table), default=None))


def snapshot_days(snapshots_df: DataFrame) -> list[date]:
    """Return the distinct run dates in ``snapshots_df``, oldest first."""
    return sorted(row[0] for row in snapshots_df.select(RUN_DATE).distinct().collect())
