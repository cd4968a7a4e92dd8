"""Insert-only keyed tables: new keys are appended and existing rows are never updated."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.sources.files import HadoopFiles
from basketlake.sources.lake import parquet_writer
from basketlake.tables import Table, to_ddl


class KeyedStore(Protocol):
    """Storage interface for the source tables, written by the loaders and read by the extract job."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table."""

    def insert_absent(self, table: Table, df: DataFrame) -> int:
        """Insert the rows with new keys and return the number inserted. ``df`` must have one row per key."""


class ParquetStore:
    """Keyed tables stored as Parquet directories under ``root``. Concurrent writers are not supported.

    New rows are identified from the stored keys alone, so inserts are idempotent: retrying an interrupted
    batch adds exactly the keys that the first attempt did not write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFiles(spark)

    def create(self, table: Table) -> None:
        self._files.make_folder(f"{self.root}/{table.name}")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(to_ddl(table.columns)).parquet(
            f"{self.root}/{table.name}"
        )

    def insert_absent(self, table: Table, df: DataFrame) -> int:
        write_metrics = Observation()
        new_rows_df = filter_new_rows(df, self.read(table), table.key).select(
            *table.columns
        )
        parquet_writer(
            new_rows_df.observe(write_metrics, F.count("*").alias("rows")), "append"
        ).save(f"{self.root}/{table.name}")
        return write_metrics.get["rows"]


def filter_new_rows(
    df: DataFrame, stored_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``stored_df``. Only the key columns of ``stored_df`` are read."""
    return df.join(stored_df.select(*key_columns), list(key_columns), "left_anti")


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()]
        )
    )
