"""Register lake directories as external tables in the metastore."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.frames import union_all
from basketlake.session import map_concurrently
from basketlake.sources.keyed import create_empty_df
from basketlake.sources.lake import BRONZE, SILVER, Lake
from basketlake.sources.partitions import raw_column_name, restore_partition_values
from basketlake.tables import to_ddl

log = logging.getLogger(__name__)

_INVENTORY_COLUMNS = {
    "zone": "string",
    "table_name": "string",
    "partition_spec": "string",
    "n_rows": "bigint",
}


class RegisteredTable(NamedTuple):
    zone: str
    name: str
    identifier: str
    partition_columns: list[str]


def register_lake(
    lake: Lake, prefix: str = "", zones: Sequence[str] = (BRONZE, SILVER)
) -> list[RegisteredTable]:
    """Register each zone's table directories in the database ``PREFIXzone``.

    The tables are external, so dropping one does not delete its files. Rerunning discovers new tables and
    partitions; new partitions use the existing table schema.
    """
    for zone in zones:
        location = _quote_literal(lake.files.qualified(lake.path("_databases", zone)))
        lake.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(prefix + zone)} LOCATION {location}"
        )
    table_dirs = [
        (zone, name) for zone in zones for name in lake.files.folders(lake.path(zone))
    ]
    return [
        table
        for table in map_concurrently(
            lambda table_dir: _register_table(lake, prefix, *table_dir), table_dirs
        )
        if table
    ]


def _register_table(
    lake: Lake, prefix: str, zone: str, name: str
) -> RegisteredTable | None:
    path = lake.path(zone, name)
    try:
        columns = dict(lake.read(zone, name).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        log.warning("%s holds no data files yet and is not registered", path)
        return None

    table = RegisteredTable(
        zone,
        name,
        f"{_quote_identifier(prefix + zone)}.{_quote_identifier(name)}",
        _discover_partition_columns(lake, path),
    )
    columns |= {
        raw_column_name(column): "string"
        for column in table.partition_columns[:1]
        if columns[column] == "string"
    }
    partition_columns_sql = ", ".join(map(_quote_identifier, table.partition_columns))
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.identifier} ({to_ddl(columns)}) USING parquet "
        + (
            f"PARTITIONED BY ({partition_columns_sql}) "
            if partition_columns_sql
            else ""
        )
        + f"LOCATION {_quote_literal(lake.files.qualified(path))}"
    )
    # A streaming file sink tracks its files, and therefore its partitions, in its own metadata log.
    if partition_columns_sql and not lake.files.exists(f"{path}/_spark_metadata"):
        lake.spark.catalog.recoverPartitions(table.identifier)
    else:
        lake.spark.catalog.refreshTable(table.identifier)
    return table


def _discover_partition_columns(lake: Lake, path: str) -> list[str]:
    partition_dir = next(
        (name for name in lake.files.folders(path) if "=" in name), None
    )
    return (
        [
            partition_dir.partition("=")[0],
            *_discover_partition_columns(lake, f"{path}/{partition_dir}"),
        ]
        if partition_dir
        else []
    )


def count_partition_rows(
    spark: SparkSession, tables: Sequence[RegisteredTable]
) -> DataFrame:
    """Return the row count of each partition, querying the registered tables through the metastore."""

    def count_by_partition(table: RegisteredTable) -> DataFrame:
        columns = table.partition_columns
        spec_parts = [
            F.concat(
                F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("<null>"))
            )
            for c in columns
        ]
        df = spark.table(table.identifier)
        if columns and raw_column_name(columns[0]) in df.columns:
            df = restore_partition_values(df, columns[0])
        counts_df = df.groupBy(*columns).count().filter(F.col("count") > 0)
        return counts_df.select(
            F.lit(table.zone), F.lit(table.name), F.concat_ws("/", *spec_parts), "count"
        ).toDF(*_INVENTORY_COLUMNS)

    return union_all(
        [create_empty_df(spark, _INVENTORY_COLUMNS), *map(count_by_partition, tables)]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
