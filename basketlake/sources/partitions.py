"""Handle string partition values that cannot be used as directory names.

Affected rows are written to a fallback partition, with the original value preserved in a data column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlake.sources.files import HadoopFiles

FALLBACK_PARTITION = "__OTHER__"
_SPARK_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_PATTERN = r"\A[ -~]{1,64}\z"


def raw_column_name(column: str) -> str:
    """Return the name of the column that stores the fallback partition's original values."""
    return f"_raw_{column}"


def encode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Map unsafe values of the first partition column to the fallback partition, preserving the originals."""
    if dict(df.dtypes)[column] != "string":
        return df
    value = F.col(column)
    is_unsafe = ~value.rlike(_PARTITION_VALUE_PATTERN) | value.isin(
        FALLBACK_PARTITION, _SPARK_NULL_PARTITION
    )
    return df.withColumns(
        {
            column: F.when(is_unsafe, FALLBACK_PARTITION).otherwise(value),
            raw_column_name(column): F.when(is_unsafe, value),
        }
    )


def restore_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Restore the original partition values. Filters on ``column`` still prune non-fallback partitions."""
    is_fallback = F.col(column).eqNullSafe(FALLBACK_PARTITION)
    raw_column = raw_column_name(column)
    return (
        df.filter(~is_fallback)
        .union(df.filter(is_fallback).withColumn(column, F.col(raw_column)))
        .drop(raw_column)
    )


def read_folder(
    spark: SparkSession, files: HadoopFiles, path: str, schema: StructType | str | None
) -> DataFrame:
    """Read a Parquet table, restoring the original values of any fallback partition."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    for column, dtype in df.dtypes:
        if dtype == "string" and files.exists(f"{path}/{column}={FALLBACK_PARTITION}"):
            extended_schema = StructType(
                list(df.drop(raw_column_name(column)).schema)
            ).add(raw_column_name(column), "string")
            return restore_partition_values(
                spark.read.schema(extended_schema).parquet(path), column
            )
    return df
