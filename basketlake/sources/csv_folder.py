"""Readers for delivered CSV files: typed rows for ad hoc inspection, or numbered lines for the loaders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null
from basketlake.operators.frames import conform_to_schema
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.session import materialize
from basketlake.tables import Table


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file, selecting the table's columns by header name. Values that fail to cast silently become null."""
    return conform_to_schema(
        spark.read.csv(path, header=True, escape='"'), table.columns
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(drop_id, file_name, line_no, content)`` for every line of every file under ``folder``.

    Each delivery is a numbered subdirectory, as in ``7/orders.csv``; files directly in ``folder`` belong to
    delivery 0. Large files are read in parallel splits, and each split's line numbers are offset by the
    line counts of the preceding splits.
    """
    text_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    lines_df = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.regexp_replace("value", r"\r\z", "").alias("content"),
        )
    )
    preceding_splits_window = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets_df = (
        lines_df.groupBy("path", "split")
        .agg(F.min("row").alias("first_row"), F.count("*").alias("n_lines"))
        .select(
            "path",
            "split",
            zero_if_null(
                F.regexp_extract("path", r"/(\d+)/[^/]*\z", 1).try_cast("bigint")
            ).alias("drop_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            (
                zero_if_null(F.sum("n_lines").over(preceding_splits_window))
                - F.col("first_row")
                + 1
            ).alias("shift"),
        )
    )
    return lookup_join(
        lines_df, broadcast_if_small(split_offsets_df), ["path", "split"], "inner"
    ).select(
        "drop_id",
        "file_name",
        (F.col("row") + F.col("shift")).alias("line_no"),
        "content",
    )
