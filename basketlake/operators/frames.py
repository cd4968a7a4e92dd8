"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.csv_fields import parse_field

_INTEGER_TYPES = ("smallint", "int", "bigint")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly the given columns, cast to their types. Missing columns and failed casts become null."""
    source_types = dict(df.dtypes)
    if list(source_types.items()) == list(columns.items()):
        return df

    def cast_column(name: str, dtype: str) -> Column | str:
        if source_types.get(name) == dtype:
            return name
        if name not in source_types:
            return F.lit(None).cast(dtype).alias(name)
        if source_types[name] == "string" and dtype in _INTEGER_TYPES:
            return parse_field(F.col(name), dtype).alias(name)
        return F.col(name).try_cast(dtype).alias(name)

    return df.select([cast_column(name, dtype) for name, dtype in columns.items()])


def record(**fields: Column | str | float | None) -> Column:
    """Build a named struct from columns and literals."""
    return F.named_struct(*[F.lit(part) for field in fields.items() for part in field])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Column], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal structs. Unlike ``createDataFrame``, it needs no Python worker to read."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*rows).cast(f"array<struct<{schema}>>"))
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in one pass over ``df``."""
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))


def with_expensive_columns(source_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each only once per row.

    Spark inlines a projected expression into every downstream filter, but never inlines a generator's output.
    """
    passthrough_cols = [name for name in source_df.columns if name not in columns]
    return source_df.select(*passthrough_cols, F.inline(F.array(record(**columns))))
