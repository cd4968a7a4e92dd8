"""Data profiling for raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.frames import record, aggregate_to_rows, union_all
from basketlake.operators.joins import compute_key_overlap
from basketlake.sources.bronze import RawData
from basketlake.tables import DIMENSIONS, LINE_SETS, ORDERS, PRODUCTS

_RELATIONS = [
    *[(lines, parent) for parent in (ORDERS, PRODUCTS) for lines in LINE_SETS.values()],
    *[(PRODUCTS, dimension) for dimension in DIMENSIONS],
]


def shape(rows: DataFrame) -> DataFrame:
    """Return the row and column counts as a single-row DataFrame."""
    return rows.agg(
        F.count("*").alias("n_rows"), F.lit(len(rows.columns)).alias("n_columns")
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's data type and row, null and NaN counts, computed in a single pass."""
    column_stats = [
        record(
            column_name=name,
            data_type=dtype,
            n_rows=F.count("*"),
            n_nulls=F.count("*") - F.count(name),
            n_nans=(
                F.count_if(F.isnan(name))
                if dtype in ("float", "double")
                else F.lit(0).cast("bigint")
            ),
        )
        for name, dtype in rows.dtypes
    ]
    return aggregate_to_rows(rows, column_stats)


def key_cardinality(raw: RawData) -> DataFrame:
    """Compute join key overlap and cardinality for each pair of related tables."""
    return union_all(
        compute_key_overlap(raw.read(child), raw.read(parent), parent.key[0]).select(
            F.lit(child.export_name).alias("left_table"),
            F.lit(parent.export_name).alias("right_table"),
            F.lit(parent.key[0]).alias("key_column"),
            "*",
        )
        for child, parent in _RELATIONS
    )
