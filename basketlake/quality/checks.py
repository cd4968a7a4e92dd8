"""Validation of a table against its definition. Each check evaluates all its row-level rules in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import ratio_or_zero, total
from basketlake.functions.rules import present
from basketlake.operators.frames import (
    conform_to_schema,
    record,
    aggregate_to_rows,
    union_all,
)
from basketlake.operators.grouping import aggregate_per_key
from basketlake.operators.joins import find_orphan_rows
from basketlake.silver.rules import is_valid
from basketlake.sources.bronze import RawData
from basketlake.tables import RUN_DATE, Table

DEFAULT_NULL_RATE_THRESHOLD = 0.01
# A user's first order has no prior order, so this column is often null by design.
NULL_RATE_THRESHOLDS = {"days_since_prior_order": 0.2}
# Columns that the expectation suite does not require.
_OPTIONAL_COLUMNS = ("order_hour_of_day", "days_since_prior_order")


def check_constraints(bronze: DataFrame, table: Table) -> DataFrame:
    """Return ``(rule, violations, passed)`` for the source schema's not-null, length and primary-key constraints.

    A key may appear in multiple snapshots; only duplicates within a snapshot violate the primary key.
    """
    violations = {f"not_null:{name}": F.col(name).isNull() for name in table.required}
    violations |= {
        f"max_length:{name}": F.length(name) > limit
        for name, limit in table.max_length.items()
    }
    row_results = aggregate_to_rows(
        bronze,
        [
            record(rule=rule, violations=F.count_if(cond))
            for rule, cond in violations.items()
        ],
    )
    key_counts = aggregate_per_key(
        bronze.filter(present(table.key)),
        [*table.key, RUN_DATE],
        F.count("*").alias("count"),
    )
    key_results = aggregate_to_rows(
        key_counts, [record(rule="primary_key", violations=total(F.col("count") - 1))]
    )
    return row_results.union(key_results).withColumn("passed", F.col("violations") == 0)


def find_foreign_key_violations(raw: RawData, table: Table) -> DataFrame:
    """Return one row per record and foreign key of ``table`` with no match in the parent's same-day snapshot."""
    return union_all(
        find_orphan_rows(raw.read(table), raw.read(parent), [RUN_DATE, column]).select(
            RUN_DATE,
            *table.key,
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_id"),
        )
        for column, parent in table.foreign_keys.items()
    )


def check_expectations(df: DataFrame, table: Table) -> DataFrame:
    """Return ``(rule, failed_rows, passed)`` for required columns, non-null ids and a reorder flag of 0 or 1."""
    missing_cols = [
        name
        for name in table.columns
        if name not in df.columns and name not in _OPTIONAL_COLUMNS
    ]
    id_cols = [name for name in table.mandatory if table.columns[name] != "string"]
    violations = {"columns_present": F.lit(bool(missing_cols))} | {
        f"not_null:{name}": F.col(name).isNull() for name in id_cols
    }
    if "reordered" in table.columns:
        violations["reordered_flag"] = ~F.col("reordered").isin(0, 1)
    counts = [
        record(rule=rule, failed_rows=F.count_if(cond))
        for rule, cond in violations.items()
    ]
    return aggregate_to_rows(conform_to_schema(df, table.columns), counts).withColumn(
        "passed", F.col("failed_rows") == 0
    )


def check_null_rates(
    df: DataFrame,
    thresholds: Mapping[str, float] = NULL_RATE_THRESHOLDS,
    default: float = DEFAULT_NULL_RATE_THRESHOLD,
) -> DataFrame:
    """Check each column's rate of null and NaN values against its threshold."""
    return aggregate_to_rows(
        df, build_null_rate_aggregates(dict(df.dtypes), thresholds, default)
    )


def build_null_rate_aggregates(
    columns: Mapping[str, str],
    thresholds: Mapping[str, float] = NULL_RATE_THRESHOLDS,
    default: float = DEFAULT_NULL_RATE_THRESHOLD,
) -> list[Column]:
    """Build the aggregates for ``check_null_rates``, one struct per column, for reuse in a larger aggregation."""
    aggregates = []
    for name, dtype in columns.items():
        is_missing = (
            F.col(name).isNull() | F.isnan(name)
            if dtype in ("float", "double")
            else F.col(name).isNull()
        )
        n_missing = F.count_if(is_missing)
        threshold = thresholds.get(name, default)
        rate = ratio_or_zero(n_missing, F.count("*"))
        aggregates.append(
            record(
                column_name=name,
                n_missing=n_missing,
                null_rate=rate,
                threshold=threshold,
                passed=rate <= threshold,
            )
        )
    return aggregates


def find_schema_differences(df: DataFrame, expected: Mapping[str, str]) -> list[str]:
    """Return the names of columns that are missing, extra or not of the expected type."""
    actual = dict(df.dtypes)
    return sorted(
        name
        for name in actual.keys() | expected.keys()
        if actual.get(name) != expected.get(name)
    )


def compute_row_funnel(bronze: DataFrame, table: Table) -> DataFrame:
    """Return one row counting bronze rows by outcome: null key, out of range, duplicate, or retained in silver."""
    is_valid_row = is_valid(table)
    # Group all invalid rows under the null key so they are pre-aggregated before the shuffle.
    key_counts = bronze.groupBy(
        *[F.when(is_valid_row, F.col(name)).alias(name) for name in table.key]
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(present(table.mandatory)).alias("keyed"),
        F.count_if(is_valid_row).alias("valid"),
    )
    rows_out = F.count_if(F.col("valid") > 0)
    return key_counts.agg(
        total("rows").alias("rows_in"),
        (total("rows") - total("keyed")).alias("null_key_rows"),
        (total("keyed") - total("valid")).alias("out_of_range_rows"),
        (total("valid") - rows_out).alias("duplicate_rows"),
        rows_out.alias("rows_out"),
    )
