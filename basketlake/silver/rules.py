"""Validation rules for promoting bronze rows to silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.rules import all_of, failed_rules, fails, in_range, present
from basketlake.operators.frames import conform_to_schema
from basketlake.tables import Table


def silver_rules(table: Table) -> dict[str, Column]:
    """Return the table's rules by name: ``null_COLUMN`` for not-null checks and ``bad_COLUMN`` for range checks."""
    not_null_rules = {f"null_{name}": F.isnotnull(name) for name in table.mandatory}
    return not_null_rules | {
        f"bad_{name}": in_range(name, *bounds) for name, bounds in table.ranges.items()
    }


def is_valid(table: Table) -> Column:
    """Return a predicate that matches rows passing all of the table's rules."""
    return all_of(silver_rules(table).values())


def get_valid_rows(bronze_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that pass all rules, cast to the declared schema. Duplicate keys are not removed."""
    return conform_to_schema(bronze_df, table.bronze_columns).filter(is_valid(table))


def get_invalid_rows(bronze_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that fail validation, with the failed rule names in ``reasons``."""
    invalid_df = conform_to_schema(bronze_df, table.bronze_columns).filter(
        fails(is_valid(table))
    )
    return invalid_df.withColumn("reasons", failed_rules(silver_rules(table)))


def null_key_rows(bronze_df: DataFrame, table: Table) -> DataFrame:
    """Return the raw rows with a null in any mandatory column, adding ``_rejection_reason``."""
    reason = F.lit(f"null_mandatory_key in {table.name}")
    return bronze_df.filter(~present(table.mandatory)).withColumn(
        "_rejection_reason", reason
    )
