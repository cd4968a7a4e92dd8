"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` and then by all other columns, nulls last.

    The ordering is total, so the result does not depend on input order. Using an aggregate instead of a window
    means each task shuffles only one candidate per key, regardless of the number of duplicates.
    """
    columns = df.columns
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *columns]) if name not in key
    ]
    sort_fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in sort_cols)
    first_rows = df.groupBy(*key).agg(F.expr(f"min(struct({sort_fields})) AS _winner"))
    return first_rows.selectExpr(
        *[f"`{name}`" if name in key else f"_winner.`{name}`" for name in columns]
    )


def latest_per_key(df: DataFrame, key: Sequence[str], date_col: str) -> DataFrame:
    """Return the latest row per key by ``date_col`` and drop that column. Ties go to the row that sorts first."""
    return first_per_key(
        df.withColumn(date_col, -F.unix_date(date_col)), key, [date_col]
    ).drop(date_col)
