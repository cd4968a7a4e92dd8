"""Cleaning transformations for orders and order lines.

Validation runs before deduplication, so an older valid record takes precedence over a newer invalid one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.dedup import latest_per_key
from basketlake.operators.frames import conform_to_schema
from basketlake.operators.grouping import aggregate_per_key
from basketlake.silver.rules import get_valid_rows
from basketlake.tables import ORDERS, PRIOR_LINES, RUN_DATE

ORDER_COLUMNS = {**ORDERS.columns, "days_since_prior_order": "float"}


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Return the latest valid row per order. Empty ``eval_set`` and NaN ``days_since_prior_order`` become null."""
    valid_df = get_valid_rows(bronze, ORDERS).withColumns(
        {
            "eval_set": F.nullif("eval_set", F.lit("")),
            "days_since_prior_order": F.nanvl("days_since_prior_order", F.lit(None)),
        }
    )
    return conform_to_schema(
        latest_per_key(valid_df, ORDERS.key, RUN_DATE), ORDER_COLUMNS
    )


def clean_lines(bronze: DataFrame) -> DataFrame:
    """Return the latest valid row per order and product.

    Ties are broken by the lowest ``add_to_cart_order``, then the lowest ``reordered``.

    This is by far the largest table. For valid rows both tiebreakers fit in 16 bits together, so the sort key
    packs into one integer. Its minimum runs as a hash aggregate, whereas comparing structs would need two sorts.
    """
    packed_sort_key = (
        F.shiftleft(-F.unix_date(RUN_DATE).cast("bigint"), 16)
        + F.shiftleft(F.col("add_to_cart_order").cast("bigint"), 1)
        + F.col("reordered")
    )
    packed_df = get_valid_rows(bronze, PRIOR_LINES).select(
        *PRIOR_LINES.key, packed_sort_key.alias("choice")
    )
    deduped_df = aggregate_per_key(
        packed_df, PRIOR_LINES.key, F.min("choice").alias("choice")
    )
    return deduped_df.select(
        *PRIOR_LINES.key,
        F.shiftright(F.col("choice").bitwiseAND(0xFFFF), 1)
        .cast("smallint")
        .alias("add_to_cart_order"),
        F.col("choice").bitwiseAND(1).cast("smallint").alias("reordered"),
    )
