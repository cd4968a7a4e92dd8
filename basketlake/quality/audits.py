"""Post-run audits of cleaned order histories and of the files written to the lake."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null
from basketlake.gold.history import (
    USER_PRODUCT_KEY,
    PRIOR,
    numeric_sort_key,
    filter_by_eval_set,
    purchases,
    with_basket_size,
)
from basketlake.operators.frames import create_literal_df, record
from basketlake.session import map_concurrently
from basketlake.silver.zone import Silver
from basketlake.tables import ORDERS, PRIOR_LINES

log = logging.getLogger(__name__)


def find_inconsistent_histories(silver: Silver) -> DataFrame:
    """Return users with missing or invalid order numbers, prior orders without lines, or incorrect reorder flags."""
    silver.pin(ORDERS.name, PRIOR_LINES.name)
    order_number = F.when(F.col("order_number") > 0, F.col("order_number"))
    order_stats = (
        with_basket_size(silver.orders, silver.prior_lines)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_orders"),
            (zero_if_null(F.max(order_number)) - F.count_distinct(order_number)).alias(
                "missing_numbers"
            ),
            (F.count("*") - F.count_distinct(order_number)).alias("bad_numbers"),
            F.count_if(
                (F.col("eval_set") == PRIOR) & F.col("basket_size").isNull()
            ).alias("empty_orders"),
        )
    )
    # Only a product's first purchase should be flagged 0, so that flag and the number of zeros give the error count.
    first_flag = F.min_by("reordered", numeric_sort_key())
    unflagged_reorders = F.count_if(F.col("reordered") == 0) - (1 - first_flag)
    flag_errors = (
        purchases(filter_by_eval_set(silver.orders, PRIOR), silver.prior_lines)
        .groupBy(*USER_PRODUCT_KEY)
        .agg((first_flag + unflagged_reorders).alias("wrong_flags"))
        .groupBy("user_id")
        .agg(F.sum("wrong_flags").alias("wrong_flags"))
    )
    user_stats = order_stats.join(flag_errors, "user_id", "left").fillna(
        {"wrong_flags": 0}
    )
    return user_stats.filter(
        F.greatest("missing_numbers", "bad_numbers", "empty_orders", "wrong_flags") > 0
    )


def audit_paths(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return ``(label, status, n_rows, cause)`` per path. The status is ``OK``, ``EMPTY``, or ``ERR`` with a cause.

    Row counts come from the Parquet footers. An unreadable path does not prevent auditing the others.
    """

    def audit_path(label: str) -> Column:
        # A placeholder schema makes a table with no files count as empty instead of failing schema inference.
        reader = spark.read.schema("_unread int").option("recursiveFileLookup", True)
        try:
            n_rows = reader.parquet(paths[label]).count()
        except (PySparkException, Py4JJavaError) as error:
            message = (
                error.java_exception.getMessage()
                if isinstance(error, Py4JJavaError)
                else error
            )
            cause = str(message).partition("\n")[0]
            log.warning("%s cannot be read: %s", label, cause)
            return record(label=label, status="ERR", n_rows=None, cause=cause)
        return record(
            label=label, status="OK" if n_rows else "EMPTY", n_rows=n_rows, cause=None
        )

    return create_literal_df(
        spark,
        map_concurrently(audit_path, paths),
        "label string, status string, n_rows bigint, cause string",
    )
