"""Synthetic order data of any size, and config that makes Spark plan queries as if the tables were large."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.silver.orders import clean_lines
from basketlake.silver.zone import Silver
from basketlake.tables import ORDERS, PRIOR_LINES

ONE_PARTITION = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_bronze_lines(spark: SparkSession, n_lines: int) -> DataFrame:
    """Generate valid bronze order lines with 20 distinct products per order."""
    return spark.range(n_lines).selectExpr(
        "id DIV 20 AS order_id",
        "id % 29 AS product_id",
        "int(id % 20 + 1) AS add_to_cart_order",
        "1 AS reordered",
        "DATE '2026-01-12' AS run_date",
    )


def make_silver(spark: SparkSession, n_lines: int, export_dir: str) -> Silver:
    """Build a silver layer from ``make_bronze_lines`` with four prior orders (29 distinct products) per user.

    All other tables are read from the exports in ``export_dir``.
    """
    orders_df = spark.range(n_lines // 20).selectExpr(
        "id AS order_id",
        "id DIV 4 AS user_id",
        "'prior' AS eval_set",
        "int(id % 4 + 1) AS order_number",
        "1 AS order_dow",
        "9 AS order_hour_of_day",
        "float(id % 30) AS days_since_prior_order",
    )
    overrides = {
        ORDERS.name: orders_df,
        PRIOR_LINES.name: clean_lines(make_bronze_lines(spark, n_lines)),
    }
    base_silver = Silver.of_exports(spark, export_dir)
    return Silver(
        lambda name: overrides[name] if name in overrides else base_silver.table(name),
        stored=False,
    )


def max_mean_rows_per_task(stages: list) -> float:
    """Return the highest per-stage mean of shuffle records read per task."""
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def count_large_shuffles(stages: list, min_rows: int) -> int:
    """Count the stages that wrote at least ``min_rows`` shuffle records."""
    return sum(stage.shuffleWriteRecords() >= min_rows for stage in stages)
