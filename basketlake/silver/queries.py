"""Queries that run the silver jobs on a directory of raw exports and read the results back from a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from basketlake.functions.times import now
from basketlake.operators.frames import union_with_label
from basketlake.session import map_concurrently
from basketlake.silver import clicks, jobs
from basketlake.silver.incremental import CurrentOrders
from basketlake.silver.products import compute_label_coverage
from basketlake.silver.zone import Silver
from basketlake.sources.bronze import RawExports, snapshot_days
from basketlake.sources.lake import Lake
from basketlake.tables import ORDER_TABLES, ORDERS, RUN_DATE, Table, merge_table_columns


def silver_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one typed, validated row per order."""
    return jobs.write_order_table(
        Lake.scratch(spark), RawExports(spark, sf_dir), ORDERS, now()
    ).drop("_silver_ts")


def silver_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per line set, order and product."""
    dfs_by_line_set = jobs.write_order_lines(
        Lake.scratch(spark), RawExports(spark, sf_dir), now()
    )
    return union_with_label(dfs_by_line_set, "line_set").drop("_silver_ts")


def silver_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per product, with its normalised name and labels."""
    return jobs.write_products(
        Lake.scratch(spark), RawExports(spark, sf_dir), now()
    ).drop("_silver_ts")


def silver_clickstream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per valid click event."""
    return jobs.write_events(Lake.scratch(spark), RawExports(spark, sf_dir), now())


def click_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session's start, end, duration and event count."""
    return jobs.write_sessions(
        Lake.scratch(spark), Silver.of_exports(spark, sf_dir).events
    )


def silver_orders_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the snapshots in date order and return the cleaned orders with ``first_seen`` and ``last_seen``."""
    bronze_df = RawExports(spark, sf_dir).read(ORDERS)
    current_orders = CurrentOrders(Lake.scratch(spark))
    current_orders.catch_up(bronze_df, snapshot_days(bronze_df))
    return current_orders.read()


def null_key_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders and order lines quarantined for a null mandatory key."""
    lake = Lake.scratch(spark)
    raw = RawExports(spark, sf_dir)
    run_time = now()

    def quarantine_table(table: Table) -> tuple[str, DataFrame]:
        _, rejected_df = jobs.quarantine_null_keys(
            lake, raw.read(table), table, run_time
        )
        return table.name, rejected_df

    rejected_df = union_with_label(
        dict(map_concurrently(quarantine_table, ORDER_TABLES)), "table_name"
    )
    return rejected_df.select(
        "table_name", RUN_DATE, *merge_table_columns(ORDER_TABLES), "_rejection_reason"
    )


def click_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantined click records with their validation failure reasons."""
    validated_df = clicks.validate_clicks(RawExports(spark, sf_dir).clicks())
    return jobs.quarantine_clicks(Lake.scratch(spark), validated_df, now()).drop(
        "_quarantine_ts"
    )


def join_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the cleaned products that are missing an aisle or department label."""
    return compute_label_coverage(Silver.of_exports(spark, sf_dir).products)
