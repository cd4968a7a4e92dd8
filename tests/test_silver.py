"""Tests for the silver cleaning rules and jobs. The invalid click payloads in these tests are synthetic."""

from pathlib import Path

from pyspark.sql import functions as F

from basketlake.silver import jobs
from basketlake.silver.incremental import CurrentOrders
from basketlake.silver.orders import clean_lines, clean_orders
from basketlake.sources.bronze import RawExports
from basketlake.sources.lake import QUARANTINE, SILVER
from basketlake.statements import load_statement
from basketlake.tables import ORDERS, PRIOR_LINES, RUN_DATE
from tests.exports import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAYS,
    NAN,
    RUN_TIME,
    make_click,
    make_raw_click,
)
from tests.helpers import assert_same_rows, records, rows, select


def test_order_deduplication_keeps_latest_valid_record(lake, raw_of):
    raw = raw_of(
        basket_orders=[
            (1, 7, "prior", 1, 6, 23, NAN, DAY_1),
            (1, 7, "prior", 1, 7, 23, 5.0, DAY_2),
            (2, 7, "prior", 2, 0, 0, 3.0, DAY_1),
            (2, 8, "", 2, 3, 0, 4.0, DAY_2),
            (None, 7, "prior", 3, 0, 0, None, DAY_2),
        ]
    )
    for _ in range(2):
        orders_df = jobs.write_order_table(lake, raw, ORDERS, RUN_TIME)
    assert rows(
        orders_df.withColumn("_silver_ts", F.col("_silver_ts") == RUN_TIME)
    ) == [
        (1, 7, "prior", 1, 6, 23, None, True),
        (2, 8, None, 2, 3, 0, 4.0, True),
    ]
    assert lake.last_report("silver_orders") == {
        "rows_in": 5,
        "quarantined": 1,
        "rows_out": 2,
        "dropped": 3,
    }
    assert rows(lake.read(QUARANTINE, "null_keys/orders"), "_rejection_reason") == [
        ("null_mandatory_key in orders",)
    ]
    assert Path(lake.path(SILVER, "orders", "eval_set=prior")).is_dir()


def test_quarantine_is_not_created_without_rejected_rows(lake, raw_of):
    jobs.write_order_lines(
        lake, raw_of(order_products_prior=[(1, 10, 1, 2, DAY_1)]), RUN_TIME
    )
    assert not Path(lake.path(QUARANTINE)).exists()


def test_line_deduplication_ranks_by_run_date_then_cart_position_then_reorder_flag(
    raw_of,
):
    versions = [
        (1, 1, DAY_1),
        (32767, 1, DAY_2),
        (32767, 0, DAY_2),
        (0, 0, DAY_3),
        (1, 2, DAY_3),
    ]
    lines = [(1, 10, *version) for version in versions] + [
        (2, 10, 3, 0, DAY_1),
        (2, 10, 2, 1, DAY_1),
    ]
    assert rows(clean_lines(raw_of(order_products_prior=lines).read(PRIOR_LINES))) == [
        (1, 10, 32767, 0),
        (2, 10, 2, 1),
    ]


def test_string_columns_are_cast_without_overflow_or_errors(spark):
    raw_rows = [
        ("1", "7", "prior", "2.0", "3", "8", "NaN"),
        ("x", *"7p2381"),
        ("2", "7", "prior", "2", "65539", "8", "1"),
    ]
    bronze_df = spark.createDataFrame(raw_rows, list(ORDERS.columns)).withColumn(
        RUN_DATE, F.lit(DAY_1)
    )
    assert rows(clean_orders(bronze_df)) == [(1, 7, "prior", 2, 3, 8, None)]


def test_snapshots_do_not_duplicate_products_and_missing_labels_only_warn(
    lake, raw_of, caplog
):
    raw = raw_of(
        products=[(1, "  Organic  Milk  ", 5, 0, day) for day in DAYS]
        + [(2, "", 99, None, DAY_1)],
        aisles=[(5, f" Fresh  {day.day} ", day) for day in DAYS],
        departments=[(0, "DAIRY", day) for day in DAYS],
    )
    assert rows(jobs.write_products(lake, raw, RUN_TIME).drop("_silver_ts")) == [
        (1, "  Organic  Milk  ", "organic milk", 5, "fresh  14", 0, "dairy"),
        (2, "", "", 99, None, None, None),
    ]
    assert "1 products have no aisle label" in caplog.text


def test_clickstream_record_counts_reconcile(lake, raw_of):
    duplicate = make_click(3, event_id="e1", product_id=99)
    clicks = [
        make_click(1, 119),
        make_click(2, 120),
        make_click(2, 120),
        duplicate,
        make_click(4, user_id=None, event_type="VIEW"),
    ]
    events_df = jobs.write_events(
        lake, raw_of(clickstream=[*clicks, make_raw_click(5, "[]")]), RUN_TIME
    )
    assert rows(events_df, "event_id", "product_id", "year", "month", "day") == [
        ("e1", 10, 2025, 12, 31),
        ("e2", 10, 2026, 1, 1),
    ]
    assert rows(lake.read(QUARANTINE, "clickstream"), "record_id", "reasons") == [
        (4, ["user_id", "event_type"]),
        (5, ["malformed"]),
    ]
    assert lake.last_report("silver_clickstream") == {
        "records_in": 6,
        "rejected": 2,
        "repeated": 2,
        "events": 2,
    }


def test_order_upsert_resumes_and_handles_out_of_order_snapshots(spark, lake, awkward):
    bronze_df = RawExports(spark, awkward).read(ORDERS)
    assert CurrentOrders(lake).catch_up(bronze_df, [DAY_2]) == [DAY_2]
    resumed_orders = CurrentOrders(lake)
    assert resumed_orders.catch_up(bronze_df, DAYS) == [DAY_1, DAY_3]
    resumed_orders.merge(bronze_df, DAY_1)
    assert resumed_orders.applied() == list(DAYS)
    assert_same_rows(
        records(resumed_orders.read()),
        select(awkward, load_statement("silver_orders_upsert")),
    )
