import pyarrow as pa
import pyarrow.parquet as pq

from basketlake.quality import checks, gates
from basketlake.silver.rules import get_invalid_rows, get_valid_rows
from basketlake.sources.bronze import RawExports
from basketlake.sources.lake import QUARANTINE
from basketlake.tables import ORDERS, PRIOR_LINES, SILVER_TABLES
from tests.exports import DAY_1, NAN, RUN_TIME
from tests.helpers import assert_same_rows, records, rows


def test_union_of_valid_and_invalid_rows_equals_input(spark, awkward):
    for table in SILVER_TABLES:
        bronze_df = RawExports(spark, awkward).read(table)
        combined_df = get_valid_rows(bronze_df, table).union(
            get_invalid_rows(bronze_df, table).drop("reasons")
        )
        assert_same_rows(records(combined_df), records(bronze_df))


def test_null_rate_equal_to_threshold_passes(spark):
    df = spark.createDataFrame(
        [("", NAN), (None, None), ("a", 1.0), ("b", 2.0)], "word string, gap double"
    )
    assert rows(checks.check_null_rates(df, {"word": 0.25}, default=0.4)) == [
        ("gap", 2, 0.5, 0.4, False),
        ("word", 1, 0.25, 0.25, True),
    ]


def test_expectations_detect_missing_columns_and_allow_null_flag(spark):
    lines_df = spark.createDataFrame(
        [(1, 10, None), (1, 11, 2)], "order_id int, product_id int, reordered int"
    )
    assert rows(
        checks.check_expectations(lines_df, PRIOR_LINES).filter("NOT passed")
    ) == [
        ("columns_present", 2, False),
        ("reordered_flag", 1, False),
    ]


def test_gates_report_both_schema_drift_and_join_row_explosion(lake, raw_of):
    raw = raw_of(
        basket_orders=[(1, 7, "prior", 1, 9, 0, 1.0, DAY_1)] * 2,
        order_products_prior=[(1, 10, 1, 0, DAY_1)],
    )
    drifted_aisles = pa.table({"aisle_id": ["5"], "note": ["new"], "run_date": [DAY_1]})
    pq.write_table(drifted_aisles, f"{raw.folder}/aisles.parquet")

    report_df = gates.run_gates(lake, raw, RUN_TIME, silver_of=raw.read)
    assert report_df.count() == 10
    assert gates.failed_checks(report_df) == [
        ("aisles", "null_rate:aisle"),
        ("aisles", "schema:aisle"),
        ("aisles", "schema:aisle_id"),
        ("aisles", "schema:note"),
        ("prior_to_orders", "row_explosion"),
    ]
    quarantined_df = lake.read(QUARANTINE, f"silver_rules/{ORDERS.name}")
    assert rows(quarantined_df, "order_dow", "reasons") == [(9, ["bad_order_dow"])] * 2
