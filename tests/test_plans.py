from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketlake.plans import queries, retrain
from basketlake.plans.rebuild import Inputs, rebuild
from basketlake.plans.runs import RunTracker
from basketlake.recommend.jobs import USER_FACTORS
from basketlake.sources.bronze import BronzeZone, RawExports
from basketlake.sources.lake import BRONZE, GOLD
from basketlake.statements import load_statement
from basketlake.tables import AISLES, ALL_TABLES, CATALOG_TABLES, ORDER_TABLES
from tests import exports
from tests.exports import DAY_1, RUN_TIME
from tests.helpers import rows, select


def test_run_resumes_from_failed_step(lake):
    calls = []

    def fail_once():
        calls.append("flaky")
        if calls.count("flaky") == 1:
            raise OSError("made-up outage")

    stages = {
        "first": {"steady": lambda: calls.append("steady"), "flaky": fail_once},
        "second": {"last": lambda: calls.append("last")},
    }
    tracker = RunTracker(lake, "nightly")
    with pytest.raises(OSError):
        tracker.execute(stages)
    assert [tracker.status(step) for step in ("steady", "flaky", "last")] == [
        "finished",
        "failed",
        "pending",
    ]
    RunTracker(lake, "nightly").execute(stages)
    assert sorted(calls) == ["flaky", "flaky", "last", "steady"]
    with pytest.raises(ValueError, match="unknown stage"):
        tracker.execute(stages, stop_after="third")


def test_resumed_rebuild_row_counts_match_reference_sql(spark, small, tmp_path):
    export_rows = {
        "clickstream": [
            tuple(row.values()) for row in select(small, "FROM clickstream")
        ]
    }
    for tables, statement_name in (
        (ORDER_TABLES, "load_order_files"),
        (CATALOG_TABLES, "load_catalog_files"),
    ):
        loaded_rows = select(small, load_statement(statement_name))
        for table in tables:
            columns = (
                table.columns
                if table in ORDER_TABLES
                else ["id", "name", *table.foreign_keys]
            )
            table_rows = [row for row in loaded_rows if row["table_name"] == table.name]
            export_rows[table.export_name] = [
                (*(row[name] for name in columns), DAY_1) for row in table_rows
            ]
    export_dir = exports.write(tmp_path, **export_rows)

    def count_rows(name: str, condition: str = "true") -> int:
        return len(
            select(export_dir, f"FROM ({load_statement(name)}) WHERE {condition}")
        )

    assert {
        (zone, name): n_rows
        for zone, name, n_rows in rows(queries.lake_rebuild(spark, small))
    } == {
        **{
            ("bronze", table.name): len(export_rows[table.export_name])
            for table in ALL_TABLES
        },
        ("bronze", "clickstream"): len(export_rows["clickstream"]),
        ("silver", "orders"): count_rows("silver_orders"),
        ("silver", "order_products_prior"): count_rows(
            "silver_order_lines", "line_set = 'prior'"
        ),
        ("silver", "order_products_train"): count_rows(
            "silver_order_lines", "line_set = 'train'"
        ),
        ("silver", "products"): count_rows("silver_products"),
        ("silver", "clickstream"): count_rows("silver_clickstream"),
        ("gold", "reorder_features"): count_rows("gold_reorder_features"),
        ("gold", "interaction_matrix"): count_rows("gold_interaction_matrix"),
        ("gold", "product_vectors"): count_rows("gold_product_vectors"),
    }


def test_same_day_csv_files_and_api_responses_merge_into_one_snapshot(lake, raw_of):
    response = (1, 1, DAY_1, "aisles", 1, 200, '[{"aisle_id": 3, "aisle": "rice"}]')
    csv_rows = exports.make_csv_rows(
        1, "aisles.csv", "aisle_id,aisle", "1,tea", "2,milk"
    )
    raw = raw_of(csv_lines=csv_rows, catalog_responses=[response])
    rebuild(
        lake,
        Inputs(raw.csv_lines, raw.click_files(), raw.responses),
        RUN_TIME.replace(day=12, hour=1),
        BRONZE,
    )
    assert rows(BronzeZone(lake).read(AISLES), "aisle_id", "run_date") == [
        (1, DAY_1),
        (2, DAY_1),
        (3, DAY_1),
    ]


def test_schema_drift_stops_retrain_before_gold(spark, lake, awkward):
    raw = RawExports(spark, awkward)
    inputs = Inputs(raw.csv_lines, raw.click_files())
    tracker = retrain.retrain(lake, inputs, RUN_TIME, seed=1, stop_after=BRONZE)
    BronzeZone(lake).write_snapshot(
        AISLES, raw.read(AISLES).withColumn("floor", F.lit(1)), DAY_1
    )
    with pytest.raises(retrain.QualityGateError, match="schema:floor"):
        retrain.retrain(lake, inputs, RUN_TIME, seed=1)
    assert tracker.status("quality_gates") == "failed"
    assert not Path(lake.path(GOLD)).exists()
