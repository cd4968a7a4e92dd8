"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from basketlake.analytics.queries import reorder_rate_by_department
from basketlake.gold import features, history
from basketlake.ingest.csv_lines import parse_lines
from basketlake.operators import joins
from basketlake.operators.ranking import top_k
from basketlake.serving.catalog import filter_products
from basketlake.silver import clicks, jobs
from basketlake.silver.zone import Silver
from basketlake.sources.bronze import RawExports
from basketlake.sources.csv_folder import read_deliveries
from basketlake.tables import AISLES, ORDERS, PRODUCTS
from tests.helpers import get_final_plan, rows, settings

# Lower Spark's size thresholds so that small test tables are planned like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    user_id = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 997)
    return spark.range(60_000, numPartitions=8).select(
        user_id.alias("user_id"), F.xxhash64("id").alias("n_purchases")
    )


def test_skew_join_applies_when_joining_aggregate_on_same_key(skewed):
    users_df = skewed.groupBy("user_id").agg(F.count("*").alias("n_prior_orders"))
    assert "skew=true" not in get_final_plan(skewed.join(users_df, "user_id"))
    assert "skew=true" in get_final_plan(features.with_reorder_rate(skewed, users_df))
    regrouped_df = (
        joins.lookup_join(skewed, users_df, "user_id")
        .groupBy("user_id")
        .max("n_purchases", "n_prior_orders")
    )
    assert "skew=true" in get_final_plan(regrouped_df)


def test_top_k_applies_group_limit_before_shuffle(skewed):
    _, _, before_shuffle = get_final_plan(
        top_k(skewed, ["user_id"], ["n_purchases"], 10)
    ).partition("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_order_lines_use_filter_pushdown_and_deduplicate_with_one_hash_aggregate(
    spark, small
):
    plan = get_final_plan(Silver.of_exports(spark, small).prior_lines)
    assert "GreaterThanOrEqual(add_to_cart_order,1)" in plan
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan


def test_user_product_features_avoid_sort_aggregate(spark, small):
    assert "SortAggregate" not in get_final_plan(
        features.user_product_features(Silver.of_exports(spark, small))
    )


def test_each_click_payload_is_parsed_once(spark, small):
    assert (
        get_final_plan(clicks.clean_events(RawExports(spark, small).clicks())).count(
            "parseJson"
        )
        == 1
    )


def test_catalog_is_broadcast_only_below_size_threshold(spark, small, monkeypatch):
    silver = Silver.of_exports(spark, small)
    broadcast_join_df = history.purchase_history(silver)
    assert "BroadcastHashJoin" in get_final_plan(broadcast_join_df)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    shuffle_join_df = history.purchase_history(silver)
    for df in (shuffle_join_df, reorder_rate_by_department(spark, small)):
        assert not re.search("Broadcast|Cartesian|Window", get_final_plan(df))
    assert rows(shuffle_join_df) == rows(broadcast_join_df)


def test_large_csv_is_joined_to_its_header_without_shuffle(spark, tmp_path):
    (tmp_path / "aisles.csv").write_text("aisle_id,aisle\n" + "1,tea\n" * 5_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        parsed_df = parse_lines(read_deliveries(spark, str(tmp_path)), [AISLES])
    assert "hashpartitioning" not in get_final_plan(parsed_df)
    assert parsed_df.rdd.getNumPartitions() >= 10
