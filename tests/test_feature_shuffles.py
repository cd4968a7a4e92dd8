from basketlake.gold import reorder_rows
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.silver.zone import Silver
from basketlake.tables import ORDERS, PRIOR_LINES
from tests.helpers import rows, count_shuffled_bytes, stages_run

N_ORDERS, N_LINES = 4_000, 80_000


def shoppers(spark, empty_exports_dir: str) -> Silver:
    orders_df = spark.range(N_ORDERS).selectExpr(
        "xxhash64(id) AS order_id",
        "id DIV 4 AS user_id",
        "'prior' AS eval_set",
        "int(id % 4 + 1) AS order_number",
        "1 AS order_dow",
        "9 AS order_hour_of_day",
        "float(id % 30) AS days_since_prior_order",
    )
    lines_df = spark.range(N_LINES).selectExpr(
        "xxhash64(id DIV 20) AS order_id",
        "id % 71 AS product_id",
        "id % 20 + 1 AS add_to_cart_order",
        "1 AS reordered",
    )
    overrides = {ORDERS.name: orders_df, PRIOR_LINES.name: lines_df}
    fallback = Silver.of_exports(spark, empty_exports_dir)
    return Silver(
        lambda name: overrides[name] if name in overrides else fallback.table(name),
        stored=True,
    )


def test_purchase_counts_shuffle_lines_instead_of_wider_partial_aggregates(
    spark, empty
):
    with stages_run(spark) as stages:
        counts_df = ReorderRows(shoppers(spark, empty)).purchase_counts()
    assert tuple(counts_df.selectExpr("count(*)", "sum(purchase_count)").first()) == (
        71_000,
        N_LINES,
    )
    assert count_shuffled_bytes(stages) < 30 * N_LINES


def test_sharding_by_user_does_not_change_features(spark, awkward, monkeypatch):
    unsharded_rows = rows(ReorderRows(Silver.of_exports(spark, awkward)).for_fitting())
    monkeypatch.setattr(reorder_rows, "LINES_PER_SHARD", 1)
    assert unsharded_rows
    assert (
        rows(ReorderRows(Silver.of_exports(spark, awkward)).for_fitting())
        == unsharded_rows
    )
