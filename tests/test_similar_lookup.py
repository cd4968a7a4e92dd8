from basketlake.serving.answers import similar_products
from tests.helpers import rows, count_shuffled_bytes, stages_run


def test_similar_products_shuffles_only_requested_neighbours(spark):
    neighbours_df = spark.range(100_000).selectExpr(
        "id DIV 50 AS product_id", "id % 50 + 1 AS rank", "id AS other_id"
    )
    request_rows = [
        (1, "similar", 1, 2),
        (2, "similar", 1, 3),
        (3, "similar", 2, 0),
        (4, "similar", None, 5),
    ]
    requests_df = spark.createDataFrame(
        request_rows, "request_id long, route string, product_id long, k int"
    )
    with stages_run(spark) as stages:
        actual = rows(
            similar_products(requests_df, neighbours_df), "request_id", "similar_ids"
        )
    assert actual == [(1, [50, 51]), (2, [50, 51, 52]), (3, []), (4, [])]
    assert count_shuffled_bytes(stages) < 20_000
