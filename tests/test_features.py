import pytest
from basketlake.gold import jobs
from basketlake.gold.history import USER_PRODUCT_KEY
from basketlake.gold.reorder_rows import FEATURES, ORDER_FEATURES, ReorderRows
from basketlake.operators.joins import DuplicateKeyError
from basketlake.silver.zone import Silver
from basketlake.tables import PRODUCTS
from tests.exports import DAY_1
from tests.helpers import rows

ORDERS = [
    (order_id, user_id, eval_set, order_number, 1, 9, days_since_prior_order, DAY_1)
    for order_id, user_id, eval_set, order_number, days_since_prior_order in [
        (1, 1, "prior", 1, None),
        (2, 1, "prior", 2, 7.0),
        (3, 1, "prior", 3, 10.0),
        (4, 1, "train", 4, 5.0),
        (5, 2, "prior", 1, None),
        (6, 2, "train", 2, 30.0),
    ]
]
EARLY_LINES = [(1, 10, 1, 0), (1, 20, 2, 0), (2, 10, 1, 1), (2, 30, 2, 0)]
LAST_PRIOR_LINES = [(3, 30, 1, 1), (3, 10, 2, 1), (3, 40, 3, 0), (5, 10, 1, 0)]
TRAIN_LINES = [(4, 10, 1, 1), (4, 20, 2, 1), (6, 30, 1, 0)]


@pytest.fixture
def silver_with(raw_of):
    def build_silver(last_prior_lines=LAST_PRIOR_LINES) -> Silver:
        prior, train = (
            [(*line, DAY_1) for line in lines]
            for lines in (EARLY_LINES + last_prior_lines, TRAIN_LINES)
        )
        return Silver.of_raw(
            raw_of(
                basket_orders=ORDERS,
                order_products_prior=prior,
                order_products_train=train,
            )
        )

    return build_silver


def test_features_match_hand_computed_values(silver_with):
    assert rows(
        ReorderRows(silver_with()).for_testing(),
        *USER_PRODUCT_KEY,
        *ORDER_FEATURES[:5],
        "label"
    ) == [
        (1, 10, 1.0, 10.0, 7 / 3, 0.5, 1.25, 1),
        (1, 20, 1 / 3, None, 7 / 3, 0.0, 2.0, 1),
        (1, 30, 2 / 3, 10.0, 7 / 3, 0.5, 1.5, 0),
        (1, 40, 1 / 3, 10.0, 7 / 3, 0.0, 3.0, 0),
        (2, 10, 1.0, None, 1.0, 0.5, 1.25, 0),
    ]


def test_target_order_changes_labels_without_leaking_into_features(silver_with):
    baseline_rows = rows(
        ReorderRows(silver_with()).for_fitting(), *USER_PRODUCT_KEY, *FEATURES, "label"
    )
    modified_rows = rows(
        ReorderRows(silver_with([(3, 20, 9, 1), (5, 30, 4, 1)])).for_fitting(),
        *USER_PRODUCT_KEY,
        *FEATURES,
        "label"
    )
    assert [row[:-1] for row in baseline_rows] == [row[:-1] for row in modified_rows]
    assert [row[-1] for row in baseline_rows] == [1, 0, 1]
    assert [row[-1] for row in modified_rows] == [0, 1, 0]


def test_feature_builder_rejects_duplicate_keys_in_silver(silver_with):
    valid_silver = silver_with()
    duplicated_silver = Silver(
        lambda name: (
            valid_silver.orders.union(valid_silver.orders)
            if name == "orders"
            else valid_silver.table(name)
        ),
        True,
    )
    with pytest.raises(DuplicateKeyError, match="orders"):
        ReorderRows(duplicated_silver)


def test_empty_interaction_matrix_is_reported(spark, lake, empty):
    jobs.write_interaction_matrix(lake, Silver.of_exports(spark, empty))
    assert lake.last_report(jobs.INTERACTION_MATRIX) == {"pairs": 0, "empty": True}
