"""Tests for loaders and sampling. All invalid CSV lines are synthetic."""

import math
from collections import Counter
from pathlib import Path

import pytest

from basketlake.ingest import loaders, samples
from basketlake.ingest.queries import dev_order_sample
from basketlake.silver.zone import Silver
from basketlake.sources.keyed import ParquetStore
from basketlake.sources.lake import EXPORTS, QUARANTINE, SOURCE
from basketlake.statements import load_statement
from basketlake.tables import AISLES, PRIOR_LINES, PRODUCTS
from tests.exports import DAY_1, DAY_2, RUN_TIME, make_csv_rows
from tests.helpers import records, rows, select

CATALOG = [
    *make_csv_rows(
        1,
        "products.csv",
        *[
            "aisle_id,product_id,product_name",
            "5,1, Tea ",
            "5,1,Later",
            "6,2,Milk",
            "x,3,",
            '5,4,"Open',
            ",2,Milk",
        ],
    ),
    *make_csv_rows(2, "aisles.csv", "aisle_id,aisle", "5,Drinks", "6,"),
]


@pytest.fixture
def store(spark, lake) -> ParquetStore:
    return ParquetStore(spark, lake.path(SOURCE))


def test_load_catalog_keeps_first_valid_row_per_key_and_is_idempotent(
    lake, store, raw_of
):
    lines_df = raw_of(csv_lines=CATALOG).csv_lines()
    first_run, second_run = (
        loaders.load_catalog(lake, lines_df, store, RUN_TIME)["products"]
        for _ in range(2)
    )
    assert first_run == {"attempted": 6, "rejected": 3, "inserted": 2}
    assert second_run == {"attempted": 6, "rejected": 3, "inserted": 0}
    assert rows(store.read(PRODUCTS)) == [
        (1, " Tea ", 5, None),
        (2, "Milk", None, None),
    ]
    assert rows(lake.read(QUARANTINE, "load_catalog"), "line_no", "reasons") == [
        (3, ["null:aisle"]),
        (4, ["unknown:aisle_id"]),
        (5, ["bad_type:aisle_id", "null:product_name"]),
        (6, ["malformed"]),
    ]


def test_strict_load_inserts_nothing_when_any_line_is_rejected(lake, store, raw_of):
    lines_with_invalid_products_df = raw_of(csv_lines=CATALOG[:-1]).csv_lines()
    with pytest.raises(loaders.RejectedLinesError, match="products.csv"):
        loaders.load_catalog(
            lake, lines_with_invalid_products_df, store, RUN_TIME, strict=True
        )
    assert rows(store.read(AISLES)) == rows(store.read(PRODUCTS)) == []


def test_insert_batches_resumes_partial_batch_without_duplicates(store, raw_of):
    lines = [(1, 10, 2, 0, DAY_1), (1, 10, 1, 1, DAY_1), (2, 10, 1, 0, DAY_1)]
    lines += [(1, 10, 0, 0, DAY_2), (3, 1, None, 0, DAY_2)]
    snapshots_df = raw_of(order_products_prior=lines).read(PRIOR_LINES)
    loaders.insert_batches(
        store, PRIOR_LINES, snapshots_df.filter("order_id = 1"), [DAY_1]
    )
    assert loaders.insert_batches(store, PRIOR_LINES, snapshots_df, [DAY_1, DAY_2]) == [
        {"run_date": DAY_1, "attempted": 3, "refused": 0, "inserted": 1},
        {"run_date": DAY_2, "attempted": 2, "refused": 1, "inserted": 0},
    ]
    assert rows(store.read(loaders.with_insertion_date(PRIOR_LINES))) == [
        (1, 10, 1, 1, DAY_1),
        (2, 10, 1, 0, DAY_1),
    ]


def test_export_file_samples_writes_first_lines_and_reports_missing_inputs(
    lake, raw_of
):
    samples.export_file_samples(lake, raw_of(csv_lines=CATALOG).csv_lines(), n_lines=2)
    assert {
        path.name: path.read_text()
        for path in Path(lake.path(EXPORTS, "samples")).glob("*.csv")
    } == {
        "products_sample.csv": "aisle_id,product_id,product_name\n5,1, Tea \n5,1,Later\n",
        "aisles_sample.csv": "aisle_id,aisle\n5,Drinks\n6,\n",
    }
    assert len(lake.last_report("file_samples")["skipped"]) == 4


def test_order_sample_has_exact_size_complete_orders_and_no_bias(spark, medium):
    orders = {
        row["order_id"]: row for row in select(medium, load_statement("silver_orders"))
    }
    line_counts = Counter(
        row["order_id"] for row in select(medium, load_statement("silver_order_lines"))
    )
    sample = records(dev_order_sample(spark, medium))
    assert (
        len({row["order_id"] for row in sample})
        == len(sample)
        == math.ceil(len(orders) * 15 / 100)
    )
    assert all(row["n_lines"] == line_counts[row["order_id"]] for row in sample)

    median = sorted(orders)[len(orders) // 2]
    for key_fn in (
        lambda row: row["eval_set"],
        lambda row: row["order_dow"],
        lambda row: row["order_id"] < median,
    ):
        sample_counts = Counter(key_fn(orders[row["order_id"]]) for row in sample)
        for value, count in Counter(map(key_fn, orders.values())).items():
            assert abs(
                sample_counts[value] / len(sample) - count / len(orders)
            ) <= 2.5 / math.sqrt(len(sample))


def test_order_sample_is_capped_at_max_size(spark, lake, awkward):
    assert (
        samples.sample_orders(
            lake, Silver.of_exports(spark, awkward), seed=1, percent=90, most=7
        ).count()
        == 7
    )
