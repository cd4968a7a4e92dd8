import json

import pytest

from basketlake.serving import catalog, queries
from basketlake.statements import load_statement
from basketlake.tables import PRODUCTS, to_ddl
from tests.helpers import assert_same_rows, records, select


def test_exported_pages_contain_each_product_once_with_raw_values(spark, awkward):
    pages = records(queries.json_page_export(spark, awkward))
    products = {
        row["product_id"]: row
        for row in select(awkward, load_statement("silver_products"))
    }
    for page in pages:
        items = [
            {name: products[product_id][name] for name in PRODUCTS.columns}
            for product_id in page["product_ids"]
        ]
        envelope = {name: page[name] for name in ("total", "page", "page_size")}
        assert json.loads(page.pop("body")) == {**envelope, "items": items}
    assert_same_rows(pages, select(awkward, load_statement("catalog_page_ids")))


def test_get_page_paginates_filtered_products_and_validates_arguments(spark):
    data = [(i, "Tea", i % 3, i % 2 or None) for i in range(20, 0, -1)]
    products_df = spark.createDataFrame(data, to_ddl(PRODUCTS.columns))

    def fetch_page(page_number, page_size, **filters):
        page_df = catalog.get_page(
            catalog.filter_products(products_df, **filters), page_number, page_size
        )
        return [(row.product_id, row.total) for row in page_df.collect()]

    assert fetch_page(2, 4, aisle_id=0) == [(15, 6), (18, 6)]
    assert fetch_page(1, 2, aisle_id=0, department_id=1) == [(3, 3), (9, 3)]
    assert fetch_page(2**31, 1000) == []
    for page_number, page_size in ((0, 5), (1, 0), (1, 1001)):
        with pytest.raises(ValueError):
            fetch_page(page_number, page_size)
