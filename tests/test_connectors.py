"""Round-trip tests using real files, an in-process database and a file-backed catalog service."""

import json
import uuid
from pathlib import Path

import pytest

from basketlake.functions.times import run_date
from basketlake.ingest import catalog_pages
from basketlake.ingest.loaders import load_catalog, load_orders
from basketlake.serving.catalog import CATALOG_PAGES, export_pages
from basketlake.silver.products import current_products
from basketlake.sources.bronze import BronzeZone, RawExports
from basketlake.sources.catalog_service import CatalogService
from basketlake.sources.csv_folder import read_csv, read_deliveries
from basketlake.sources.lake import EXPORTS, REPORTS
from basketlake.tables import ALL_TABLES, PRIOR_LINES, PRODUCTS, RUN_DATE, to_ddl
from tests.exports import RUN_TIME, make_csv_rows
from tests.helpers import rows, settings


@pytest.fixture
def database(spark, tmp_path) -> dict[str, str]:
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    large_file_lines = [f'{i},"é, {i}"' if i % 50 else "" for i in range(1, 2000)]
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "aisles.csv").write_bytes("\r\n".join(large_file_lines).encode())
    (tmp_path / "aisles.csv").write_bytes("\ufeffaisle_id,aisle\n1,tea\n".encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = read_deliveries(spark, str(tmp_path))
    assert rows(lines_df) == make_csv_rows(
        0, "aisles.csv", "aisle_id,aisle", "1,tea"
    ) + make_csv_rows(7, "aisles.csv", *large_file_lines)


def test_read_csv_selects_columns_by_name(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_text(
        'aisle_id,product_name,note,product_id\n3.0,"Pizza, 12"" \\ hot",x,1\nnone,Tea,,2\n'
    )
    assert rows(read_csv(spark, str(path), PRODUCTS)) == [
        (1, 'Pizza, 12" \\ hot', 3, None),
        (2, "Tea", None, None),
    ]


def test_exported_pages_round_trip(spark, lake, awkward, tmp_path):
    products_df = current_products(RawExports(spark, awkward).read(PRODUCTS))
    export_pages(lake, products_df, [4])
    for part_file in Path(lake.path(EXPORTS, CATALOG_PAGES)).glob("page_size=4/*.txt"):
        for body in part_file.read_bytes().splitlines():
            (tmp_path / f"page-{json.loads(body)['page']}").write_bytes(body)
    (tmp_path / "aisles").write_text('[{"aisle_id": 1, "aisle": "tea"}]')
    service = CatalogService(
        tmp_path.as_uri(), page_size=4, page_path="page-{page}", backoff_seconds=0
    )

    catalog_pages.land_extracts(lake, service.extract(spark, RUN_TIME))
    assert rows(BronzeZone(lake).latest(PRODUCTS).drop(RUN_DATE)) == rows(products_df)
    incomplete_df = lake.read(REPORTS, "incomplete_extracts")
    assert rows(incomplete_df, "endpoint", "n_responses", "status") == [
        ("departments", service.attempts, "no_data")
    ]

    (tmp_path / "page-2").write_text('{"total": ')
    catalog_pages.land_extracts(lake, service.extract(spark, RUN_TIME))
    assert rows(BronzeZone(lake).latest(PRODUCTS).drop(RUN_DATE)) == rows(products_df)
    assert ("products", "missing_pages") in rows(
        lake.read(REPORTS, "incomplete_extracts"), "endpoint", "status"
    )


def test_pagination_follows_growing_total_and_retries_truncated_or_short_pages(
    spark, lake, tmp_path
):
    def write_page(page: int, total: int, *ids: int) -> None:
        (tmp_path / f"page-{page}").write_text(
            json.dumps({"total": total, "items": [{"product_id": i} for i in ids]})
        )

    def extract_and_land() -> tuple[list, int]:
        service = CatalogService(tmp_path.as_uri(), 2, "page-{page}", backoff_seconds=0)
        responses_df = service.extract(spark, RUN_TIME, [PRODUCTS])
        return [
            page for (page,) in rows(responses_df, "page")
        ], catalog_pages.land_extracts(lake, responses_df)

    for page in [(1, 3, 1, 2), (2, 5, 3, 4), (3, 7, 5, 6), (4, 7, 7)]:
        write_page(*page)
    assert extract_and_land() == ([1, 2, 3, 4], 0)
    write_page(3, 7, 5)
    assert extract_and_land() == ([1, 2, 3, 3, 3], 1)
    (tmp_path / "page-2").write_text('{"total": 5, "it')
    assert extract_and_land() == ([1, 2, 2, 2], 1)
    assert rows(catalog_pages.read_landed_products(lake), "product_id", "total") == [
        *enumerate([3, 3, 5, 5, 7, 7, 7], 1)
    ]
