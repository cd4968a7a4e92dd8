"""Extraction from the catalog's paginated JSON API, with pages fetched on the executors."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from math import ceil
from time import sleep
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.times import to_utc, run_date
from basketlake.operators.frames import union_all
from basketlake.session import materialize
from basketlake.tables import CATALOG_TABLES, PRODUCTS, Table

OK = 200


@dataclass(frozen=True)
class CatalogService:
    """Catalog API client with pagination, concurrency and retry settings. Accepts any URL ``urllib`` can open."""

    base_url: str
    page_size: int = 1_000
    page_path: str = "products?page={page}&page_size={page_size}"
    connections: int = 8
    attempts: int = 3
    timeout_seconds: float = 30
    backoff_seconds: float = 1

    def extract(
        self,
        spark: SparkSession,
        run_time: datetime,
        tables: Sequence[Table] = CATALOG_TABLES,
    ) -> DataFrame:
        """Run one extract of the tables' endpoints and return all raw responses, including failed attempts.

        Product pages are fetched in batches. Each batch requests the pages implied by the latest ``total``, which
        handles a catalog that grows during extraction. Pagination stops at the first page that reaches its own reported
        total, or after a batch in which a page is still failed, truncated or missing items after all retries. An
        incomplete extract is rejected at ingestion.
        """
        endpoints = F.lit([table.name for table in tables])
        batch_df = self._fetch(
            spark.range(1, 2, numPartitions=1).select(F.explode(endpoints), "id")
        )
        batch_dfs, page = [], F.col("page")
        while True:
            page_if_final = F.when(
                F.col("total") <= page.cast("bigint") * self.page_size, page
            )
            failed_pages_expr = F.count_distinct(page) - F.count("total")
            product_pages_df = batch_df.where(F.col("endpoint") == PRODUCTS.name)
            last_fetched_page, final_page, total, failed_page_count = (
                product_pages_df.agg(
                    F.max(page), F.min(page_if_final), F.max("total"), failed_pages_expr
                ).first()
            )
            batch_dfs.append(
                batch_df if final_page is None else batch_df.where(page <= final_page)
            )
            if final_page or failed_page_count or last_fetched_page is None:
                break
            remaining_pages_df = spark.range(
                last_fetched_page + 1,
                ceil(total / self.page_size) + 1,
                numPartitions=self.connections,
            )
            batch_df = self._fetch(
                remaining_pages_df.select(F.lit(PRODUCTS.name), "id")
            )

        request_no = page.cast("bigint") * len(tables) + F.array_position(
            endpoints, F.col("endpoint")
        )
        return union_all(batch_dfs).select(
            (request_no * self.attempts + F.col("attempt")).alias("response_id"),
            F.lit(int(to_utc(run_time).timestamp())).cast("bigint").alias("extract_id"),
            F.lit(run_date(run_time)).alias("run_date"),
            "endpoint",
            "page",
            "status",
            "body",
        )

    def _fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each ``(endpoint, page)`` with retries. ``total`` is non-null only for complete responses.

        The result is materialized because recomputing it would resend the requests and could change the responses.
        """
        base_url = self.base_url.rstrip("/")
        page_path = self.page_path
        page_size = self.page_size
        max_attempts = self.attempts
        timeout = self.timeout_seconds
        backoff = self.backoff_seconds
        paginated_endpoint = PRODUCTS.name

        def http_get(url: str) -> tuple[int | None, str | None]:
            try:
                with urlopen(url, timeout=timeout) as response:
                    return response.status or OK, response.read().decode(
                        errors="replace"
                    )
            except HTTPError as error:
                return error.code, None
            except (OSError, HTTPException):
                return None, None

        def get_total_if_complete(endpoint: str, page: int, body: str) -> int | None:
            try:
                document = json.loads(body)
            except ValueError:
                return None
            match document:
                case {"total": int(total), "items": list(items)} if (
                    endpoint == paginated_endpoint
                ):
                    return (
                        total
                        if len(items) >= min(page_size, total - (page - 1) * page_size)
                        else None
                    )
                case list(items) if endpoint != paginated_endpoint:
                    return len(items)
            return None

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for endpoint, page in batch.itertuples(index=False):
                    path = (
                        page_path.format(page=page, page_size=page_size)
                        if endpoint == paginated_endpoint
                        else endpoint
                    )
                    for attempt in range(max_attempts):
                        sleep(backoff * attempt)
                        status, body = http_get(f"{base_url}/{path}")
                        total = (
                            get_total_if_complete(endpoint, page, body)
                            if status == OK
                            else None
                        )
                        yield pd.DataFrame(
                            [(endpoint, page, attempt, status, body, total)]
                        )
                        if total is not None:
                            break

        schema = "endpoint string, page int, attempt int, status int, body string, total bigint"
        return materialize(
            requests_df.toDF("endpoint", "page").mapInPandas(fetch_partition, schema)
        )
