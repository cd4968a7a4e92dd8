"""Parse catalog service responses, check them for completeness and land them in bronze.

An extract is the set of responses that share ``extract_id``, ``run_date`` and ``endpoint``. It may include errors,
truncated bodies and retries; the latest valid response is selected for each page.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.json_fields import (
    as_array,
    as_strict_integer,
    as_object,
    as_string,
    as_whole_number,
    parse_document,
)
from basketlake.functions.numbers import zero_if_null, total
from basketlake.functions.rules import failed_rules
from basketlake.operators.frames import (
    conform_to_schema,
    union_with_label,
    union_all,
    with_expensive_columns,
)
from basketlake.operators.joins import lookup_join
from basketlake.session import (
    map_concurrently,
    materialize,
    run_concurrently,
    repartition_small_scan,
)
from basketlake.sources.bronze import BronzeZone
from basketlake.sources.catalog_service import OK
from basketlake.sources.lake import BRONZE, REPORTS, Lake
from basketlake.tables import (
    CATALOG_TABLES,
    PRODUCTS,
    RUN_DATE,
    Table,
    merge_table_columns,
    to_ddl,
)

log = logging.getLogger(__name__)

EXTRACT_KEY = ["extract_id", RUN_DATE, "endpoint"]
_RESPONSE_KEY = [*EXTRACT_KEY, "page", "response_id"]
_LINEAGE_COLUMNS = {
    "_extract_id": "bigint",
    "_page": "int",
    "_position": "int",
    "_total": "bigint",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses from known endpoints into ``records`` (null if invalid) and, if paginated, ``total``."""
    known_responses = responses.filter(
        F.col("endpoint").isin([table.name for table in CATALOG_TABLES])
    )
    is_paginated = F.col("endpoint") == PRODUCTS.name
    envelope = F.col("envelope")
    parsed = with_expensive_columns(
        repartition_small_scan(known_responses),
        body=F.when(F.col("status") == OK, parse_document("body")),
    )
    parsed = with_expensive_columns(
        parsed,
        envelope=F.when(is_paginated, as_object(F.col("body"), ["total", "items"])),
    )
    page_total = as_strict_integer(envelope["total"])
    records = as_array(
        F.when(~is_paginated, F.col("body")).when(
            page_total.isNotNull(), envelope["items"]
        )
    )
    return parsed.select(
        *_RESPONSE_KEY, page_total.alias("total"), records.alias("records")
    )


def parse_records(parsed: DataFrame) -> DataFrame:
    """Explode records into rows with a 1-based ``position`` and all catalog fields, null if missing or mistyped."""
    column_types = merge_table_columns(CATALOG_TABLES)
    exploded = parsed.select(
        *_RESPONSE_KEY, "total", F.posexplode("records").alias("index", "record")
    )
    objects = with_expensive_columns(
        exploded, record=as_object(F.col("record"), column_types)
    )
    fields = [
        (as_string if dtype == "string" else as_whole_number)(
            F.col(f"record.{name}")
        ).alias(name)
        for name, dtype in column_types.items()
    ]
    return objects.select(
        *_RESPONSE_KEY, "total", (F.col("index") + 1).alias("position"), *fields
    )


def validate_records(responses: DataFrame) -> DataFrame:
    """Validate each record of every valid response, listing the fields that are missing, null or of the wrong type."""

    def get_failed_fields(table: Table) -> Column:
        rules = {name: F.isnotnull(name) for name in table.columns}
        return F.when(F.col("endpoint") == table.name, failed_rules(rules))

    failed_fields = F.coalesce(*map(get_failed_fields, CATALOG_TABLES)).alias(
        "failed_fields"
    )
    validated = parse_records(parse_responses(responses)).select(
        "response_id", "position", "endpoint", failed_fields
    )
    return validated.withColumn("valid", F.array_size("failed_fields") == 0)


def _summarize_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per requested page.

    ``response_id``, ``total`` and ``n_records`` come from the latest valid response, or are null if there is none.
    """
    response = F.struct(
        "response_id", "total", F.array_size("records").alias("n_records")
    )
    latest_valid = F.max(F.when(F.col("records").isNotNull(), response))
    pages = parsed.groupBy(*EXTRACT_KEY, "page").agg(
        F.count("*").alias("n_responses"), latest_valid.alias("taken")
    )
    return pages.select(*EXTRACT_KEY, "page", "n_responses", "taken.*")


def _summarize_extracts(pages: DataFrame) -> DataFrame:
    valid_page = F.when(F.col("response_id").isNotNull(), F.col("page"))
    n_pages = F.count(valid_page)
    n_records = total("n_records")
    last_total = F.max_by("total", valid_page)
    status = (
        F.when(n_pages == 0, "no_data")
        .when(
            (F.min(valid_page) != 1) | (F.max(valid_page) != n_pages), "missing_pages"
        )
        .when(n_records < last_total, "short")
        .otherwise("complete")
    )
    return pages.groupBy(*EXTRACT_KEY).agg(
        F.sum("n_responses").alias("n_responses"),
        n_pages.alias("n_pages"),
        n_records.alias("n_records"),
        last_total.alias("total"),
        status.alias("status"),
    )


def audit_extracts(responses: DataFrame) -> DataFrame:
    """Return counts and status per extract. Fewer distinct ids than records indicates overlapping pages."""
    parsed = materialize(parse_responses(responses))
    pages = _summarize_pages(parsed)
    record_id = F.coalesce(
        *[
            F.when(F.col("endpoint") == table.name, F.col(table.key[0]))
            for table in CATALOG_TABLES
        ]
    )
    records = parse_records(parsed.join(pages, _RESPONSE_KEY, "left_semi"))
    id_counts = records.groupBy(*EXTRACT_KEY).agg(
        F.count_distinct(record_id).alias("n_distinct_ids")
    )
    audit = (
        _summarize_extracts(pages)
        .join(id_counts, EXTRACT_KEY, "left")
        .withColumn("n_distinct_ids", zero_if_null("n_distinct_ids"))
    )
    return audit.select(
        *EXTRACT_KEY,
        "n_responses",
        "n_pages",
        "n_records",
        "n_distinct_ids",
        "total",
        "status",
    )


def land_extracts(
    lake: Lake,
    responses: DataFrame,
    get_extra_rows: Callable[[Table], DataFrame] | None = None,
) -> int:
    """Write the records of complete extracts to bronze, overwriting only the snapshots for their run dates.

    Incomplete extracts are skipped and listed in ``reports/incomplete_extracts``. Their count is returned.
    ``get_extra_rows`` returns each table's dated rows from another source, to include in the same daily snapshots.
    """
    parsed = materialize(parse_responses(responses))
    pages = _summarize_pages(parsed)
    extracts = materialize(_summarize_extracts(pages))
    is_complete = F.col("status") == "complete"
    pages_to_write = lookup_join(
        pages, extracts.filter(is_complete), EXTRACT_KEY, "left_semi"
    )
    records = parse_records(parsed.join(pages_to_write, _RESPONSE_KEY, "left_semi"))
    records = materialize(
        records.withColumnsRenamed({name[1:]: name for name in _LINEAGE_COLUMNS})
    )

    def write_table(table: Table) -> None:
        table_rows = union_all(
            [
                records.filter(F.col("endpoint") == table.name),
                *([get_extra_rows(table)] if get_extra_rows else []),
            ]
        )
        BronzeZone(lake).write_snapshots(
            table,
            conform_to_schema(table_rows, _LINEAGE_COLUMNS | table.bronze_columns),
        )

    run_concurrently(
        lambda: map_concurrently(write_table, CATALOG_TABLES),
        lambda: lake.replace(
            REPORTS, "incomplete_extracts", extracts.filter(~is_complete)
        ),
    )
    if n_incomplete := lake.written_rows(REPORTS, "incomplete_extracts"):
        log.warning(
            "%d incomplete extracts were not landed; see reports/incomplete_extracts",
            n_incomplete,
        )
    return n_incomplete


def read_landed_products(lake: Lake) -> DataFrame:
    """Read bronze products with their source ``page`` and ``position``, and that page's ``total``."""
    stored = lake.read(
        BRONZE, PRODUCTS.name, to_ddl(_LINEAGE_COLUMNS | PRODUCTS.bronze_columns)
    )
    return stored.select(
        *[F.col(f"_{name}").alias(name) for name in ("page", "position", "total")],
        *PRODUCTS.columns,
    )


def read_landed_records(lake: Lake) -> DataFrame:
    """Union the three bronze catalog tables, returning each record's lineage, key and name."""

    def read_table(table: Table) -> DataFrame:
        return lake.read(
            BRONZE, table.name, to_ddl(_LINEAGE_COLUMNS | table.bronze_columns)
        ).select(
            *[F.col(name).alias(name[1:]) for name in _LINEAGE_COLUMNS],
            RUN_DATE,
            F.col(table.key[0]).alias("id"),
            F.col(table.text_column).alias("name"),
            *table.foreign_keys,
        )

    records = union_with_label(
        {table.name: read_table(table) for table in CATALOG_TABLES}, "endpoint"
    )
    return records.select(
        *EXTRACT_KEY, "page", "position", "id", "name", *PRODUCTS.foreign_keys
    )
