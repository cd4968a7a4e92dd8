"""Jobs that write the silver zone. Each fully overwrites its table, so an interrupted job is safe to rerun."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.rules import present
from basketlake.functions.times import audit_timestamp
from basketlake.session import map_concurrently, materialize, run_concurrently
from basketlake.silver import clicks
from basketlake.silver.products import clean_products, compute_label_coverage
from basketlake.silver.rules import null_key_rows
from basketlake.silver.zone import clean_bronze_table
from basketlake.sources.bronze import RawData
from basketlake.sources.lake import SILVER, Lake
from basketlake.tables import CATALOG_TABLES, CLICKSTREAM, LINE_SETS, PRODUCTS, Table

log = logging.getLogger(__name__)

SESSIONS_TABLE = "click_sessions"


def write_order_table(
    lake: Lake, raw: RawData, table: Table, run_time: datetime
) -> DataFrame:
    """Clean and write an order or order line table, quarantine rows with null keys, and return the written table."""
    bronze_df = raw.read(table)
    silver_df, (metrics, _) = run_concurrently(
        lambda: _overwrite_silver_table(
            lake, table, clean_bronze_table(bronze_df, table), run_time
        ),
        lambda: quarantine_null_keys(lake, bronze_df, table, run_time),
    )
    rows_out = lake.written_rows(SILVER, table.name)
    lake.report(
        f"silver_{table.name}",
        {**metrics, "rows_out": rows_out, "dropped": metrics["rows_in"] - rows_out},
    )
    return silver_df


def write_order_lines(
    lake: Lake, raw: RawData, run_time: datetime
) -> dict[str, DataFrame]:
    """Clean and write both order line tables, and return them keyed by ``prior`` and ``train``."""
    silver_dfs = map_concurrently(
        lambda table: write_order_table(lake, raw, table, run_time), LINE_SETS.values()
    )
    return dict(zip(LINE_SETS, silver_dfs))


def quarantine_null_keys(
    lake: Lake, bronze_df: DataFrame, table: Table, run_time: datetime
) -> tuple[dict, DataFrame]:
    """Quarantine rows with a null mandatory key, if any. Return the row counts and the rejected rows."""
    rows_in, null_key_count = bronze_df.agg(
        F.count("*"), F.count_if(~present(table.mandatory))
    ).first()
    rejected_df = null_key_rows(bronze_df, table)
    if null_key_count:
        rejected_df = lake.quarantine(
            f"null_keys/{table.name}", rejected_df, run_time
        ).select(rejected_df.columns)
    return {"rows_in": rows_in, "quarantined": null_key_count}, rejected_df


def write_products(lake: Lake, raw: RawData, run_time: datetime) -> DataFrame:
    """Clean, write and return the product catalog. Missing labels log a warning but never fail the job."""
    bronze_dfs = [raw.read(table) for table in CATALOG_TABLES]
    silver_df, *row_counts = run_concurrently(
        lambda: _overwrite_silver_table(
            lake, PRODUCTS, clean_products(*bronze_dfs), run_time
        ),
        *[df.count for df in bronze_dfs],
    )
    coverage = compute_label_coverage(silver_df).first()
    if coverage.warn:
        log.warning(
            "%d products have no aisle label, %d no department",
            coverage.no_aisle,
            coverage.no_department,
        )
    bronze_counts = {
        table.name: row_count for table, row_count in zip(CATALOG_TABLES, row_counts)
    }
    lake.report("silver_products", {"bronze_rows": bronze_counts, **coverage.asDict()})
    return silver_df


def write_events(lake: Lake, raw: RawData, run_time: datetime) -> DataFrame:
    """Parse the click records, quarantine the invalid ones, and write and return the events partitioned by day."""
    validated_df = materialize(clicks.validate_clicks(raw.clicks()))
    # Rebalance by day to avoid writing one file per task per day; Spark splits oversized partitions.
    events_df = clicks.deduplicate_valid_events(validated_df).hint(
        "rebalance", *clicks.DAY_PARTITIONS
    )
    silver_df, _, (record_count, rejected_count) = run_concurrently(
        lambda: lake.replace(SILVER, CLICKSTREAM, events_df, clicks.DAY_PARTITIONS),
        lambda: quarantine_clicks(lake, validated_df, run_time),
        validated_df.agg(F.count("*"), F.count_if(F.array_size("reasons") > 0)).first,
    )
    event_count = lake.written_rows(SILVER, CLICKSTREAM)
    lake.report(
        "silver_clickstream",
        {
            "records_in": record_count,
            "rejected": rejected_count,
            "repeated": record_count - rejected_count - event_count,
            "events": event_count,
        },
    )
    return silver_df


def quarantine_clicks(
    lake: Lake, validated_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Quarantine the invalid click records and return the written rows."""
    return lake.quarantine(
        CLICKSTREAM, clicks.get_rejected_records(validated_df), run_time
    )


def write_sessions(lake: Lake, events_df: DataFrame) -> DataFrame:
    """Aggregate the events into sessions, write them, and return the written table."""
    return lake.replace(SILVER, SESSIONS_TABLE, clicks.aggregate_sessions(events_df))


def _overwrite_silver_table(
    lake: Lake, table: Table, df: DataFrame, run_time: datetime
) -> DataFrame:
    return lake.replace(
        SILVER,
        table.name,
        df.withColumn("_silver_ts", audit_timestamp(run_time)),
        table.silver_partitions,
    )
