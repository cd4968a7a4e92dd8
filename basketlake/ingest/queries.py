"""Ingestion jobs that read a directory of raw exports and write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.times import now
from basketlake.ingest import catalog_pages, csv_lines, enrichment, loaders, samples
from basketlake.operators.frames import union_with_label
from basketlake.operators.sampling import DEFAULT_SEED
from basketlake.silver.zone import Silver
from basketlake.sources.bronze import BronzeZone, RawExports, snapshot_days
from basketlake.sources.keyed import KeyedStore, ParquetStore
from basketlake.sources.lake import SOURCE, Lake
from basketlake.tables import (
    ALL_TABLES,
    CATALOG_TABLES,
    ORDER_TABLES,
    PRIOR_LINES,
    PRODUCTS,
    RUN_DATE,
)


def _read_stored_orders(store: KeyedStore) -> DataFrame:
    """Union the three order tables, labelling each row with its ``table_name``."""
    return union_with_label(
        {table.name: store.read(table) for table in ORDER_TABLES}, "table_name"
    )


def _read_stored_catalog(store: KeyedStore) -> DataFrame:
    """Union the three catalog tables, renaming each key column to ``id`` and each text column to ``name``."""
    renamed = {
        table.name: store.read(table).withColumnsRenamed(
            {table.key[0]: "id", table.text_column: "name"}
        )
        for table in CATALOG_TABLES
    }
    return union_with_label(renamed, "table_name")


def load_order_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all deliveries into an empty store and return the order and order-line tables."""
    lake = Lake.scratch(spark)
    store = ParquetStore(spark, lake.path(SOURCE))
    loaders.load_orders(lake, RawExports(spark, sf_dir).csv_lines(), store, now())
    return _read_stored_orders(store)


def load_catalog_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all deliveries into an empty store and return the departments, aisles and products."""
    lake = Lake.scratch(spark)
    store = ParquetStore(spark, lake.path(SOURCE))
    loaders.load_catalog(lake, RawExports(spark, sf_dir).csv_lines(), store, now())
    return _read_stored_catalog(store)


def catalog_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the silver catalog with products and categories found only in the delivered files."""
    lake = Lake.scratch(spark)
    store = ParquetStore(spark, lake.path(SOURCE))
    loaders.load_catalog(lake, RawExports(spark, sf_dir).csv_lines(), store, now())
    return enrichment.write_enriched_catalog(
        lake, Silver.of_exports(spark, sf_dir).products, store
    )


def load_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the lines that the loaders reject and return them with all their validation errors."""
    rejects = csv_lines.get_rejected_lines(
        csv_lines.validate_lines(RawExports(spark, sf_dir).csv_lines(), ALL_TABLES)
    )
    return (
        Lake.scratch(spark)
        .quarantine("deliveries", rejects, now())
        .select(rejects.columns)
    )


def insert_if_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge prior order lines into a keyed table in daily batches, then retry the last batch, which is a no-op."""
    lake = Lake.scratch(spark)
    store = ParquetStore(spark, lake.path(SOURCE))
    snapshots = RawExports(spark, sf_dir).read(PRIOR_LINES)
    days = snapshot_days(snapshots)
    lake.report(
        "insert_batches",
        loaders.insert_batches(store, PRIOR_LINES, snapshots, days + days[-1:]),
    )
    return store.read(loaders.with_insertion_date(PRIOR_LINES))


def latest_snapshot_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerun the first and last day, then return the latest product snapshot with the row count of all snapshots."""
    bronze = BronzeZone(Lake.scratch(spark))
    products = RawExports(spark, sf_dir).read(PRODUCTS)
    bronze.write_snapshots(PRODUCTS, products)
    days = bronze.dates(PRODUCTS)
    for day in days[:1] + days[-1:]:
        bronze.write_snapshot(PRODUCTS, products.filter(F.col(RUN_DATE) == day), day)
    n_stored = bronze.read(PRODUCTS).agg(F.count("*")).scalar()
    return bronze.latest(PRODUCTS).select(
        RUN_DATE, *PRODUCTS.columns, n_stored.alias("n_stored")
    )


def bronze_catalog_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land all complete catalog extracts in bronze and return their records."""
    lake = Lake.scratch(spark)
    catalog_pages.land_extracts(lake, RawExports(spark, sf_dir).responses())
    return catalog_pages.read_landed_records(lake)


def record_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every record from the catalog service with the fields that failed validation."""
    return catalog_pages.validate_records(RawExports(spark, sf_dir).responses())


def extract_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the pages, records and completeness status of each catalog extract."""
    return catalog_pages.audit_extracts(RawExports(spark, sf_dir).responses())


def csv_sample_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the 1,000-row sample files and return their lines."""
    return samples.export_file_samples(
        Lake.scratch(spark), RawExports(spark, sf_dir).csv_lines()
    )


def dev_order_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a deterministic 15% sample of orders, including all their lines."""
    return samples.sample_orders(
        Lake.scratch(spark), Silver.of_exports(spark, sf_dir), DEFAULT_SEED
    )
