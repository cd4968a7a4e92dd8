"""Full lake rebuild, from source files and clickstream records through to gold."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.times import run_date, run_id
from basketlake.gold import jobs as gold
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.ingest.catalog_pages import land_extracts
from basketlake.ingest.loaders import load_catalog, load_orders
from basketlake.ingest.snapshots import extract_tables
from basketlake.operators.frames import union_with_label
from basketlake.plans.runs import RunTracker, Stages
from basketlake.session import map_concurrently
from basketlake.silver import jobs as cleaning
from basketlake.silver.zone import Silver
from basketlake.sources.bronze import BronzeZone
from basketlake.sources.keyed import ParquetStore
from basketlake.sources.lake import BRONZE, GOLD, SILVER, SOURCE, Lake
from basketlake.streaming.records import read_records, start_landing
from basketlake.tables import (
    ALL_TABLES,
    CLICKSTREAM,
    ORDER_TABLES,
    RUN_DATE,
    SILVER_TABLES,
)


@dataclass(frozen=True)
class Inputs:
    """Inputs to a run: numbered CSV lines, the clickstream source path and optional catalog responses.

    The two DataFrames are passed as callables, so a resumed run does not read or fetch inputs it no longer needs.
    """

    csv_lines: Callable[[], DataFrame]
    click_source: str
    catalog_responses: Callable[[], DataFrame] | None = None


def build_lake_stages(lake: Lake, inputs: Inputs, run_time: datetime) -> Stages:
    """Build the ``load``, ``bronze``, ``silver`` and ``gold`` stages. Each reads the previous stage's stored output."""
    store = ParquetStore(lake.spark, lake.path(SOURCE))
    bronze = BronzeZone(lake)
    silver = Silver.of_lake(lake)

    def load_files() -> None:
        lines = inputs.csv_lines()
        map_concurrently(
            lambda loader: loader(lake, lines, store, run_time),
            (load_orders, load_catalog),
        )

    def snapshot_tables() -> None:
        extract_tables(lake, store, run_time, ALL_TABLES)
        if inputs.catalog_responses is not None:
            day = F.lit(run_date(run_time))
            land_extracts(
                lake,
                inputs.catalog_responses(),
                lambda table: store.read(table).withColumn(RUN_DATE, day),
            )

    def land_clicks() -> None:
        start_landing(
            lake, read_records(lake.spark, inputs.click_source)
        ).awaitTermination()

    return {
        "load": {"load_files": load_files},
        BRONZE: {"snapshot_tables": snapshot_tables, "land_clicks": land_clicks},
        SILVER: {
            **{
                f"clean_{t.name}": partial(
                    cleaning.write_order_table, lake, bronze, t, run_time
                )
                for t in ORDER_TABLES
            },
            "clean_products": partial(cleaning.write_products, lake, bronze, run_time),
            "clean_clicks": partial(cleaning.write_events, lake, bronze, run_time),
        },
        GOLD: {
            "reorder_features": lambda: gold.write_reorder_features(
                lake, ReorderRows(silver)
            ),
            "interaction_matrix": partial(gold.write_interaction_matrix, lake, silver),
            "product_vectors": partial(gold.write_product_vectors, lake, silver),
        },
    }


def rebuild(
    lake: Lake, inputs: Inputs, run_time: datetime, stop_after: str | None = None
) -> RunTracker:
    """Run all stages. Calling again with the same ``run_time`` resumes the run and skips finished steps."""
    tracker = RunTracker(lake, f"rebuild-{run_id(run_time)}")
    tracker.execute(build_lake_stages(lake, inputs, run_time), stop_after)
    return tracker


def count_table_rows(lake: Lake) -> DataFrame:
    """Return ``(zone, table_name, n_rows)`` for each table that a rebuild writes, counted from its files."""
    tables_by_zone = {
        BRONZE: [*(table.name for table in ALL_TABLES), CLICKSTREAM],
        SILVER: [*(table.name for table in SILVER_TABLES), CLICKSTREAM],
        GOLD: [gold.REORDER_FEATURES, gold.INTERACTION_MATRIX, gold.PRODUCT_VECTORS],
    }

    def count_rows(zone: str, name: str) -> DataFrame:
        return lake.read(zone, name, "_unread int").agg(F.count("*").alias("n_rows"))

    counts_by_zone = {
        zone: union_with_label(
            {name: count_rows(zone, name) for name in names}, "table_name"
        )
        for zone, names in tables_by_zone.items()
    }
    return union_with_label(counts_by_zone, "zone")
